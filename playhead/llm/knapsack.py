"""Choose how many documents of each length to select to meet a word budget."""

import numpy as np

RESERVE_WORDS = 32_768


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    rng: np.random.Generator,
    reserve: int = RESERVE_WORDS,
) -> np.ndarray:
    """Select up to `counts[i]` documents of each positive length to best match `budget` words.

    All but about `reserve` words are allocated proportionally across lengths. This preserves the
    length distribution and keeps the remaining knapsack problem independent of corpus size.
    """
    bulk_budget = max(budget - reserve, 0)
    quotas = counts * min(bulk_budget / (lengths @ counts), 1)
    selected = quotas.astype(np.int64)
    # Round quotas up within the bulk budget, in a seeded order that favours large remainders.
    fractional = np.flatnonzero(quotas > selected)
    fractional = fractional[
        np.argsort(rng.random(len(fractional)) / (quotas - selected)[fractional])
    ]
    selected[
        fractional[np.cumsum(lengths[fractional]) <= bulk_budget - lengths @ selected]
    ] += 1
    return selected + bounded_knapsack(
        lengths, counts - selected, budget - lengths @ selected, rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose word total is closest to `budget`; ties go to the lower total."""
    capacity = budget + min(budget, lengths.max())
    length_indices, bundle_counts = _binary_split_counts(
        np.minimum(counts, capacity // lengths)
    )
    bundle_weights = lengths[length_indices] * bundle_counts

    reachable = np.zeros(capacity + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(capacity + 1, np.int32)
    for bundle in rng.permutation(len(bundle_weights)):
        if reachable[budget]:
            break
        weight = bundle_weights[bundle]
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], last_bundle[new_totals] = True, bundle

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        bundle = last_bundle[total]
        selected[length_indices[bundle]] += bundle_counts[bundle]
        total -= bundle_weights[bundle]
    return selected


def _binary_split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each count into bundles of 1, 2, 4... and a remainder, whose subsets cover 0..count."""
    powers = 1 << np.arange(int(counts.max()).bit_length())
    bundle_counts = np.clip(counts[:, None] - (powers - 1), 0, powers)
    return np.nonzero(bundle_counts)[0], bundle_counts[bundle_counts > 0]
