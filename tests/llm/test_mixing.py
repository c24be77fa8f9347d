"""Tests for mixing sources according to target weights."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playhead.llm.jobs import source_mix
from playhead.llm.knapsack import bounded_knapsack, fit_budget
from playhead.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.llm.support import documents, read_input_rows, split_words
from tests.support import make_df, collect_sorted_rows


def reference_mixing_targets(sizes: dict[str, int]) -> dict[str, float]:
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[source] for source in weights.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in weights
        } | capped
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not over_cap:
            return targets
        capped |= over_cap


def test_job_meets_all_source_targets(spark, sample_dir):
    rows = read_input_rows(sample_dir)
    docs = {
        row["doc_id"]: (row["source"], len(split_words(row["text"]))) for row in rows
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        source_sizes[source] += size
    targets = reference_mixing_targets(source_sizes)
    plan = source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in plan) == sorted(docs)
    for row in plan:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size) == (size, source_sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=2)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = documents(
        spark, [(n, "a b", "hot" if n % 4 else "cold") for n in range(6000)]
    )
    weights_df = make_df(spark, "source string, weight int", [("hot", 1), ("cold", 1)])
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            plan_mix(df, weights_df, seed=seed), "doc_id", "source", "copies"
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded
    copies_histogram = Counter(row[1:] for row in baseline)
    assert copies_histogram == {("cold", 2): 1500, ("hot", 1): 3000, ("hot", 0): 1500}


def test_edge_case_rows(spark):
    rows = [
        (1, "w " * 300_000, "B"),
        (2, "one two", "a"),
        (2, "one two", "a"),
        (3, None, "a"),
        (4, " \n", "b"),
        (5, "one", None),
        (None, "lost", "a"),
    ]
    docs_df = documents(spark, rows)
    weights_df = cyclic_weights(docs_df)
    assert collect_sorted_rows(weights_df) == [
        (None, 1.0),
        ("B", 1.0),
        ("a", 2.0),
        ("b", 3.0),
    ]
    plan_df = plan_mix(docs_df, weights_df)
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 300_000, 300_000, 299_994.0, 300_000),
        (2, 2, 2, 6.0, 6),
        (3, 0, 2, 6.0, 0),
        (4, 0, 0, 0.0, 0),
        (5, 1, 1, 3.0, 3),
    ]
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(mixed_df, "doc_id", "copies") == [
        (n, "clash") for n in (1, 2, 2, 2, 5, 5, 5)
    ]


def test_unweighted_source_is_not_sampled_even_when_under_budget(spark):
    docs_df = documents(spark, [(1, "a", "in"), (2, "b " * 99, "out")])
    plan_df = plan_mix(
        docs_df, make_df(spark, "source string, weight int", [("in", 5), ("absent", 1)])
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 3.0, 3),
        (2, 0.0, 0),
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df, cyclic_weights(docs_df))).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_length, budget):
    lengths, counts = np.array(list(counts_by_length.items())).T
    selected_counts = bounded_knapsack(
        lengths, counts, budget, np.random.default_rng(0)
    )
    totals = sorted(
        {lengths @ choice for choice in product(*(range(n + 1) for n in counts))}
    )
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: abs(total - budget)
    )


def test_fits_large_budget_exactly_and_samples_lengths_proportionally():
    lengths = np.arange(1, 20_001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts * 0.37)
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    np.testing.assert_allclose(selected_counts / counts, 0.37, atol=1e-3)
