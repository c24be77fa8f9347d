"""Signature trees and dual-tree traversal for set similarity joins.

Each node stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes.
The bits that two nodes share give an upper bound on the overlap of any two of their sets, so entire
pairs of subtrees can be pruned.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FANOUT = 4
WORDS_PER_BATCH = 1 << 20


class Level(NamedTuple):
    """The nodes at one depth. Node i is the parent of `FANOUT` nodes starting at `i * FANOUT`."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def find_similar_pairs(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs of sets from `left` and `right` with a Jaccard similarity of at least `percent`.

    `left` and `right` are indices into `sets`; each set must be sorted and non-empty. If the index
    arrays are equal, each pair of distinct indices is returned once.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    min_hashes = np.array([tokens[0] for tokens in sets])
    # Similar sets tend to share a MinHash, so sorting by it places them in the same subtree.
    left, right = (
        rows[np.lexsort((sizes[rows], min_hashes[rows]))] for rows in (left, right)
    )
    bitmaps, height = token_bitmaps(sets), 0
    while FANOUT**height < max(len(left), len(right)):
        height += 1

    left_tree = build_tree(bitmaps[left], sizes[left], height)
    is_self_join = np.array_equal(left, right)
    right_tree = (
        left_tree if is_self_join else build_tree(bitmaps[right], sizes[right], height)
    )
    first, second = traverse(left_tree, right_tree, percent)
    is_distinct = left[first] != right[second]
    return left[first[is_distinct]], right[second[is_distinct]]


def token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per token found in multiple sets.

    No two tokens share a bit, so the bits common to two rows are exactly their sets' intersection.
    """
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    num_words = np.count_nonzero(is_shared) // 64 + 1
    rows = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    bits = (rows * num_words * 64 + (np.cumsum(is_shared) - 1)[token_ids])[
        is_shared[token_ids]
    ]
    words = np.zeros(len(sets) * num_words, np.int64)
    np.add.at(words, bits // 64, 1 << (bits % 64))
    return words.view(np.uint64).reshape(len(sets), num_words)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, height: int) -> list[Level]:
    """Build a signature tree and return its levels from the root down to the individual sets."""
    levels = [Level(bitmaps, sizes, sizes)]
    for _ in range(height):
        children = levels[-1]
        starts = np.arange(0, len(children.bitmaps), FANOUT)
        levels.append(
            Level(
                np.bitwise_or.reduceat(children.bitmaps, starts),
                np.minimum.reduceat(children.smallest, starts),
                np.maximum.reduceat(children.largest, starts),
            )
        )
    return levels[::-1]


def traverse(
    left: list[Level], right: list[Level], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse two trees together and return the leaf pairs that may reach `percent` similarity."""
    first = second = np.zeros(1, np.int64)
    first_child, second_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    for left_level, right_level in zip(left, right, strict=True):
        first = (first[:, None] * FANOUT + first_child).ravel()
        second = (second[:, None] * FANOUT + second_child).ravel()
        is_valid = (first < len(left_level.bitmaps)) & (
            second < len(right_level.bitmaps)
        )
        if left is right:
            is_valid &= first <= second
        first, second = first[is_valid], second[is_valid]

        max_overlap = np.minimum(
            _common_bits(left_level.bitmaps, right_level.bitmaps, first, second),
            np.minimum(left_level.largest[first], right_level.largest[second]),
        )
        left_size = np.maximum(left_level.smallest[first], max_overlap)
        right_size = np.maximum(right_level.smallest[second], max_overlap)
        can_match = 100 * max_overlap >= percent * (
            left_size + right_size - max_overlap
        )
        first = first[can_match]
        second = second[can_match]
    return first, second


def _common_bits(
    ours: np.ndarray, theirs: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(first), np.int64)
    batch_size = max(WORDS_PER_BATCH // ours.shape[1], 1)
    for start in range(0, len(first), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            ours[first[batch]] & theirs[second[batch]]
        ).sum(axis=1)
    return counts
