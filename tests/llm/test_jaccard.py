"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playhead.llm.jaccard import blocking, join, signature_tree
from playhead.llm.jaccard.join import (
    ChunkSize,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from playhead.llm.jaccard.shingles import shingle_sets
from playhead.llm.jobs import near_duplicates
from tests.llm.support import (
    assert_matches_sql_spec,
    documents,
    reference_connected_components,
    ascii_lower,
    split_words,
)
from tests.support import collect_sorted_rows


def make_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in shingles.items()
    )


def make_numbered_words(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def make_near_duplicates(count: int, seed: int) -> list[tuple]:
    """Generate lightly edited copies of a few base texts; about a third share a common prefix."""
    rng = random.Random(seed)
    texts = [
        make_numbered_words(0, rng.randint(8, 150), f"o{n}_").split() for n in range(12)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = [f"x{rng.randrange(40)}"]
        texts.append(words)
    common_prefix = make_numbered_words(0, 30, "common") + " "
    ids = rng.sample(range(-count, 10 * count), count)
    return [
        (n, common_prefix * (n % 3 == 0) + " ".join(words))
        for n, words in zip(ids, texts)
    ]


def test_job_matches_sql_spec(spark, sample_dir):
    assert_matches_sql_spec(
        near_duplicates(spark, sample_dir), sample_dir, "near_duplicates"
    )


@pytest.mark.parametrize("width, percent, hot", [(5, 80, 500), (5, 80, 10), (2, 90, 4)])
def test_small_chunks_and_hot_shingles_match_brute_force(
    spark, monkeypatch, width, percent, hot
):
    monkeypatch.setattr(blocking, "HOT_IN_CORPUS", hot)
    rows = make_near_duplicates(500, seed=hot)
    clusters_df = cluster_by_jaccard(
        documents(spark, rows), width, percent, ChunkSize(documents=4)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        rows, width, percent
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "One two"),
        (5, " one\x0b\x0cTWO "),
        (6, "one two"),
        (7, make_numbered_words(0, 14)),
        (8, make_numbered_words(0, 12)),
        (9, make_numbered_words(0, 14, "v")),
        (10, make_numbered_words(0, 11, "v")),
        (11, make_numbered_words(0, 300_000, "long")),
        (12, make_numbered_words(20_000, 310_000, "long")),
        (13, "again " * 50),
        (13, "again " * 50),
        (None, "one two"),
    ]
    assert collect_sorted_rows(cluster_by_jaccard(documents(spark, rows))) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 10, 7),
        (8, 8, 7),
        (9, 10, 9),
        (10, 7, 10),
        (11, 299_996, 11),
        (12, 289_996, 11),
        (13, 1, 13),
    ]


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    tile_counts, original_links = [], join._links

    def links_spy(texts_df, chunks_df, tiles_df, *args):
        tile_counts.append(tiles_df.distinct().count())
        return original_links(texts_df, chunks_df, tiles_df, *args)

    monkeypatch.setattr(join, "_links", links_spy)
    docs_df = documents(
        spark, [(n, f"{make_numbered_words(0, 60)} own{n}") for n in range(2000)]
    )
    clusters_df = cluster_by_jaccard(docs_df, chunk_size=ChunkSize(documents=20))
    assert set(collect_sorted_rows(clusters_df, "component_id")) == {(0,)}
    assert sum(tile_counts) <= 2 * 2000 / 20


def test_empty_input(spark):
    docs_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and deduplicated_df.isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉ \n\x1c", max_size=30), min_size=1), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    unhashed = [make_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
)
def test_tree_traversal_matches_brute_force(sets, percent):
    indices = np.arange(len(sets))
    arrays = [np.array(sorted(shingle_set)) for shingle_set in sets]
    pairs = zip(
        *signature_tree.find_similar_pairs(arrays, indices, indices, percent),
        strict=True,
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs) == [
        (a, b)
        for a, b in combinations(indices, 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def test_tree_traversal_prunes_dissimilar_subtrees(monkeypatch):
    comparison_counts = []
    original_common_bits = signature_tree._common_bits

    def common_bits_spy(left_signatures, right_signatures, left_indices, right_indices):
        comparison_counts.append(len(left_indices))
        return original_common_bits(
            left_signatures, right_signatures, left_indices, right_indices
        )

    monkeypatch.setattr(signature_tree, "_common_bits", common_bits_spy)
    duplicated_sets = [np.arange(50) + 50 * (n % 256) for n in range(512)]
    left_matches, _ = signature_tree.find_similar_pairs(
        duplicated_sets, np.arange(512), np.arange(512), 80
    )
    assert len(left_matches) == 256
    assert sum(comparison_counts) < 0.02 * 512 * 511 / 2
