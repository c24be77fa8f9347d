"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playhead.llm.embedding_dedup import (
    ForestConfig,
    cluster_embeddings,
    quantized_threshold,
)
from playhead.llm.jobs import embedding_duplicates
from tests.llm.support import (
    assert_matches_sql_spec,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (vectors @ vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)


def test_job_matches_sql_spec(spark, large_dir):
    result_df = embedding_duplicates(spark, large_dir)
    assert_matches_sql_spec(result_df, large_dir, "embedding_duplicates")


def test_deep_tree_recall_on_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.standard_normal((1000, 32)))
    vectors = np.vstack(
        [
            centres,
            rotate_to_cosine(centres, 0.9801, rng),
            rotate_to_cosine(centres, 0.9799, rng),
        ]
    )
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    actual = np.array(
        collect_sorted_rows(
            cluster_embeddings(embeddings_df, forest=ForestConfig(leaf_size=4))
        )
    )
    expected_degrees = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual[:, 1] <= expected_degrees).all()
    assert actual[:, 1].sum() >= 0.99 * expected_degrees.sum()


def test_recall_at_full_depth():
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((2000, 64)))
    centre_paths, rotated_paths = (
        set(zip(*ForestConfig().paths(vectors, 0.98), strict=True))
        for vectors in (centres, rotate_to_cosine(centres, 0.98, rng))
    )
    assert len({row for row, _ in centre_paths & rotated_paths}) >= 0.98 * len(centres)


def test_unsplittable_leaves_are_compared_exhaustively_without_duplicate_edges(spark):
    rng = np.random.default_rng(3)
    dense_cluster = rotate_to_cosine(l2_normalize(np.ones((300, 16))), 0.985, rng)
    vectors = np.vstack([dense_cluster, dense_cluster[:40], dense_cluster[:5]])
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    clusters_df = cluster_embeddings(
        embeddings_df, forest=ForestConfig(leaf_size=50, spill=3, depth=2, trees=3)
    )
    adjacency = brute_force_adjacency(vectors)
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    assert collect_sorted_rows(clusters_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


@pytest.mark.parametrize("length", [2, 16, 768])
@pytest.mark.parametrize("threshold", [-1, 0.5, 0.98, 1])
def test_int8_quantization_has_no_false_negatives(length, threshold):
    rng = np.random.default_rng(4)
    centres = l2_normalize(rng.standard_cauchy((300, length)))
    for pair in np.stack([centres, rotate_to_cosine(centres, threshold, rng)], axis=1):
        quantized = np.rint(127 * pair / np.abs(pair).max(axis=1, keepdims=True))
        assert np.dot(*l2_normalize(quantized)) >= quantized_threshold(
            threshold, quantized
        )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300, 1e-300], 0),
        (4, [1.0, 1.0], 1),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0, 0.0], 0),
        (8, [-1.0, -1.0], 0),
        (None, [1.0, 1.0], 0),
        *((n, vector, 0) for n, vector in enumerate(2 * invalid_vectors, 9)),
    ]
    assert collect_sorted_rows(cluster_embeddings(make_embeddings_df(spark, rows))) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((n, 0, n, True) for n in range(4, 21)),
    ]


def test_empty_input(spark):
    assert collect_sorted_rows(cluster_embeddings(make_embeddings_df(spark, []))) == []


def test_forest_config_rejects_depth_that_overflows_paths():
    with pytest.raises(ValueError):
        ForestConfig(depth=60)
