"""Near-duplicate detection for embeddings using a forest of random-projection spill trees."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.llm.arrays import flatten_lists, list_array, local_components, splitmix64
from playhead.operators.dedup import last_per_key
from playhead.operators.graphs import connected_components
from playhead.operators.joins import lookup, join_salted_by_column, with_group_totals
from playhead.runtime import spill

MAX_TREES = 256
MAX_DEPTH = 48
LEVELS_PER_STEP = 4
DIRECTIONS_PER_LEVEL = 4
MAX_QUANTIZED_VALUE = 127
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the spill tree forest.

    Each node splits its vectors by a random hyperplane. A vector closer to the plane than `spill`
    times the maximum near-duplicate distance goes to both children. Splitting stops at `leaf_size`
    vectors, or after `depth` levels. With the defaults, a pair exactly at a threshold of 0.98 is
    separated by 3% of splits, and recall across all trees is still 99% at full depth.
    """

    trees: int = 8
    leaf_size: int = 1024
    spill: float = 0.25
    depth: int = 24
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.trees <= MAX_TREES
            and 0 < self.depth <= MAX_DEPTH
            and self.leaf_size > 1
        ):
            raise ValueError(
                f"a forest has 1 to {MAX_TREES} trees, 1 to {MAX_DEPTH} levels "
                "and leaves of at least 2 vectors"
            )

    def paths(
        self, unit_vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors to full depth and return parallel arrays of row indices and paths.

        A path encodes the tree id followed by one bit per level, so its prefixes are its node ids.
        """
        margin = self.spill * math.sqrt(2 - 2 * threshold)
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        rows, tree_ids = np.divmod(
            np.arange(len(unit_vectors) * self.trees), self.trees
        )
        nodes = MAX_TREES + tree_ids
        for level in range(self.depth):
            planes = rng.standard_normal(
                (unit_vectors.shape[1], self.trees * DIRECTIONS_PER_LEVEL)
            )
            tree_ids = (nodes >> level) - MAX_TREES
            plane_ids = (
                tree_ids * DIRECTIONS_PER_LEVEL
                + splitmix64(nodes) % DIRECTIONS_PER_LEVEL
            )
            projections = (unit_vectors @ planes)[rows, plane_ids]
            below = projections < margin
            above = projections >= -margin
            rows = np.concatenate([rows[below], rows[above]])
            nodes = np.concatenate([2 * nodes[below], 2 * nodes[above] + 1])
        return rows, nodes


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster near-duplicate embeddings into `vec_id`, `n_links`, `component_id` and `kept`.

    Two rows are linked if they have the same `label`, share a leaf of the forest, and the
    double-precision cosine similarity of their `embedding` is at least `threshold`. Each connected
    component is identified by its minimum id, which is the row kept. Identical vectors are indexed
    once, and leaves emit link counts and component roots rather than all pairs. A leaf that is
    still oversized at full depth is compared exhaustively, in tiles distributed across tasks.

    The forest stores vectors quantized to one byte per dimension. A full-precision vector is sent
    only to tiles where the quantized codes, allowing for worst-case error, cannot rule out a link.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Rows with a null id are
    dropped, duplicate rows count as one vector, other columns are ignored, and empty input gives
    an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    rows = rows.filter(F.col("vec_id").isNotNull())
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    valid_rows = rows.filter(
        F.col("label").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    )
    valid_rows = valid_rows.withColumn("digest", digest)
    space = F.struct("label", F.size("embedding").alias("length")).alias("space")
    quantized = valid_rows.select(
        "vec_id", "digest", space, _quantize_embedding().alias("code")
    )
    quantized = spill(last_per_key(quantized, ["vec_id"], ["digest"]))
    exact_groups = spill(_group_identical_vectors(quantized))
    representatives = exact_groups.filter("vec_id = representative")

    codes = spill(quantized.drop("digest").join(representatives, "vec_id", "left_semi"))
    leaves = _assign_leaves(
        codes.select("vec_id", "space", _tree_paths(forest, threshold)), forest
    )
    candidates = spill(_candidate_tile_assignments(codes, leaves, threshold)).join(
        representatives, "vec_id"
    )
    edges = spill(_verify_edges(candidates, valid_rows, threshold))

    link_counts = edges.groupBy(F.col("vec_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(edges.selectExpr("vec_id AS a", "root AS b"))
    linked = link_counts.join(roots, "node", "left").withColumnRenamed(
        "node", "representative"
    )
    members = join_salted_by_column(
        exact_groups, linked, ["representative"], "vec_id", "left"
    )
    component_id = F.coalesce("root", "representative", "vec_id")
    all_ids = rows.select("vec_id").distinct()
    return all_ids.join(members, "vec_id", "left").select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _group_identical_vectors(vectors: DataFrame) -> DataFrame:
    """Return each `vec_id` with the row count (`copies`) and minimum id of its `digest` group."""
    totals = {"representative": F.min("vec_id"), "copies": F.count("*")}
    return with_group_totals(
        vectors.select("vec_id", "digest"), ["digest"], "vec_id", **totals
    )


def _quantize_embedding() -> Column:
    """Quantize `embedding` to int8, scaling each vector by its maximum absolute value."""

    @F.arrow_udf("array<tinyint>")
    def quantize(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        values = flatten_lists(vectors).astype(np.float64)
        max_abs = np.maximum.reduceat(np.abs(values), np.cumsum(lengths) - lengths)
        scaled = values / np.repeat(max_abs, lengths) * MAX_QUANTIZED_VALUE
        return list_array(lengths, np.rint(scaled).astype(np.int8))

    return quantize("embedding")


def _tree_paths(forest: ForestConfig, threshold: float) -> Column:
    @F.arrow_udf("array<long>")
    def compute_paths(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        parent_rows, paths = [], []
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            rows, nodes = forest.paths(_unit_vectors(vectors.take(indices)), threshold)
            parent_rows.append(indices[rows])
            paths.append(nodes)
        parent_rows = np.concatenate(parent_rows)
        paths = np.concatenate(paths)
        return list_array(np.bincount(parent_rows), paths[np.argsort(parent_rows)])

    return compute_paths("code").alias("paths")


def _assign_leaves(vectors: DataFrame, forest: ForestConfig) -> DataFrame:
    """Assign each `vec_id` to its non-singleton leaves, with each leaf's `node` and `blocks` count.

    Each iteration counts the vectors per node and descends only into oversized nodes. Paths are not
    shuffled as long as the counts fit in a broadcast. The first iteration handles the root, which
    all trees share.
    """
    assignments = vectors.withColumn("node", F.lit(0).cast("long"))
    leaves = []
    for levels_left in [*range(forest.depth, 0, -LEVELS_PER_STEP), 0]:
        node_sizes = spill(
            assignments.groupBy("space", "node").agg(F.count("*").alias("size"))
        )
        with_sizes = lookup(
            assignments, node_sizes.filter("size > 1"), ["space", "node"]
        )
        is_leaf = (F.col("size") <= forest.leaf_size) | F.lit(levels_left == 0)
        leaves.append(with_sizes.filter(is_leaf))
        if node_sizes.filter(~is_leaf).isEmpty():
            break
        oversized = spill(
            with_sizes.filter(~is_leaf).select("vec_id", "space", "paths")
        )
        assignments = _explode_nodes(oversized, max(levels_left - LEVELS_PER_STEP, 0))
    num_blocks = F.ceil(F.col("size") / forest.leaf_size).alias("blocks")
    return reduce(DataFrame.unionByName, leaves).select("vec_id", "node", num_blocks)


def _explode_nodes(df: DataFrame, levels_left: int) -> DataFrame:
    """Explode each vector into one row per `node` at height `levels_left`, with its paths."""

    def node_id(path: Column) -> Column:
        return F.shiftright(path, levels_left)

    nodes = df.withColumn(
        "node", F.explode(F.array_distinct(F.transform("paths", node_id)))
    )
    return nodes.withColumn(
        "paths", F.filter("paths", lambda path: node_id(path) == F.col("node"))
    )


def _candidate_tile_assignments(
    codes: DataFrame, leaves: DataFrame, threshold: float
) -> DataFrame:
    """Assign each `vec_id` to every `tile` of its leaves in which it has a candidate match.

    A tile is a pair of blocks from one leaf. Each assignment also records the `side` of the
    vector's block and, in `earlier`, the vector's leaves that sort before this one.
    """
    sorted_leaves = F.sort_array(F.collect_list(F.struct("node", "blocks"))).alias(
        "leaves"
    )
    block_pair = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    assignments = (
        codes.join(leaves.groupBy("vec_id").agg(sorted_leaves), "vec_id")
        .select("*", F.posexplode("leaves").alias("place", "leaf"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("leaf.blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("leaf.blocks") - 1)))
        .select(
            F.struct("space", "leaf.node", *block_pair).alias("tile"),
            F.signum(F.col("block") - F.col("other")).alias("side"),
            F.slice("leaves.node", 1, F.col("place")).alias("earlier"),
            "vec_id",
            "code",
        )
    )

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        pairs = _find_new_pairs(
            tile, "code", quantized_threshold(threshold, _to_matrix(tile["code"]))
        )
        return tile.drop_columns("code").take(np.unique(pairs))

    return assignments.groupBy("tile").applyInArrow(
        prefilter_tile, assignments.drop("code").schema
    )


def quantized_threshold(threshold: float, codes: np.ndarray) -> float:
    """Return a lower bound on the cosine similarity of codes whose vectors meet `threshold`.

    Rounding changes each element by at most 0.5, which bounds the angular error of a vector.
    """
    error = math.sqrt(codes.shape[1]) / 2 / np.linalg.norm(codes, axis=1).min()
    angle = math.acos(threshold) + 2 * math.asin(min(error, 1))
    return math.cos(min(angle, math.pi)) - ROUNDING_TOLERANCE


def _verify_edges(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates per tile, returning `links` counts and minimum connected ids (`root`)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.drop_columns("tile").sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        first, second = _find_new_pairs(tile, "embedding", threshold)
        link_counts = np.zeros(len(ids), np.int64)
        np.add.at(link_counts, first, copies[second])
        np.add.at(link_counts, second, copies[first])
        linked, roots = local_components(first, second)
        return pa.table(
            {"vec_id": ids[linked], "links": link_counts[linked], "root": ids[roots]}
        )

    join_keys = ["vec_id", "digest"]
    embeddings = (
        vectors.select(*join_keys, "embedding")
        .join(candidates, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    tiles = (
        candidates.join(embeddings, join_keys)
        .drop("digest", "representative")
        .groupBy("tile")
    )
    return tiles.applyInArrow(verify_tile, "vec_id long, links long, root long")


def _find_new_pairs(tile: pa.Table, column: str, threshold: float) -> np.ndarray:
    """Find row pairs similar on `column`, reporting each pair only in its first shared leaf."""
    unit_vectors = _unit_vectors(tile[column])
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    rows, columns = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
    pairs = np.stack([left[rows], right[columns]])
    pairs = pairs[:, (sides[pairs[0]] != 0) | (pairs[0] < pairs[1])]
    return pairs[:, ~_share_earlier_leaf(tile["earlier"].combine_chunks(), *pairs)]


def _share_earlier_leaf(
    leaves: pa.ListArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the row pairs whose leaf lists intersect."""
    parent_rows = pc.list_parent_indices(leaves).to_numpy()
    in_pair = np.isin(parent_rows, first) | np.isin(parent_rows, second)
    unique_leaves, leaf_indices = np.unique(
        flatten_lists(leaves)[in_pair], return_inverse=True
    )
    masks = np.zeros((len(unique_leaves) // 64 + 1, len(leaves)), np.int64)
    np.bitwise_or.at(
        masks, (leaf_indices // 64, parent_rows[in_pair]), 1 << (leaf_indices % 64)
    )
    shares_leaf = np.zeros(len(first), bool)
    for mask in masks:
        shares_leaf |= (mask[first] & mask[second]) != 0
    return shares_leaf


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(vectors).astype(np.float64).reshape(len(vectors), -1)


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_matrix(vectors)
    # Scale first to avoid overflow or underflow when squaring very large or small values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
