"""Near-duplicate document clustering: connected components of the exact Jaccard self-join.

A single signature tree over the whole corpus would saturate its bitmaps near the root and prune
nothing. Instead, candidate documents (see `blocking`) are partitioned into chunks of bounded size,
each chunk becomes a tree, and a task traverses the two trees of a tile (a pair of chunks).

The first pass processes a number of tiles linear in the number of chunks, which is enough to
connect a large group of near duplicates. The second pass processes all remaining tiles that could
still merge two components.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.llm.arrays import flatten_lists, list_array, local_components
from playhead.llm.documents import (
    select_texts_with_id,
    keep_documents,
    prefilter_by_ids,
)
from playhead.llm.jaccard.blocking import assign_blocks, summarize_shingle_sets
from playhead.llm.jaccard.shingles import iter_shingle_batches
from playhead.llm.jaccard.signature_tree import find_similar_pairs
from playhead.operators.graphs import connected_components
from playhead.operators.joins import join_salted_by_column, with_group_totals
from playhead.runtime import spill

CHUNKS_PER_LEAD = 8


class ChunkSize(NamedTuple):
    """Approximate size limits per signature tree. These bound memory and do not affect results."""

    documents: int = 512
    shingles: int = 500_000


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    chunk_size: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the minimum id in its cluster.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at
    least `percent` (inclusive). Shingles are compared by 64-bit hash, which is the only
    approximation. Documents with identical sets are compared through a single representative.

    A text with fewer than `width` words yields one shingle. A null or blank text yields none and
    has no links. Texts are never truncated. Rows with a null id are dropped, duplicate rows count
    as one document, other columns are ignored, and empty input gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles have at least one word, and the similarity is 1 to 100 percent"
        )
    texts = select_texts_with_id(docs)
    fingerprints, hot_shingles = summarize_shingle_sets(texts, width)
    exact_groups = spill(_group_identical_sets(fingerprints))
    members = spill(assign_blocks(texts, exact_groups, hot_shingles, width, percent))

    chunks = _assign_chunks(members.withColumn("stray", F.lit(False)), chunk_size)
    roots = connected_components(
        _links(texts, chunks, _initial_tiles(chunks), width, percent)
    )

    unresolved = spill(_unresolved_members(members, chunks, roots))
    if not unresolved.isEmpty():
        chunks = _assign_chunks(unresolved, chunk_size)
        edges = _links(
            texts, chunks, _remaining_tiles(unresolved, chunks), width, percent
        )
        roots = connected_components(edges.union(roots))

    roots = roots.withColumnRenamed("node", "representative")
    return join_salted_by_column(
        exact_groups, roots, ["representative"], "doc_id", "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, representative) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the minimum-id document of each `cluster_by_jaccard` cluster, with all its columns."""
    clusters = cluster_by_jaccard(docs, width, percent)
    return keep_documents(docs, clusters.filter("doc_id = component_id"))


def _group_identical_sets(fingerprints: DataFrame) -> DataFrame:
    """Return each `doc_id` and `size` with `representative`, the minimum id with the same set."""
    groups = with_group_totals(
        fingerprints, ["digest"], "doc_id", least=F.min("doc_id")
    )
    return groups.selectExpr(
        "doc_id", "size", "if(size > 0, least, doc_id) AS representative"
    ).dropDuplicates(["doc_id"])


def _assign_chunks(members: DataFrame, size: ChunkSize) -> DataFrame:
    """Assign each `doc_id` one `chunk` and a `lead`, the chunk in its group to compare with first.

    Documents are grouped (`home`) by the minimum id of their largest block, so near duplicates
    usually share a group regardless of how many blocks they are in. Documents flagged as `stray`
    get separate chunks.
    """
    groups = members.groupBy("doc_id").agg(
        F.xxhash64(
            F.max_by("first", F.struct("members", "block")), F.max("stray")
        ).alias("home"),
        F.greatest(F.max("size") / size.shingles, F.lit(1 / size.documents)).alias(
            "load"
        ),
    )
    # Integer sums are order-independent, so chunking stays deterministic across task retries.
    num_chunks = F.ceil(F.sum(F.ceil(F.col("load") * 1e6)) / 1e6)
    chunk_index = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    return spill(
        with_group_totals(groups, ["home"], "doc_id", pieces=num_chunks).select(
            "doc_id",
            F.xxhash64("home", chunk_index).alias("chunk"),
            F.xxhash64("home", F.floor(chunk_index / CHUNKS_PER_LEAD)).alias("lead"),
        )
    )


def _initial_tiles(chunks: DataFrame) -> DataFrame:
    """Pair each chunk with itself and with its lead chunk."""
    return chunks.select("chunk", F.explode(F.array("chunk", "lead")).alias("other"))


def _unresolved_members(
    members: DataFrame, chunks: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of blocks that span multiple chunks and multiple components.

    A member is flagged as `stray` if it is outside the most common component in its block.
    """
    labeled = (
        members.join(chunks, "doc_id")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
    )
    unresolved_blocks = (
        labeled.groupBy("block", "root")
        .agg(
            F.count("*").alias("held"),
            F.min("chunk").alias("low"),
            F.max("chunk").alias("high"),
        )
        .groupBy("block")
        .agg(
            F.max_by("root", F.struct("held", "root")).alias("main"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        )
        .filter("is_open")
    )
    return join_salted_by_column(
        labeled, unresolved_blocks, ["block"], "doc_id"
    ).select(*members.columns, (F.col("root") != F.col("main")).alias("stray"))


def _remaining_tiles(members: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pair each chunk containing a `stray` member of a block with every chunk that block spans."""
    block_chunks = spill(
        members.join(chunks, "doc_id")
        .groupBy("block", "chunk")
        .agg(F.max("stray").alias("stray"))
    )
    outliers = block_chunks.filter("stray").selectExpr("block", "chunk AS other")
    return join_salted_by_column(block_chunks, outliers, ["block"], "chunk").select(
        "chunk", "other"
    )


def _links(
    texts: DataFrame, chunks: DataFrame, tiles: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return edges `(a, b)` connecting all matches in `tiles`, one per linked document and tile."""

    def shingle_texts(batches):
        for ids, sets in iter_shingle_batches(batches, width):
            shingles = list_array(map(len, sets), np.concatenate(sets))
            yield pa.record_batch({"doc_id": ids, "shingles": shingles})

    sets = prefilter_by_ids(texts, chunks).mapInArrow(
        shingle_texts, "doc_id long, shingles array<long>"
    )
    assignments = (
        tiles.select(
            F.array_distinct(F.sort_array(F.array("chunk", "other"))).alias("tile")
        )
        .distinct()
        .select("tile", F.posexplode("tile").alias("side", "chunk"))
        .join(chunks, "chunk")
        .select("tile", "side", "doc_id")
    )
    grouped = assignments.join(sets, "doc_id").groupBy("tile")
    return grouped.applyInArrow(
        lambda tile: _find_tile_edges(tile, percent), "a long, b long"
    )


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    sides = tile["side"].to_numpy()
    ends = np.cumsum(pc.list_value_length(tile["shingles"]).to_numpy())
    sets = np.split(flatten_lists(tile["shingles"]), ends[:-1])
    last_side = len(tile["tile"][0]) - 1
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == last_side)
    first, second = find_similar_pairs(sets, left, right, percent)
    return pa.table(list(local_components(ids[first], ids[second])), names=["a", "b"])
