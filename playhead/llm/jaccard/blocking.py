"""Candidate blocking, so that signature trees are built only over potentially similar documents.

Shingles are ordered by ascending document frequency, and those that occur in exactly the same
documents form a block. Two documents have no overlap before their first common block, so they can
be similar only if each has enough shingles from that block on. This prefix filter has no false
negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playhead.llm.arrays import flatten_lists, list_array, run_bounds, splitmix64
from playhead.llm.jaccard.shingles import iter_shingle_batches
from playhead.operators.joins import with_group_totals
from playhead.runtime import collect_scalar, spill

MIN_BUCKETS = 256
POSTINGS_PER_BUCKET = 2_000_000

# Hot shingles are ranked from per-batch counts and never shuffled to a single task. These limits
# affect only the shingle ordering, and any ordering gives the same result.
MAX_HOT_SHINGLES = 100_000
HOT_IN_CORPUS = 500
HOT_SHINGLE_THRESHOLD = 4
_HOT_FREQUENCY = 1 << 60


def summarize_shingle_sets(
    texts: DataFrame, width: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the set `size` and `digest` per `doc_id`, and hot shingles by ascending frequency."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "digest": pa.binary(),
            "shingle": pa.int64(),
            "size": pa.int64(),
        }
    )

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, sets in iter_shingle_batches(batches, width):
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            sizes = [len(shingles) for shingles in sets]
            yield pa.record_batch(
                [ids, digests, [None] * len(ids), sizes], schema=schema
            )
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            is_hot = counts >= HOT_SHINGLE_THRESHOLD
            nulls = [None] * np.count_nonzero(is_hot)
            yield pa.record_batch(
                [nulls, nulls, shingles[is_hot], counts[is_hot]], schema=schema
            )

    stats = spill(texts.mapInArrow(summarize_batches, from_arrow_schema(schema)))
    top_shingles = (
        stats.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("size").alias("holders"))
        .where(F.col("holders") >= HOT_IN_CORPUS)
        .orderBy(F.desc("holders"), "shingle")
        .take(MAX_HOT_SHINGLES)
    )
    fingerprints = stats.where("doc_id IS NOT NULL").drop("shingle")
    return fingerprints, np.array(
        [row.shingle for row in reversed(top_shingles)], np.int64
    )


def assign_blocks(
    texts: DataFrame, exact_groups: DataFrame, hot: np.ndarray, width: int, percent: int
) -> DataFrame:
    """Assign the representatives in `exact_groups` to blocks so that similar pairs share a `block`.

    Each row has a `doc_id` and its set `size`, plus the block's document count (`members`) and
    minimum id (`first`).
    """
    num_postings = collect_scalar(exact_groups, F.sum("size")) or 0
    buckets = max(MIN_BUCKETS, num_postings // POSTINGS_PER_BUCKET)
    sizes = exact_groups.where("doc_id = representative").select("doc_id", "size")
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("frequency"), "block")
    members = spill(
        _build_postings(texts, hot, width, buckets)
        .groupBy("bucket")
        .applyInArrow(
            _count_shared_shingles,
            "doc_id long, frequency long, block long, shingles long",
        )
        .groupBy("doc_id", "frequency", "block")
        .agg(F.sum("shingles").alias("shingles"))
        .join(sizes, "doc_id")
        .select(
            "doc_id",
            "size",
            "block",
            F.sum("shingles").over(suffix_window).alias("remaining"),
        )
        .where(100 * F.col("remaining") >= percent * F.col("size"))
    )
    totals = {
        "members": F.count("*"),
        "first": F.min("doc_id"),
        "smallest": F.min("size"),
    }
    can_match = (100 + percent) * F.col("remaining") >= percent * (
        F.col("size") + F.col("smallest")
    )
    return (
        with_group_totals(members, ["block"], "doc_id", **totals)
        .where(can_match & (F.col("members") > 1))
        .drop("remaining", "smallest")
    )


def _build_postings(
    texts: DataFrame, hot: np.ndarray, width: int, buckets: int
) -> DataFrame:
    """Build shingle postings, packed by `bucket` as parallel lists of `keys` and `doc_ids`.

    A key is 32 bits of the shingle's hash. Colliding shingles fall into one block, which can only
    add comparisons. Hot shingles are partitioned by document into negative buckets, keyed by rank.
    """
    ranks = np.argsort(hot)
    sorted_hot = hot[ranks]

    def pack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in iter_shingle_batches(batches, width):
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(ids, [len(shingle_set) for shingle_set in sets])
            bucket = (shingles >> 32) % buckets
            keys = shingles.astype(np.int32)
            if len(sorted_hot):
                positions = np.searchsorted(sorted_hot, shingles) % len(sorted_hot)
                is_hot = sorted_hot[positions] == shingles
                bucket[is_hot] = -1 - splitmix64(doc_ids[is_hot]) % buckets
                keys[is_hot] = ranks[positions[is_hot]]
            order = np.argsort(
                bucket.astype(np.min_scalar_type(-buckets)), kind="stable"
            )
            bounds = run_bounds(bucket[order])
            yield pa.record_batch(
                {
                    "bucket": bucket[order[bounds[:-1]]],
                    "keys": list_array(np.diff(bounds), keys[order]),
                    "doc_ids": list_array(np.diff(bounds), doc_ids[order]),
                }
            )

    return texts.mapInArrow(
        pack_postings, "bucket long, keys array<int>, doc_ids array<long>"
    )


def _count_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Count shingles per document and block, excluding shingles unique to one document."""
    keys = flatten_lists(bucket["keys"])
    order = np.argsort(keys)
    keys = keys[order]
    ids = flatten_lists(bucket["doc_ids"])[order]
    if bucket["bucket"][0].as_py() < 0:
        blocks = frequencies = keys.astype(np.int64) + _HOT_FREQUENCY
    else:
        counts = np.diff(run_bounds(keys))
        ids = ids[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        blocks = np.repeat(
            np.add.reduceat(splitmix64(ids), np.cumsum(counts) - counts), counts
        )
        frequencies = np.repeat(counts, counts)
    shared = pa.table({"doc_id": ids, "frequency": frequencies, "block": blocks})
    grouped = shared.group_by(shared.column_names, use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "shingles"}
    )
