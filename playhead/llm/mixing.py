"""Mix sources to target weights with whole documents, fitting each word budget by subset sum."""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playhead.llm.documents import replicate_documents, text_or_empty
from playhead.llm.knapsack import fit_budget
from playhead.operators.joins import lookup, hash_salt
from playhead.operators.ordering import with_row_number
from playhead.runtime import collect_scalar, spill

WORD = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is `share` of the total word count, split across sources by `weights`, a table of
    `(source, weight)`. Each target is capped at `max_repeats` times the source's word count, and
    the excess is redistributed by weight. Each source gets as many full passes as fit its target.
    For the remaining budget, a knapsack over its length histogram chooses how many documents of
    each length get an extra copy, and `seed` determines which ones. The result does not depend on
    row order or partitioning.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`,
    `source` and `copies`.

    Null is treated as a regular source, and sources without a positive weight get no budget. Texts
    that are null or contain no words have size 0 and get no copies. Texts are never truncated, so a
    source with a few very long documents gets the closest achievable total. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "the share cannot be negative, and a document may be taken at least once"
        )
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    doc_sizes = spill(
        docs.filter("doc_id IS NOT NULL").select("doc_id", _source_join_key(), size)
    )
    salted_docs = spill(
        doc_sizes.dropDuplicates(["doc_id"])
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("cell", hash_salt("draw"))
    )
    # `cell` salts each length group to avoid skew, so no single task ranks all of its documents.
    cell_counts = spill(salted_docs.groupBy("origin", "size", "cell").count())
    source_targets = _compute_source_targets(cell_counts, weights, share, max_repeats)
    quotas = _compute_cell_quotas(cell_counts, source_targets, seed)

    cell_keys = ["origin", "size", "cell"]
    rank = F.row_number().over(Window.partitionBy(cell_keys).orderBy("draw", "doc_id"))
    return (
        salted_docs.join(quotas, cell_keys)
        .withColumn("copies", F.col("passes") + (rank <= F.col("quota")).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "copies",
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to a plan from `plan_mix`, preserving all columns."""
    return replicate_documents(docs, plan)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    numbered = with_row_number(sources, [], ["unnamed", "source"], "place")
    weight = F.get(
        F.lit([float(value) for value in cycle]), (F.col("place") - 1) % len(cycle)
    )
    return numbered.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap `source` in a null-safe join key: unlike bare nulls, null struct fields match."""
    return F.struct("source").alias("origin")


def _compute_source_targets(
    cell_counts: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Return the `source_size` and `target` word counts for each `origin`."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = spill(
        cell_counts.groupBy("origin")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_repeats
    budget = share * (collect_scalar(sources, F.sum("source_size")) or 0)

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, capped_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
    target = F.least(weight * words_per_weight, cap.cast("double"))
    return sources.select("origin", "source_size", target.alias("target"))


def _compute_cell_quotas(
    cell_counts: DataFrame, source_targets: DataFrame, seed: int
) -> DataFrame:
    """Return each cell's number of full `passes` and `quota` of documents that get an extra copy.

    Each Arrow group has one row per distinct document length in a source, so its size is bounded
    by about sqrt(2 * source word count).
    """
    lengths = cell_counts.groupBy("origin", "size").agg(
        F.sum("count").alias("documents")
    )
    lengths = lookup(lengths, source_targets, ["origin"])
    schema = lengths.selectExpr("*", "0L AS passes", "0L AS extra").schema.toNullable()
    fitted = lengths.groupBy("origin").applyInArrow(
        lambda table: _fit_source(table, seed), schema
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("origin", "size").orderBy("cell")
    )
    quota = F.col("extra") - (cumulative_count - F.col("count"))
    return cell_counts.join(fitted, ["origin", "size"]).withColumn("quota", quota)


def _fit_source(table: pa.Table, seed: int) -> pa.Table:
    table = table.sort_by("size")
    (source,) = table.slice(0, 1).to_pylist()
    lengths = table["size"].to_numpy()
    counts = table["documents"].to_numpy()
    passes, extra = np.zeros((2, len(table)), np.int64)
    if source["source_size"]:
        nonempty = lengths > 0
        rng = np.random.default_rng(zlib.crc32(repr((seed, source["origin"])).encode()))
        passes[nonempty], remainder = divmod(
            math.floor(source["target"] + 0.5), source["source_size"]
        )
        extra[nonempty] = fit_budget(
            lengths[nonempty], counts[nonempty], remainder, rng
        )
    return table.append_column("passes", [passes]).append_column("extra", [extra])
