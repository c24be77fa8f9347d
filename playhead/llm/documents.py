"""Shared helpers for corpus operators: document normalization and filtering by id."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.operators.joins import lookup

FILTER_WORDS = 1 << 21


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text` to avoid collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null id, which no result could reference."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # `lower` is many times faster than `translate` and equivalent on pure ASCII.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def keep_documents(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `doc_id` in `keep_ids`."""
    return replicate_documents(
        docs, keep_ids.select("doc_id", F.lit(1).alias("copies"))
    )


def replicate_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to its `copies` count in `plan`.

    Documents missing from the plan and rows with a null id are dropped; duplicate rows count as one
    document. Texts are joined only against ids that need dropping, deduplicating or replicating,
    so they are not shuffled as long as the measured size of those ids allows a broadcast.
    """
    rows = docs.select("doc_id", F.struct("*").alias("document")).filter(
        "doc_id IS NOT NULL"
    )
    changes = (
        rows.selectExpr("doc_id", "1 AS stored", "0 AS copies")
        .union(plan.select("doc_id", F.lit(0), "copies"))
        .groupBy("doc_id")
        .agg((F.sum("stored") > 1).alias("repeated"), F.max("copies").alias("copies"))
        .filter("repeated OR copies <> 1")
    )
    joined = lookup(rows, changes, ["doc_id"], "left").filter(
        "copies IS DISTINCT FROM 0"
    )
    deduplicated = joined.filter("repeated").dropDuplicates(["doc_id"])
    unique_docs = joined.filter("repeated IS NOT TRUE").unionByName(deduplicated)
    copy_index = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))
    return unique_docs.select("document", copy_index).select("document.*")


def prefilter_by_ids(
    texts: DataFrame, doc_ids: DataFrame, words: int = FILTER_WORDS
) -> DataFrame:
    """Filter `texts` to `doc_ids` with a single-hash Bloom filter, without shuffling any text.

    The ids are hashed into a broadcast bitmap of at most `words` 64-bit words. The false positive
    rate grows as the bitmap fills up; there are no false negatives.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(words))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bitmap = doc_ids.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    is_set = (word_index == F.col("word")) & (mask.bitwiseAND(F.col("bits")) != 0)
    return texts.join(F.broadcast(bitmap), is_set, "left_semi")
