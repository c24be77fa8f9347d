"""Exact deduplication by progressive refinement, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.llm.documents import (
    FILTER_WORDS,
    ascii_lower,
    select_texts_with_id,
    keep_documents,
    prefilter_by_ids,
)
from playhead.operators.joins import lookup, with_group_totals
from playhead.runtime import spill

PREFIX_CHARS = 256


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Return each `doc_id` with its duplicate group's `keep_id`, `group_size` and a `kept` flag.

    Texts are duplicates if they are identical after ASCII lowercasing; the largest id is kept.
    Candidates are narrowed by length, then by a hash of their first `prefix_chars` characters, and
    only those that still collide are hashed in full. No text is shuffled: a bitmap of
    `filter_words` 64-bit words selects candidates during the scan (see `prefilter_by_ids`).

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped,
    duplicate rows count as one document, other columns are ignored, and empty input gives an empty
    result.
    """
    texts = select_texts_with_id(docs)
    prefix_hash = F.xxhash64(ascii_lower(F.substring("text", 1, prefix_chars)))
    fingerprints = spill(
        texts.select(
            "doc_id",
            F.octet_length("text").alias("length"),
            prefix_hash.alias("prefix"),
        )
    )
    candidates = filter_shared_prefix(filter_shared_length(fingerprints))
    digests = spill(text_digests(prefilter_by_ids(texts, candidates, filter_words)))
    groups = with_group_totals(
        digests,
        ["text_sha256"],
        "doc_id",
        keep_id=F.max("doc_id"),
        group_size=F.count("*"),
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    all_ids = fingerprints.select("doc_id").distinct()
    return all_ids.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all its columns, per document kept by `find_exact_duplicates`."""
    return keep_documents(docs, find_exact_duplicates(docs).filter("kept"))


def filter_shared_length(fingerprints: DataFrame) -> DataFrame:
    """Keep rows whose `length` occurs more than once."""
    shared_lengths = (
        fingerprints.groupBy("length").count().filter("count > 1").select("length")
    )
    return lookup(fingerprints, shared_lengths, ["length"])


def filter_shared_prefix(fingerprints: DataFrame) -> DataFrame:
    """Keep rows whose `(length, prefix)` key occurs more than once."""
    counts = with_group_totals(
        fingerprints, ["length", "prefix"], "doc_id", alike=F.count("*")
    )
    return counts.filter("alike > 1").drop("alike")


def text_digests(texts: DataFrame) -> DataFrame:
    """Return each `doc_id` with `text_sha256`, the digest of its ASCII-lowercased text."""
    digest = F.sha2(ascii_lower(F.col("text")), 256)
    # `inline` forces the text to be hashed and dropped before the aggregation sorts its input.
    hashed = texts.select("doc_id", F.inline(F.array(F.struct(digest.alias("digest")))))
    return hashed.groupBy("doc_id").agg(F.max("digest").alias("text_sha256"))
