"""Job entry points for the corpus operators. Each takes a SparkSession and an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.llm.bpe import encode_documents
from playhead.llm.chat import render_perspectives
from playhead.llm.documents import select_texts_with_id
from playhead.llm.embedding_dedup import cluster_embeddings
from playhead.llm.exact_dedup import find_exact_duplicates, text_digests
from playhead.llm.jaccard.join import cluster_by_jaccard
from playhead.llm.licenses.scan import base_mentions, scan_licenses
from playhead.llm.mixing import cyclic_weights, plan_mix
from playhead.llm.pii.detect import find_personal_data
from playhead.llm.pii.kinds import KINDS
from playhead.llm.toxicity.scoring import THRESHOLD, ToxicityModel, score_toxicity
from playhead.llm.toxicity.training import fit_toxicity
from playhead.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(table_path(data_dir, name))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.98, marking one of each as kept."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document kept in each group of exact duplicates, with the digest of every text."""
    docs = read_corpus_table(spark, data_dir)
    return find_exact_duplicates(docs).join(
        text_digests(select_texts_with_id(docs)), "doc_id"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, with a mask selecting their turns."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in KINDS if kind.base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix, with source weights cycling through 1, 2, 3 in name order."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of explicit MIT, Apache or GPL mentions."""
    mentions = base_mentions()

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions["label"]).alias("base_labels"),
        format_labels(F.concat(mentions["label"], "licenses")).alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of them held out from training."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(read_corpus_table(spark, data_dir)).drop("token_ids")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `token_ids`, token count, and digests of the ids and the decoded text.

    The multilingual rank file is loaded from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_documents(docs, rank_file, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
