"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns, regardless of their names.

In all stages, null text is treated as empty and text is never truncated. Exact deduplication also
drops duplicate rows and rows with a null id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from playhead.llm.exact_dedup import drop_exact_duplicates
from playhead.llm.jaccard.join import drop_near_duplicates
from playhead.llm.jobs import read_corpus_table, tokenize_documents, toxicity_model
from playhead.llm.mixing import apply_mix, cyclic_weights, plan_mix
from playhead.llm.toxicity.scoring import drop_toxic
from playhead.runtime import resolve_output_dir, write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and include a digest of the decoded tokens to verify the round trip."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each as Parquet to `target/<stage>`."""
    output_dir = resolve_output_dir(spark, target)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
