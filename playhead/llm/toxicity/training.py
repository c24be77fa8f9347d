"""Learn insult terms and score calibration from labelled documents."""

import warnings
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playhead.llm.arrays import slice_text_batches
from playhead.llm.documents import select_texts
from playhead.llm.logistic import fit_logistic
from playhead.llm.toxicity.lexicon import BUILT_IN_LEXICON, Symbol, expand_terms
from playhead.llm.toxicity.scoring import (
    DEFAULT_CALIBRATION,
    ToxicityModel,
    assess_text,
    normalize_text,
    tokenize,
)
from playhead.operators.joins import lookup
from playhead.runtime import spill

MAX_EXAMPLES = 20_000
SLICE_BYTES = 4 << 20

# Candidate terms need this document frequency in toxic examples, and this lift over clean ones.
MIN_TOXIC_EXAMPLES = 3
MIN_LIFT = 8

# A candidate's mean attribution over the toxic examples containing it must exceed MIN_ATTRIBUTION.
ATTRIBUTION_ITERATIONS = 2
MIN_ATTRIBUTION = 0.05

CALIBRATION_REG_STRENGTH = 0.3


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> ToxicityModel:
    """Fit a model to `labels`, a table of `(doc_id, toxic)` with 1 for toxic and 0 for clean.

    Trains on a seeded sample of at most `max_examples` labels per class. Words and stems in any
    language that are predictive of toxicity are learned as insults. A logistic regression then
    calibrates the weights of matched clauses into a probability.

    Null labels and labels without a document are ignored. Rows are deduplicated, and a document
    with conflicting labels is treated as toxic. If either class has no examples, warns and returns
    the built-in English model.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = spill(doc_labels.withColumn("toxic", F.col("toxic").cast("int")))
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    class_dfs = (doc_labels.filter(F.col("toxic") == label) for label in (0, 1))
    sample = DataFrame.union(
        *(df.orderBy(sample_order).limit(max_examples) for df in class_dfs)
    )
    examples = spill(
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .dropDuplicates(["doc_id"])
    )

    example_counts = _class_sizes(examples)
    label_counts = _class_sizes(doc_labels)
    if not example_counts.all():
        warnings.warn(
            "no examples of both classes; toxicity is scored untrained", stacklevel=2
        )
        return ToxicityModel()

    insults = _select_terms_by_attribution(
        examples.filter("toxic = 1"),
        _find_candidate_terms(examples, *example_counts.tolist()),
    )
    assessed = examples.select("toxic", assess_text(ToxicityModel(insults))["signals"])
    training_data = np.array(
        sorted((toxic, 1, *signals) for toxic, signals in assessed.collect())
    )
    targets = training_data[:, 0]
    features = training_data[:, 1:]
    sample_weights = np.maximum(label_counts / max_examples, 1)[targets.astype(int)]
    prior = np.array(DEFAULT_CALIBRATION)
    calibration = fit_logistic(
        features, targets, sample_weights, prior, CALIBRATION_REG_STRENGTH
    )
    return ToxicityModel(insults, tuple(calibration.tolist()))


def _class_sizes(df: DataFrame) -> np.ndarray:
    return np.array(df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first())


def _extract_terms(text: str) -> set[str]:
    """Extract the learnable terms. Built-in words keep their class and are not stemmed."""
    words = set(tokenize(normalize_text(text)))
    known_insults = {
        word
        for word in words & BUILT_IN_LEXICON.keys()
        if BUILT_IN_LEXICON[word] is Symbol.INSULT
    }
    return known_insults.union(expand_terms(*words.difference(BUILT_IN_LEXICON)))


def _find_candidate_terms(
    examples: DataFrame, num_clean: int, num_toxic: int
) -> DataFrame:
    """Return each high-lift `term` with its toxic document frequency (`in_toxic`) and `weight`."""

    def count_terms(batches):
        for batch in slice_text_batches(batches, SLICE_BYTES):
            counts_by_label = Counter(), Counter()
            for row in batch.to_pylist():
                counts_by_label[row["toxic"]].update(_extract_terms(row["text"]))
            for label, term_counts in enumerate(counts_by_label):
                if term_counts:
                    columns = (
                        list(term_counts),
                        np.full(len(term_counts), label),
                        list(term_counts.values()),
                    )
                    yield pa.record_batch(
                        list(columns), names=["term", "toxic", "examples"]
                    )

    counts = (
        examples.mapInArrow(count_terms, "term string, toxic long, examples long")
        .groupBy("term")
        .agg(
            F.sum(F.col("examples") * F.col("toxic")).alias("in_toxic"),
            F.sum(F.col("examples") * (1 - F.col("toxic"))).alias("in_clean"),
        )
    )
    lift = (F.col("in_toxic") / num_toxic) / (
        (F.col("in_clean") + 0.5) / (num_clean + 0.5)
    )
    candidates = counts.filter(
        (F.col("in_toxic") >= MIN_TOXIC_EXAMPLES) & (lift >= MIN_LIFT)
    )
    return spill(
        candidates.select(
            "term", "in_toxic", (lift / (lift + MIN_LIFT)).alias("weight")
        )
    )


def _select_terms_by_attribution(
    toxic_examples: DataFrame, candidates: DataFrame
) -> dict[str, float]:
    """Return the weights of candidates that explain toxic examples not covered by stronger terms.

    Each example distributes one unit of attribution across its terms, in proportion to their
    weighted totals from the previous iteration. This favours the insults in a heavily duplicated
    toxic text over its benign words. A selected term has over
    `MIN_ATTRIBUTION * MIN_TOXIC_EXAMPLES` units, so fewer than seven terms per example are
    collected to the driver, regardless of text length.
    """

    def extract_doc_terms(batches):
        for batch in slice_text_batches(batches, SLICE_BYTES):
            terms = (list(_extract_terms(text)) for text in batch["text"].to_pylist())
            term_lists = pa.array(terms, pa.list_(pa.string()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "terms": term_lists})

    terms_by_doc = toxic_examples.mapInArrow(
        extract_doc_terms, "doc_id long, terms array<string>"
    )
    doc_terms = terms_by_doc.select("doc_id", F.explode("terms").alias("term"))
    doc_terms = spill(lookup(doc_terms, candidates.select("term"), ["term"]))

    weighted_attribution = F.col("blame") * F.col("weight")
    share = weighted_attribution / F.sum(weighted_attribution).over(
        Window.partitionBy("doc_id")
    )
    attributions = candidates.withColumn("blame", F.col("in_toxic"))
    for _ in range(ATTRIBUTION_ITERATIONS):
        shares = lookup(doc_terms, attributions, ["term"]).withColumn("share", share)
        attributions = shares.groupBy(candidates.columns).agg(
            F.sum("share").alias("blame")
        )
    # Round so that floating-point summation order cannot change the result at the threshold.
    is_selected = F.round(F.col("blame") / F.col("in_toxic"), 9) > MIN_ATTRIBUTION
    return dict(attributions.filter(is_selected).select("term", "weight").collect())
