"""Detect PII spans: extract candidates, apply labelers, fit models to their votes and classify.

All text and span processing uses built-in Spark functions. The models are fitted to corpus-wide
counts of evidence patterns, at most 4,096 rows per kind.
"""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playhead.llm.documents import select_texts_with_id
from playhead.llm.pii.kinds import KINDS, Kind
from playhead.llm.pii.label_model import (
    PRIOR_SHARE,
    LabelModel,
    estimate_reliabilities,
    train_classifier,
)
from playhead.llm.pii.labelers import LABELERS, TRAITS, label_candidates
from playhead.runtime import spill


class SpanModel(NamedTuple):
    """Fitted parameters for one kind of PII.

    `reliabilities` maps each labeler to its vote rates on PII and non-PII candidates.
    The classifier's log-odds are `intercept` plus the `weights` of the evidence bits that are set.
    """

    reliabilities: dict[str, tuple[float, float]]
    intercept: float
    weights: list[float]


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each `doc_id` with its PII `spans` of `(kind, start, end, is_base, probability)`.

    Well-formed email addresses, IP addresses, card numbers and international phone numbers are
    base spans and are always reported. Other candidates are included if their probability reaches
    `threshold` and they overlap no base span. Malformed candidates of a base kind get a prefix, as
    in `possible_card`. Spans are sorted by start and then kind. Offsets are in code points, and
    `end` is exclusive.

    Null or empty texts have no spans. Long texts are never truncated. Rows with a null id are
    dropped, duplicate rows count as one document, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    texts = select_texts_with_id(docs)
    candidates = spill(label_candidates(texts))
    accepted = select_accepted_spans(candidates, fit_span_models(candidates), threshold)

    kind_name = F.get(F.lit([kind.name for kind in KINDS]), "kind")
    is_malformed = _is_base_kind() & ~F.col("is_base")
    kind_name = F.when(is_malformed, F.concat(F.lit("possible_"), kind_name)).otherwise(
        kind_name
    )
    span = F.struct(kind_name.alias("kind"), "start", "end", "is_base", "probability")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind", span.alias("span")))
    )
    spans_by_doc = accepted.groupBy("doc_id").agg(sorted_spans["span"].alias("spans"))
    all_docs = texts.select("doc_id").distinct().join(spans_by_doc, "doc_id", "left")
    return all_docs.withColumn("spans", F.coalesce("spans", F.array()))


def fit_span_models(candidates: DataFrame) -> list[SpanModel]:
    """Fit one model per entry in `KINDS` to the full output of `label_candidates`."""
    pattern_counts = sorted(candidates.groupBy("kind", "evidence").count().collect())
    return [
        _fit_span_model(
            kind,
            {
                evidence: count
                for kind_index, evidence, count in pattern_counts
                if kind_index == index
            },
        )
        for index, kind in enumerate(KINDS)
    ]


def select_accepted_spans(
    candidates: DataFrame, models: list[SpanModel], threshold: float
) -> DataFrame:
    """Return the accepted candidates with `is_base` and the classifier's `probability`."""
    weights_json = F.lit(json.dumps([model.weights for model in models]))
    weights = F.get(F.from_json(weights_json, "array<array<double>>"), "kind")
    log_odds = F.aggregate(
        F.transform(weights, lambda weight, bit: weight * F.bit_get("evidence", bit)),
        F.get(F.lit([model.intercept for model in models]), "kind"),
        lambda acc, x: acc + x,
    )
    form_bit = [labeler.name for labeler in LABELERS].index("form")
    is_base = _is_base_kind() & (F.bit_get("evidence", F.lit(form_bit)) == 1)
    scored = candidates.withColumns(
        {"is_base": is_base, "probability": 1 / (1 + F.exp(-log_odds))}
    )

    doc_window = Window.partitionBy("doc_id")
    base_flag = F.col("is_base")
    base_end = F.max(F.when(base_flag, F.col("end"))).over(doc_window.orderBy("start"))
    base_start = F.min(F.when(base_flag, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    return (
        scored.filter(base_flag | (F.col("probability") >= threshold))
        .withColumn(
            "overlaps", (base_end > F.col("start")) | (base_start < F.col("end"))
        )
        .filter("is_base OR overlaps IS NOT TRUE")
        .drop("overlaps")
    )


def _is_base_kind() -> Column:
    return F.get(F.lit([kind.base for kind in KINDS]), "kind")


def _fit_span_model(kind: Kind, pattern_counts: dict[int, int]) -> SpanModel:
    n_bits = len(LABELERS) + len(TRAITS)
    bits = (np.array(list(pattern_counts), int)[:, None] >> np.arange(n_bits)) & 1
    counts = np.array(list(pattern_counts.values()), float)
    vote_bits = [bit for bit, labeler in enumerate(LABELERS) if labeler.votes(kind)]
    trait_bits = list(range(len(LABELERS), n_bits))

    names, on_personal, on_other, _ = zip(
        *(LABELERS[bit] for bit in vote_bits), strict=True
    )
    prior = LabelModel(PRIOR_SHARE, np.array(on_personal), np.array(on_other))
    model = estimate_reliabilities(bits[:, vote_bits], counts, prior)
    intercept, *coefs = train_classifier(
        model, bits[:, vote_bits], bits[:, trait_bits], counts
    ).tolist()
    weights = np.zeros(n_bits)
    weights[vote_bits + trait_bits] = coefs
    rates = zip(model.on_personal.tolist(), model.on_other.tolist(), strict=True)
    return SpanModel(dict(zip(names, rates, strict=True)), intercept, weights.tolist())
