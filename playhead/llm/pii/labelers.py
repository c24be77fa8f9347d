"""Extract candidate spans and apply the labelers, using only built-in Spark functions."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playhead.llm.pii.gazetteers import NEGATIVE_CUES
from playhead.llm.pii.kinds import KINDS, Kind

CONTEXT_CHARS = 32


class Labeler(NamedTuple):
    """A labeling function that votes on a candidate or abstains, with prior vote rates per class.

    A vote is evidence for PII if `on_personal` is the larger rate, and against it otherwise.
    `votes` returns the SQL predicate for a kind, or None if the labeler does not apply to it.
    """

    name: str
    on_personal: float
    on_other: float
    votes: Callable[[Kind], str | None]


def _contains_any(
    column: str, terms: Sequence[str], prefix: str, suffix: str
) -> str | None:
    """Build a SQL predicate matching any term between two regexes, or None if `terms` is empty."""
    alternation = "|".join(map(re.escape, terms))
    return (
        f"{column} RLIKE r'(?iu){prefix}(?:{alternation}){suffix}'" if terms else None
    )


_START = r"(?<![\p{L}0-9])"
_END = r"(?![\p{L}0-9])"

LABELERS = (
    Labeler("form", 0.95, 0.15, lambda kind: kind.well_formed),
    Labeler(
        "placeholder", 0.01, 0.2, lambda _: r"value RLIKE r'(?i)(\w)\1{5}|123456|xxx'"
    ),
    Labeler(
        "known_prefix",
        0.6,
        0.05,
        lambda kind: _contains_any("value", kind.starts, "^", ""),
    ),
    Labeler(
        "known_first",
        0.6,
        0.05,
        lambda kind: _contains_any("value", kind.first_words, "^", _END),
    ),
    Labeler(
        "known_later",
        0.6,
        0.05,
        lambda kind: _contains_any("value", kind.later_words, "[ .]", _END),
    ),
    Labeler(
        "known_harmless",
        0.01,
        0.2,
        lambda kind: _contains_any("value", kind.harmless, _START, _END),
    ),
    Labeler(
        "cue", 0.6, 0.02, lambda kind: _contains_any("before", kind.cues, _START, _END)
    ),
    Labeler(
        "counter_cue",
        0.01,
        0.2,
        lambda _: _contains_any("before", NEGATIVE_CUES, _START, _END),
    ),
)

# Features used by the final classifier in addition to the votes.
TRAITS = {
    "is_assigned": r"before RLIKE r'[:=]\s*[\x22\x27<]?\z'",
    "starts_line": r"before RLIKE r'(?:\A|\n)\z'",
    "is_embedded": r"after RLIKE r'\A[\p{L}_/]'",
    "is_grouped": "value RLIKE '[ -]'",
}


def label_candidates(texts: DataFrame) -> DataFrame:
    """Return each candidate's `doc_id`, `kind` (index into `KINDS`), `start`, `end` and `evidence`.

    `evidence` is a bitmask with one bit per labeler vote, followed by one bit per trait.
    """
    cases = (
        f"WHEN {index} THEN {_evidence_bitmask_sql(kind)}"
        for index, kind in enumerate(KINDS)
    )
    evidence = F.expr(f"CASE kind {' '.join(cases)} END")
    labeled = _matches(texts).withColumns(
        {"length": F.length("value"), "evidence": evidence}
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("place")
    return (
        labeled.drop("value", "before", "after")
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "kind", "place"])
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
        .selectExpr("doc_id", "kind", "`end` - length AS start", "`end`", "evidence")
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Extract matches with `before` and `after` context and the `gap` to the previous of that kind.

    These come from splitting the text at the matches, as seeking to each would take quadratic time.
    """
    prefilter_cols = {
        regex: f"has_{n}"
        for n, regex in enumerate(dict.fromkeys(k.needs for k in KINDS))
    }
    values, gaps = {}, {}
    for index, kind in enumerate(KINDS):
        values_col = f"values_{index}"
        pattern = f"r'{kind.pattern}'"
        extract_sql = f"regexp_extract_all(text, {pattern}, 0)"
        values[values_col] = F.expr(
            f"if({prefilter_cols[kind.needs]}, {extract_sql}, array())"
        )
        gaps[f"gaps_{index}"] = F.expr(
            f"if(size({values_col}) > 0, split(text, {pattern}), NULL)"
        )
    structs_sql = ", ".join(map(_candidate_structs_sql, range(len(KINDS))))
    return (
        texts.withColumns(
            {name: F.col("text").rlike(regex) for regex, name in prefilter_cols.items()}
        )
        .withColumns(values)
        .withColumns(gaps)
        .selectExpr("doc_id", f"inline(concat({structs_sql}))")
    )


def _candidate_structs_sql(kind: int) -> str:
    return f"""
        transform(values_{kind}, (value, place) -> named_struct(
            'kind', {kind},
            'place', place,
            'value', value,
            'gap', length(gaps_{kind}[place]),
            'before', right(gaps_{kind}[place], {CONTEXT_CHARS}),
            'after', left(gaps_{kind}[place + 1], {CONTEXT_CHARS})
        ))"""


def _evidence_bitmask_sql(kind: Kind) -> str:
    flags = [*(labeler.votes(kind) for labeler in LABELERS), *TRAITS.values()]
    return " + ".join(
        f"if({flag}, {1 << bit}, 0)" for bit, flag in enumerate(flags) if flag
    )
