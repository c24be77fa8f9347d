"""Scan documents with ordered signature rules and resolve overlapping detections."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playhead.llm.documents import text_or_empty
from playhead.llm.licenses.rules import BASE, CONFIDENCE, DENIAL, Rule, built_in_rules

# A word is a run of ASCII letters, digits and non-ASCII characters.
_TO_WORDS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_DETECTION = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN = pa.struct({"n_words": pa.int64(), "detections": pa.list_(_DETECTION)})


class Match(NamedTuple):
    """A word span `[start, end)` and the `rank` of the matching rule (0 is highest priority)."""

    start: int
    end: int
    rank: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, resolved `licenses` and `score` for each row.

    A detection has its rule's `label`, `kind` and `confidence`, zero-based word offsets `start` and
    `end` (exclusive), and a `suppressed` flag (see `resolve_overlaps`). `licenses` holds the
    sorted, distinct labels of unsuppressed detections, excluding denials. `score`, from 0 to 1, is
    their highest confidence. `rules` must be in priority order and default to the built-in rules.
    No shuffle is required.

    Null or empty texts have no words and score 0. Long texts are never truncated. Every input row
    produces an output row, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    rules = built_in_rules() if rules is None else list(rules)

    @F.arrow_udf(from_arrow_type(_SCAN))
    def scan(texts: pa.Array) -> pa.Array:
        scanner = Scanner(rules)
        return pa.array([scanner.scan(text.as_py()) for text in texts], _SCAN)

    accepted = F.filter(
        "detections", lambda d: ~d["suppressed"] & (d["kind"] != DENIAL)
    )
    return (
        docs.select("doc_id", scan(text_or_empty().cast("binary")).alias("found"))
        .select("doc_id", "found.*")
        .withColumn("licenses", F.array_sort(F.array_distinct(accepted["label"])))
        .withColumn(
            "score", F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0))
        )
    )


def base_mentions() -> Column:
    """Filter the `detections` column to base license mentions, including suppressed ones."""
    return F.filter("detections", lambda d: d["kind"] == BASE)


class Scanner:
    """Match compiled rules against text, using a keyword index as a prefilter."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        for rank, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rank)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its detections, sorted by position."""
        words = text.translate(_TO_WORDS).split()
        ranks = {
            rank
            for word in self._keywords.intersection(words)
            for rank in self._gated[word]
        }
        if not ranks:
            return len(words), []
        normalised = b" %b " % b" ".join(words)
        matches = sorted(
            match for rank in ranks for match in self._matches(normalised, rank)
        )
        selected = resolve_overlaps(matches)
        detections = []
        for match in matches:
            label, kind, *_ = self._rules[match.rank]
            span = match.start, match.end
            detections.append(
                (label, kind, *span, CONFIDENCE[kind], match not in selected)
            )
        return len(words), detections

    def _matches(self, normalised: bytes, rank: int) -> Iterator[Match]:
        word_offset = byte_offset = 0
        for regex_match in self._patterns[rank].finditer(normalised):
            word_offset += normalised.count(b" ", byte_offset, regex_match.start())
            byte_offset = regex_match.start()
            yield Match(word_offset, word_offset + regex_match[0].count(b" "), rank)


def resolve_overlaps(matches: Sequence[Match]) -> set[Match]:
    """Return a non-overlapping subset of the matches.

    A match contained in a longer one is suppressed, such as "general public license" within
    "lesser general public license". Partial overlaps and identical spans are resolved by priority.
    """
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rank)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end

    selected, covered_offsets = set(), set()
    for match in sorted(outermost, key=lambda match: match.rank):
        if covered_offsets.isdisjoint(offsets := range(match.start, match.end)):
            selected.add(match)
            covered_offsets.update(offsets)
    return selected
