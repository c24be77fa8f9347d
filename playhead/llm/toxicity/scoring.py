"""Score document toxicity from the abusive clauses matched by the grammar."""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playhead.llm.documents import text_or_empty
from playhead.llm.logistic import sigmoid
from playhead.llm.toxicity.grammar import Grammar
from playhead.llm.toxicity.lexicon import BUILT_IN_LEXICON, STEM_MARK, Symbol, classify

THRESHOLD = 0.7

# Intercept and coefficients for the three `compute_signals` features in an untrained model.
DEFAULT_CALIBRATION = (-6.0, 1.5, 3.0, 1.0)

# Added to the token count so that a single word cannot inflate the abuse density of a short text.
DENSITY_PADDING = 30

_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[",“”„«»]""")
_CLAUSE_END = re.compile(r"[.!?;\n]+")
_CLAUSE = pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
_ASSESSMENT = pa.struct(
    {
        "score": pa.float64(),
        "signals": pa.list_(pa.float64()),
        "clauses": pa.list_(_CLAUSE),
    }
)


class ToxicityModel(NamedTuple):
    """Learned insults that extend the built-in lexicon, and score calibration coefficients."""

    insults: Mapping[str, float] = {}
    calibration: tuple[float, ...] = DEFAULT_CALIBRATION


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and matched `clauses`.

    Each clause has a `start` and an exclusive `end` in code points, and a `weight`. The score
    depends only on the text and requires no shuffle.

    Null or empty text scores the same as any text with no matches, and long texts are never
    truncated. Each input row produces one output row, including duplicates and rows with a null ID.
    Other columns are ignored, and empty input returns an empty result.
    """
    assessed = docs.select("doc_id", assess_text(model).alias("found"))
    return assessed.select("doc_id", "found.score", "found.clauses")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score below `threshold`, preserving all columns."""
    return docs.where(assess_text(model)["score"] < threshold)


def assess_text(model: ToxicityModel) -> Column:
    """Return a struct of `score`, `signals` and `clauses` computed from the `text` column."""
    grammar = Grammar()

    @F.arrow_udf(from_arrow_type(_ASSESSMENT))
    def assess(texts: pa.Array) -> pa.Array:
        matcher = ClauseMatcher(grammar, model.insults)
        rows = []
        for text in (scalar.as_py() for scalar in texts):
            clauses = list(matcher.matches(text))
            signals = compute_signals(text, [weight for _, _, weight in clauses])
            rows.append(
                (sigmoid(np.dot(model.calibration, [1, *signals])), signals, clauses)
            )
        return pa.array(rows, _ASSESSMENT)

    return assess(text_or_empty())


def compute_signals(text: str, weights: list[float]) -> list[float]:
    """Return the log-scaled total clause weight, weight per 100 tokens, and maximum weight."""
    if not weights:
        return [0.0, 0.0, 0.0]
    density = 100 * sum(weights) / (len(tokenize(text)) + DENSITY_PADDING)
    return [math.log1p(value) for value in (sum(weights), density, max(weights))]


def normalize_text(text: str) -> str:
    """Lowercase text and normalize apostrophes, preserving character offsets."""
    return text.replace("İ", "I").replace("’", "'").lower()


def tokenize(text: str) -> list[str]:
    """Split text into word, comma and quotation mark tokens."""
    return _TOKEN.findall(text)


class ClauseMatcher:
    """Matches the clauses of a text against the grammar.

    A match requires an insult, a profanity or a harm verb. A single Aho-Corasick pass finds these
    trigger terms. Clauses without one would have zero weight, so they are not tokenized.
    """

    def __init__(self, grammar: Grammar, insults: Mapping[str, float]):
        self._grammar, self._insults = grammar, insults
        trigger_symbols = (Symbol.INSULT, Symbol.PROFANITY, Symbol.HARM)
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (
            *insults,
            *(
                word
                for word, symbol in BUILT_IN_LEXICON.items()
                if symbol in trigger_symbols
            ),
        ):
            self._triggers.add_word(term.removesuffix(STEM_MARK))
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start offset, end offset and weight of each abusive clause."""
        text = normalize_text(text)
        starts = (end - length + 1 for end, length in self._triggers.iter(text))
        hits = [start for start in starts if not text[start - 1 : start].isalnum()]
        if not hits:
            return
        bounds = [
            0,
            *(delimiter.end() for delimiter in _CLAUSE_END.finditer(text)),
            len(text),
        ]
        for clause_index in sorted({bisect_right(bounds, hit) for hit in hits}):
            start, end = bounds[clause_index - 1], bounds[clause_index]
            tokens = tokenize(text[start:end])
            if weight := self._grammar.weigh(
                classify(token, self._insults) for token in tokens
            ):
                yield start, end, weight
