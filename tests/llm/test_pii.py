"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np

from playhead.llm.jobs import personal_data_report
from playhead.llm.pii.detect import find_personal_data
from playhead.llm.pii.label_model import (
    LabelModel,
    estimate_reliabilities,
    train_classifier,
)
from tests.llm.support import documents, read_input_rows
from tests.support import collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    digit_sums = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(digit_sums) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_detects_base_spans_and_secrets_without_python_udfs(spark, sample_dir):
    expected = []
    for row in read_input_rows(sample_dir):
        base_matches = base_spans(row["text"])
        token_matches = re.finditer(r'token = "([0-9a-f]{40})"', row["text"])
        all_spans = sorted(
            [*base_matches, *(("secret", *match.span(1)) for match in token_matches)],
            key=lambda s: s[1],
        )
        serialized = [
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            for spans in (base_matches, all_spans)
        ]
        counts = (
            sum(span[0] == kind for span in base_matches) for kind in BASE_DETECTORS
        )
        digest = hashlib.sha256(serialized[0].encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized[1]))
    result_df = personal_data_report(spark, sample_dir)
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_base_spans_match_reference_on_fuzzed_text(spark):
    fragments = (
        "a@b.c _ @ . - + ( ) 1 007 255 256 1.2 .3.4 🙂 é x +49 5550123 4111111111111111"
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices([*fragments.split(), " "], k=40)) for _ in range(3000)]
    result_rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.spans if span.is_base]
        for row in result_rows
    }
    assert spans_by_doc == dict(enumerate(map(base_spans, texts)))
    assert {span[0] for spans in spans_by_doc.values() for span in spans} == set(
        BASE_DETECTORS
    )


def test_voting_detects_additional_pii_without_false_positives(spark):
    cases = {
        "Ask Mary Johnson today": ("name", "Mary Johnson"),
        "Dear Zorbo Quax, hello": ("name", "Zorbo Quax"),
        "call (415) 555-0134 now": ("local_phone", "(415) 555-0134"),
        "SSN: 219-09-9998": ("ssn", "219-09-9998"),
        "pay to DE89 3704 0044 0532 0130 00.": ("iban", "DE89 3704 0044 0532 0130 00"),
        "born on 12.03.1984": ("birth_date", "12.03.1984"),
        "she lives at 42 Maple Street": ("address", "42 Maple Street"),
        "use ghp_a8F3kQ9zLm27xVb5Tn4Rw0": ("secret", "ghp_a8F3kQ9zLm27xVb5Tn4Rw0"),
        "card 4539 1488 0343 6468": ("possible_card", "4539 1488 0343 6468"),
        "order 4539 1488 0343 6468": None,
        "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8": None,
        "The Grand Canyon opened on 12.03.1984": None,
        "Thomas University, version 300.1.2.3": None,
    }
    texts = list(cases)
    actual = {
        texts[row.doc_id]: [
            (s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans
        ]
        for row in find_personal_data(documents(spark, enumerate(texts))).collect()
    }
    assert actual == {text: [span] if span else [] for text, span in cases.items()}


def test_edge_case_rows(spark):
    long_text = " ".join(
        ["a" * 500_000, "1" * 200_000, "1-" * 100_000, "x@" + "y." * 100_000 + "z"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (None, "a@b.c"),
        (4, long_text),
    ]
    rows.append((5, "1.1.1.1 " * 30_000))
    spans_by_doc = dict(find_personal_data(documents(spark, rows)).collect())
    assert {
        doc_id: [span[:3] for span in spans] for doc_id, spans in spans_by_doc.items()
    } == {
        1: [],
        2: [],
        3: [("email", 0, 5)],
        4: [("email", long_text.index("x"), len(long_text))],
        5: [("ip", start, start + 7) for start in range(0, 240_000, 8)],
    }


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_learns_reliabilities_and_predictive_feature_from_votes_only():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.3
    rates = np.where(
        true_labels[:, None], [0.9, 0.8, 0.7, 0.5, 0.9], [0.02, 0.05, 0.05, 0.5, 0.1]
    )
    observations = (rng.random(rates.shape) < rates).astype(int)
    votes = observations[:, :4]
    feature = observations[:, 4:]
    counts = np.ones(len(true_labels))
    initial_model = LabelModel(0.15, np.full(4, 0.6), np.full(4, 0.05))

    fitted_model = estimate_reliabilities(votes, counts, initial_model)
    reliable_weight, _, _, uninformative_weight = fitted_model.weights()[1:]
    assert reliable_weight > 4 and uninformative_weight < 1
    error_rates = [
        ((model.posterior(votes) > 0.5) != true_labels).mean()
        for model in (fitted_model, initial_model)
    ]
    assert error_rates[0] < 0.6 * error_rates[1]
    assert train_classifier(fitted_model, votes, feature, counts)[-1] > 0.5
