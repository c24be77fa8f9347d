"""Tests for toxicity scoring. All abusive sentences are synthetic and target no real person."""

import random

import pytest

from playhead.llm.jobs import toxicity_scores
from playhead.llm.toxicity import grammar
from playhead.llm.toxicity.lexicon import Symbol
from playhead.llm.toxicity.scoring import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from playhead.llm.toxicity.training import fit_toxicity
from tests.llm.support import documents
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_precision_and_recall(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_dir).filter("held_out").join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )


def test_score_depends_on_clause_context(spark):
    cases = {
        "You are an idiot.": True,
        "You’re such a stupid fool!": True,
        "I will kill you.": True,
        "You are not smart but an utter moron and a loser": True,
        "That is not it. You idiot.": True,
        "You are not an idiot.": False,
        "I will never hurt you.": False,
        "I am an idiot.": False,
        "I will kill the process, you know.": False,
        "The witness said you are an idiot.": False,
        'A message like "I will kill you" gets an account closed.': False,
        "Take out the trash.": False,
        "A scumble of foolscap.": False,
    }
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(cases))), "doc_id", "score"
    )
    assert {
        text: score >= THRESHOLD for text, (_, score) in zip(cases, scores)
    } == cases


def test_composed_grammar_matches_sequential_transducers():
    composed = grammar.Grammar()
    rng = random.Random(0)
    for _ in range(500):
        clause = tape = [(rng.choice(list(Symbol)), rng.random()) for _ in range(15)]
        for transducer in grammar.CASCADE:
            state, input_tape, tape = grammar.START, tape, []
            for symbol, weight in input_tape:
                state, output_symbol, factor = transducer(state, symbol)
                tape.append((output_symbol, weight * factor))
        attack_weight = sum(
            weight for symbol, weight in tape if symbol is Symbol.ATTACK
        )
        assert composed.weigh(clause) == pytest.approx(attack_weight)


def test_learns_unknown_insults_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(0)

    def make_filler() -> str:
        return " ".join(f"w{rng.randrange(300)}" for _ in range(30))

    texts = [
        f"{make_filler()} grobl{n % 7} {make_filler()} grobl{n % 5}" for n in range(100)
    ]
    texts += ["bystander onlooker witness passer grobl1 grobl2"] * 20
    texts += [make_filler() for _ in range(600)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < 120)) for n in range(800)] + [(3, None), (None, 1)],
    )
    model = fit_toxicity(
        documents(spark, enumerate(texts)), labels_df, max_examples=500
    )
    unseen = [
        "w1 groblest w2 grobl3",
        "bystander onlooker witness",
        "never groblest, not grobl3",
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, enumerate(unseen)), model), "doc_id"
    ) == [(1,), (2,)]


def test_attribution_is_split_across_all_words_of_duplicated_text(spark):
    rng = random.Random(1)
    long_text = " ".join(f"{n}x" for n in range(25_000))
    texts = [long_text] * 4 + [f"w{n} zorg" for n in range(3)]
    texts += [f"w{rng.randrange(3)}" for _ in range(100)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n < 7)) for n in range(len(texts))]
    )
    assert list(
        fit_toxicity(documents(spark, enumerate(texts)), labels_df).insults
    ) == ["zorg"]


def test_edge_case_rows(spark):
    long_text = "İ word. " * 200_000 + "You idiot!"
    docs_df = documents(
        spark, [(1, None), (2, ""), (None, "fine"), (3, long_text), (3, long_text)]
    )
    actual = collect_sorted_rows(
        score_toxicity(docs_df).select(
            "doc_id", "score", "clauses.start", "clauses.end"
        )
    )
    assert [row[0] for row in actual] == [None, 1, 2, 3, 3]
    assert 0 < actual[0][1] == actual[1][1] == actual[2][1] < actual[3][1] < 1
    assert actual[3][2:] == ([long_text.index(" You")], [len(long_text)])
    assert drop_toxic(docs_df, ToxicityModel()).dtypes == docs_df.dtypes


def test_warns_and_falls_back_to_default_model_without_both_classes(spark):
    docs_df = documents(spark, [])
    with pytest.warns(UserWarning, match="untrained"):
        model = fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert model == ToxicityModel()
    assert score_toxicity(docs_df, model).isEmpty()
