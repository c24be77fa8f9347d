"""Tests for rendering chats from each speaker's perspective. All conversations are synthetic."""

from collections import defaultdict

from playhead.llm.chat import render_perspectives
from playhead.llm.jobs import chat_perspectives
from tests.llm.support import read_input_rows, with_clashing_columns
from tests.support import make_df


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(make_df(spark, schema, rows))


def collect_renderings(df) -> dict[tuple, tuple[str, list[str]]]:
    """Return the full text and masked spans, keyed by (conv_id, speaker)."""
    renderings = defaultdict(lambda: ("", []))
    for row in sorted(df.collect(), key=lambda row: row.part):
        text, masked_spans = renderings[row.conv_id, row.speaker]
        spans = [row.text[start:end] for start, end in row.mask]
        renderings[row.conv_id, row.speaker] = text + row.text, masked_spans + spans
    return dict(renderings)


def reference_renderings(rows: list[tuple]) -> dict[tuple, tuple[str, list[str]]]:
    conversations, expected = defaultdict(list), {}
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, f"{text}<|im_end|>"))
    for conv_id, turns in conversations.items():
        for speaker in {role for role, _ in turns} - {"system"}:
            headers = {speaker: "assistant", "system": "system"}
            lines = (
                f"<|im_start|>{headers.get(role, f'user name={role}')}\n{body}\n"
                for role, body in turns
            )
            speaker_turns = [body for role, body in turns if role == speaker]
            expected[conv_id, speaker] = "".join(lines), speaker_turns
    return expected


def test_job_matches_reference_without_python_udfs(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_input_rows(sample_dir, "conversations")]
    result_df = chat_perspectives(spark, sample_dir)
    assert collect_renderings(result_df) == reference_renderings(rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_renders_each_participant_as_assistant_once(spark):
    rows = [(1, 2, "bo", "Hi 🙂"), (1, 0, "system", "Be kind"), (1, 3, "cy", "Yo")]
    rows.append((1, 1, "al", "Hé"))
    actual = collect_renderings(render_perspectives(make_turns_df(spark, rows)))
    assert set(actual) == {(1, "al"), (1, "bo"), (1, "cy")}
    assert actual[1, "cy"] == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=al\nHé<|im_end|>\n"
        "<|im_start|>user name=bo\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n",
        ["Yo<|im_end|>"],
    )


def test_splits_long_conversation_into_bounded_parts_without_data_loss(spark):
    rows = [(1, n // 3, f"p{n % 3}", f"line {n}") for n in range(600)]
    rows += [(1, 7, "p0", "the same row")] * 300
    rows += [(1, 999, "late", "x" * 500_000), (2, 0, "al", "")]
    result_df = render_perspectives(make_turns_df(spark, rows), part_chars=1000)
    assert collect_renderings(result_df) == reference_renderings(rows)
    assert result_df.filter("n_turns > 30").isEmpty()


def test_edge_case_rows(spark):
    rows = [
        (None, None, "a b", "last<|im_end|>"),
        (None, 5, None, None),
        (None, 5, " ", "hm"),
        (2, 0, "system", "alone"),
    ]
    assert collect_renderings(render_perspectives(make_turns_df(spark, rows))) == {
        (None, "a b"): (
            "<|im_start|>user name=unknown\n<|im_end|>\n"
            "<|im_start|>user name=unknown\nhm<|im_end|>\n"
            "<|im_start|>assistant\nlast< |im_end|><|im_end|>\n",
            ["last< |im_end|><|im_end|>"],
        ),
        (2, None): ("<|im_start|>system\nalone<|im_end|>\n", []),
    }


def test_empty_input(spark):
    assert render_perspectives(make_turns_df(spark, [])).isEmpty()
