"""Convert multi-party dialogues into chat training examples, one per participant's perspective.

Uses only built-in Spark functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.llm.documents import text_or_empty
from playhead.operators.joins import lookup, join_salted_by_column
from playhead.operators.ordering import RunningAggregate, with_running_aggregates
from playhead.runtime import spill

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_CHARS = 200_000
MARKUP_CHARS = 32


class Template(NamedTuple):
    """Chat template. A turn renders as `start`, header, newline, text, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    user: str = "user name="


def render_perspectives(
    turns: DataFrame, template: Template = Template(), part_chars: int = PART_CHARS
) -> DataFrame:
    """Render each conversation of `(conv_id, turn, role, text)` rows once per participant.

    Every role except `system` is a participant. In each rendering, one participant becomes the
    assistant and the others become users named after their role. The output columns are `conv_id`,
    `speaker`, `part`, `n_turns`, `text` and `mask`. The loss mask covers the speaker's texts and
    their end markers, as half-open spans of code point offsets.

    Conversations longer than `part_chars` are split at turn boundaries into parts of about that
    size, so no task has to hold an entire one. Concatenating the parts in `part` order gives the
    full rendering. Mask offsets are relative to their part. A single turn is never split.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept. Null
    text is treated as empty. A null or blank role maps to the user `unknown`, who never becomes the
    assistant. A conversation with no participants is rendered once, with a null speaker and an
    empty mask. Rows with a null `conv_id` form one conversation. Markers in a text or name are
    escaped by inserting a space. Other columns are ignored. Empty input produces empty output.
    """
    role = F.when(F.col("role").rlike(r"\S"), F.col("role")).alias("role")
    text = _escape_markers(text_or_empty(), template).alias("text")
    # Wrap the join key in a struct for null-safe joins: structs with null fields compare equal.
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "turn"
        ),
    )
    keys = ["conversation", "part"]
    chunked = _assign_parts(turns, part_chars)
    parts = chunked.groupBy(keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    speakers = turns.select("conversation", F.col("turn.role").alias("speaker"))
    speakers = speakers.filter(F.col("speaker") != SYSTEM).distinct()
    perspectives = join_salted_by_column(
        chunked.select(keys).distinct(), speakers, ["conversation"], "part"
    )

    rendered = F.transform(
        "turns", lambda turn: _render_turn(turn, F.col("speaker"), template)
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return (
        parts.join(perspectives, keys, "left")
        .withColumn("turns", rendered)
        .select(
            "conversation.conv_id",
            "speaker",
            "part",
            F.size("turns").alias("n_turns"),
            F.array_join(lines, "").alias("text"),
            _loss_mask_spans(F.col("turns")).alias("mask"),
        )
    )


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Assign a `part` to each turn, computing the costly running sum only for long conversations."""
    size = F.length(F.concat_ws("", "turn.role", "turn.text")) + MARKUP_CHARS
    length_flags = turns.groupBy("conversation").agg(
        (F.sum(size) > part_chars).alias("is_long")
    )
    flagged = lookup(turns, length_flags.filter("is_long"), ["conversation"], "left")
    single_part = flagged.filter("is_long IS NULL").select(
        *turns.columns, F.lit(0).cast("long")
    )

    indexed = spill(
        flagged.filter("is_long").withColumn("row", F.monotonically_increasing_id())
    )
    offset = RunningAggregate("sum", size, "before")
    multi_part = with_running_aggregates(
        indexed, ["conversation"], ["turn", "row"], before=offset
    ).select(*turns.columns, F.floor(F.coalesce("before", F.lit(0)) / part_chars))
    return single_part.union(multi_part).toDF(*turns.columns, "part")


def _render_turn(turn: Column, speaker: Column, template: Template) -> Column:
    """Render a turn's `head` and `body` from `speaker`'s perspective. `own` flags their turns."""
    is_assistant = F.coalesce(turn["role"] == speaker, F.lit(False))
    name = F.regexp_replace(
        F.coalesce(turn["role"], F.lit(UNKNOWN_SPEAKER)), r"\s+", "_"
    )
    header = (
        F.when(is_assistant, template.assistant)
        .when(turn["role"] == SYSTEM, template.system)
        .otherwise(F.concat(F.lit(template.user), _escape_markers(name, template)))
    )
    return F.struct(
        F.concat(F.lit(template.start), header, F.lit("\n")).alias("head"),
        F.concat(turn["text"], F.lit(template.end)).alias("body"),
        is_assistant.alias("own"),
    )


def _loss_mask_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["own"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]


def _escape_markers(text: Column, template: Template) -> Column:
    """Insert a space into template markers in `text` to prevent turn delimiter injection."""
    for marker in filter(None, (template.start, template.end)):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text
