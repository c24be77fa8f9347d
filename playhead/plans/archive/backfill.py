"""Backfill of all application outputs using only an archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playhead.domain import ARRIVAL_ORDER, CATALOG_TOPIC, EVENTS_TOPIC
from playhead.operators.catalog import current_catalog
from playhead.operators.counts import count_trending, count_views, find_alerts
from playhead.operators.dedup import deduplicate_events
from playhead.operators.sessions import SESSION_INPUT, sessionize
from playhead.operators.validation import (
    REJECT_RULES,
    select_valid_events,
    dead_letters,
    route_records,
)
from playhead.runtime import run_in_parallel, resolve_output_dir, spill
from playhead.sinks.tables import publish
from playhead.sources.archive import (
    as_log_records,
    malformed_lines,
    parse_lines,
    without_parsed_text,
)
from playhead.sources.tables import read_table

_IS_PLAYER_RECORD = f"kind = 'record' AND topic = '{EVENTS_TOPIC}'"
_IS_CATALOG_RECORD = f"kind = 'record' AND topic = '{CATALOG_TOPIC}'"


def backfill(lines: DataFrame, target: str) -> dict[str, DataFrame]:
    """Overwrite the output tables under `target` from archived lines, and return them by name.

    As a batch job, this counts every event regardless of lateness. The archive is decoded once
    into Parquet, from which each output reads only the rows and columns that it needs.
    """
    decoded = spill(_decode_lines(lines))
    events = select_valid_events(decoded)
    catalog_records = decoded.filter(_IS_CATALOG_RECORD).select(
        *ARRIVAL_ORDER, "record_key", "record_value"
    )
    outputs = {
        "malformed_lines": malformed_lines(decoded),
        "dead_letters": dead_letters(decoded.filter(_IS_PLAYER_RECORD)),
        "views": count_views(events),
        "trending": count_trending(
            events, current_catalog(catalog_records, "title", "genre")
        ),
        "alerts": find_alerts(events),
        "sessions": sessionize(deduplicate_events(events, *SESSION_INPUT)),
    }
    writes = (partial(publish, df, target, name) for name, df in outputs.items())
    return dict(zip(outputs, run_in_parallel(lines.sparkSession, *writes), strict=True))


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Parse and route every line. Non-player lines keep their raw text, like rejected records."""
    passthrough_cols = ("kind", "folder", "file_name", "line_no", "line_text")
    parsed = without_parsed_text(parse_lines(lines))
    # Use the record's position in the archive as its log sequence.
    records = as_log_records(
        parsed, "struct(folder, line_no) AS seq", *passthrough_cols
    )
    return route_records(
        records,
        "topic",
        *passthrough_cols,
        rules={"other_line": f"NOT ({_IS_PLAYER_RECORD})", **REJECT_RULES},
    )


def archive_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild dead letters, views, trending, alerts and sessions, and return the trending table."""
    lines = read_table(spark, data_dir, "archive_lines")
    return backfill(lines, resolve_output_dir(spark, target))["trending"]
