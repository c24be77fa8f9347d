"""Streaming view counts."""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators.counts import lookup_view_counts
from playhead.operators.validation import parse_valid_events
from playhead.runtime import resolve_output_dir
from playhead.sources.tables import read_table
from playhead.streaming.feed import DEFAULT_NUM_DELIVERIES, replay_log
from playhead.streaming.job import StreamJob, checkpoint_path, build_upsert_job
from playhead.streaming.state import (
    VIEWS,
    live_counts,
    validate_state_path,
    read_views_from_state,
)

VIEWS_TABLE = "live_views"


def views_job(records: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts all-time view counts per content ID into `live_views`.

    Deduplication state never expires, so a play is counted once however late a duplicate arrives.
    """
    counts_df = live_counts(parse_valid_events(records, "PLAY"), VIEWS)
    return build_upsert_job(
        counts_df.select("content_id", "count"), target, VIEWS_TABLE, ["content_id"]
    )


def stream_views(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw log and return the latest published view count for each content ID."""
    records = read_table(spark, data_dir, "playback_records")
    return replay_log(views_job, records, target, deliveries)


def stream_views_lookup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw log, then look up each requested view count directly in the state store."""
    target = resolve_output_dir(spark, target)
    validate_state_path(spark, target)
    stream_views(spark, data_dir, target, deliveries)
    requests_df = read_table(spark, data_dir, "view_requests")
    return lookup_view_counts(
        requests_df, read_views_from_state(spark, checkpoint_path(target, VIEWS_TABLE))
    )
