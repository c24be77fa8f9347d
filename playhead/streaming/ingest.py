"""Streaming ingestion: raw record routing, reject rate monitoring and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import MAX_LATENESS
from playhead.functions.times import MINUTE, shift_timestamp
from playhead.operators.dedup import deduplicate_events
from playhead.operators.joins import filter_new_rows
from playhead.operators.validation import (
    REJECT_RULES,
    classify_records,
    dead_letters,
    route_records,
)
from playhead.operators.windows import SlidingWindows
from playhead.runtime import cached, collect_timestamp_literal
from playhead.sinks.ingested import IngestedTables
from playhead.sinks.tables import Table
from playhead.sources.tables import read_table
from playhead.streaming.feed import DEFAULT_NUM_DELIVERIES, replay_log
from playhead.streaming.job import (
    StreamJob,
    build_append_job,
    checkpoint_path,
    build_upsert_job,
)
from playhead.streaming.recent import RecentRows
from playhead.streaming.state import filter_before_close

REJECT_RATE_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=10 * MINUTE)


def ingest_job(records: DataFrame, target: str) -> StreamJob:
    """Build a job that appends each raw record to either the `events` or `dead_letters` table."""
    tables = IngestedTables(records.sparkSession, target)
    checkpoint = checkpoint_path(target, "ingested")
    return StreamJob(route_records(records), tables.append, checkpoint, tables.events)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Ingest the raw log as a stream and return the stored valid events, including duplicates."""
    records = read_table(spark, data_dir, "playback_records")
    return replay_log(ingest_job, records, target, deliveries)


def dead_letters_job(records: DataFrame, target: str) -> StreamJob:
    """Build a job that appends each rejected record's key, reason and raw payload to `rejects`."""
    return build_append_job(dead_letters(classify_records(records)), target, "rejects")


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw log and return all published dead-letter records."""
    records = read_table(spark, data_dir, "playback_records")
    return replay_log(dead_letters_job, records, target, deliveries).drop("record_ts")


def reject_rate_job(records: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts ten-minute reject rates and counts by reason into `reject_rate`."""
    windowed_df = REJECT_RATE_WINDOWS.assign(classify_records(records), "record_ts")
    rates_df = (
        filter_before_close(
            windowed_df.select("window_start", "record_ts", "reason"),
            REJECT_RATE_WINDOWS.closing(),
        )
        .groupBy("window_start", "closes_at")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECT_RULES
            ),
            (F.count("reason") / F.count("*")).alias("reject_share"),
        )
    )
    return build_upsert_job(
        rates_df.drop("closes_at"), target, "reject_rate", ["window_start"]
    )


def stream_reject_rate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw log and return the final reject metrics per ten-minute arrival window."""
    records = read_table(spark, data_dir, "playback_records")
    return replay_log(reject_rate_job, records, target, deliveries)


def bounded_dedup_job(
    events: DataFrame, target: str, memory: timedelta = MAX_LATENESS
) -> StreamJob:
    """Build a job that appends events to `deduplicated_events`, skipping IDs seen within `memory`.

    Recent IDs are stored in a table rather than in watermarked state, which would drop out-of-order
    events and would store every ID of a large backlog only to evict it immediately.
    """
    output_table = Table(events.sparkSession, f"{target}/deduplicated_events")
    state_columns = ("event_id", "record_ts")
    recent_ids = RecentRows(
        events.select(*state_columns),
        f"{target}/recent_ids",
        "record_ts",
        memory,
        key="event_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_events(batch_df)) as deduplicated_df:
            seen_df = recent_ids.since(
                shift_timestamp(
                    collect_timestamp_literal(deduplicated_df, F.min("record_ts")),
                    -memory,
                ),
                batch_id,
            )
            output_table.append(
                filter_new_rows(deduplicated_df, seen_df, "event_id").select(
                    batch_df.columns
                ),
                batch_id,
            )
            recent_ids.add(deduplicated_df.select(*state_columns), batch_id)

    return StreamJob(
        events,
        process_batch,
        checkpoint_path(target, "deduplicated_events"),
        output_table.read,
    )


def stream_bounded_dedup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Deduplicate the event history as a stream with bounded state and return the result."""
    events = read_table(spark, data_dir, "playback_events")
    return replay_log(bounded_dedup_job, events, target, deliveries)
