"""Streaming buffering alerts, emitted immediately or when their one-minute window closes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import SITE_MINUTE_KEYS, STORM_THRESHOLD
from playhead.functions.times import shift_timestamp
from playhead.operators.counts import bufferings_by_minute
from playhead.operators.validation import parse_valid_events
from playhead.operators.windows import STORM_WINDOWS
from playhead.runtime import collect_timestamp_literal
from playhead.sinks.tables import Table
from playhead.sources.tables import read_table
from playhead.streaming.feed import DEFAULT_NUM_DELIVERIES, replay_log
from playhead.streaming.job import StreamJob, checkpoint_path, build_upsert_job
from playhead.streaming.state import ALERTS, ALERTS_BY_ARRIVAL, LiveCounter, live_counts

_MINUTE_SCHEMA = (
    "content_id string, region string, window_start timestamp, buffering_count bigint, "
    "record_ts timestamp"
)


def alerts_job(
    records: DataFrame, target: str, counter: LiveCounter = ALERTS
) -> StreamJob:
    """Upsert an alert into `live_alerts` once its count reaches the threshold, and keep it updated."""
    alerts = live_counts(parse_valid_events(records, "BUFFERING"), counter).selectExpr(
        *SITE_MINUTE_KEYS, "window_end", "count AS buffering_count"
    )
    return build_upsert_job(alerts, target, "live_alerts", SITE_MINUTE_KEYS)


def stream_buffering_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw log and return every alert with its latest published count."""
    records = read_table(spark, data_dir, "playback_records")
    return replay_log(alerts_job, records, target, deliveries)


def stream_alerts_record_time(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Return live alerts by arrival time. Duplicates are counted, so no event ID state is needed."""
    records = read_table(spark, data_dir, "playback_records")
    return replay_log(
        alerts_job, records, target, deliveries, counter=ALERTS_BY_ARRIVAL
    )


def final_alerts_job(
    records: DataFrame,
    target: str,
    threshold: int = STORM_THRESHOLD,
    lag: timedelta = timedelta(0),
) -> StreamJob:
    """Append each alert to `final_alerts` once, when the watermark passes its grace period.

    The watermark is the latest buffering event's arrival time minus `lag`. Set `lag` to keep
    windows open longer if one input partition can fall behind the others. State is carried
    between micro-batches only for windows that were still open in the previous batch.
    """
    state_table = Table(records.sparkSession, f"{target}/open_minutes", _MINUTE_SCHEMA)
    alerts_table = Table(records.sparkSession, f"{target}/final_alerts")
    close_time = STORM_WINDOWS.closing()
    arrival_time = F.col("record_ts")
    watermark_expr = shift_timestamp(F.max(arrival_time), -lag)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        previous_state = state_table.read(before=version)
        previous_watermark = collect_timestamp_literal(previous_state, watermark_expr)
        was_open = previous_watermark.isNull() | (close_time > previous_watermark)
        # Retain the latest arrival's row even if its window closed, so the watermark is monotonic.
        retained_state = previous_state.filter(
            was_open | (arrival_time >= previous_watermark)
        )
        increments = batch_df.withColumn(
            "buffering_count", (arrival_time < close_time).cast("bigint")
        )
        totals = (
            retained_state.unionByName(increments.select(retained_state.columns))
            .groupBy(*SITE_MINUTE_KEYS)
            .agg(
                F.sum("buffering_count").alias("buffering_count"),
                F.max(arrival_time).alias("record_ts"),
            )
        )
        state_table.replace(totals, version)

        current_state = state_table.read(before=version + 1)
        finalized_alerts = (
            current_state.filter(
                was_open
                & (
                    close_time
                    <= collect_timestamp_literal(current_state, watermark_expr)
                )
            )
            .filter(F.col("buffering_count") >= threshold)
            .select(
                *SITE_MINUTE_KEYS,
                STORM_WINDOWS.end().alias("window_end"),
                "buffering_count",
            )
        )
        alerts_table.append(finalized_alerts, version)

    buffering_events = bufferings_by_minute(parse_valid_events(records, "BUFFERING"))
    return StreamJob(
        buffering_events,
        process_batch,
        checkpoint_path(target, "final_alerts"),
        alerts_table.read,
    )


def stream_alerts_final(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw log and return the alerts for windows that closed before the log ended."""
    records = read_table(spark, data_dir, "playback_records")
    return replay_log(final_alerts_job, records, target, deliveries)
