"""Session reports computed from the event history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.domain import EVENT_TIME_ORDER, SESSION_GAP
from playhead.functions.aggregates import min_if
from playhead.functions.times import (
    HOUR,
    MILLISECOND,
    floor_to,
    periods_between,
    timestamp_sequence,
    utc_day,
)
from playhead.operators.dedup import deduplicate_events, first_per_key
from playhead.operators.ordering import RunningAggregate, with_running_aggregates
from playhead.operators.sessions import session_periods
from playhead.operators.windows import with_run_start
from playhead.runtime import materialize
from playhead.sources.tables import read_table


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's active session count, peak concurrency and earliest time of that peak.

    Sessions are reopened at every hour boundary they cross, so the sweep line runs per hour.
    """
    events = deduplicate_events(
        read_table(spark, data_dir, "playback_events"), "user_id", "event_ts"
    )
    hours = timestamp_sequence(floor_to("session_start", HOUR), "session_end", HOUR)
    boundary_counts = (
        session_periods(events)
        .withColumn("hour_start", F.explode(hours))
        .withColumn("session_start", F.greatest("session_start", "hour_start"))
        .unpivot("hour_start", ["session_start", "session_end"], "edge", "time")
        .groupBy("hour_start", "time", (F.col("edge") == "session_end").alias("closes"))
        .count()
    )
    # Starts sort before ends on timestamp ties, because a session is active at its last event.
    concurrency = RunningAggregate("sum", F.expr("if(closes, -count, count)"))
    return (
        with_running_aggregates(
            boundary_counts, ["hour_start"], ["time", "closes"], level=concurrency
        )
        .filter("NOT closes")
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("sessions"),
            F.max("level").alias("peak"),
            F.min_by("time", F.struct(F.negate("level"), "time")).alias("peak_ts"),
        )
    )


def session_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions, users, duration quantiles and mean titles per session by day and device.

    A session takes the day and device of its first event. Exact quantiles are computed from
    cumulative counts per duration, so no single task holds all the durations of a group.
    """
    history = read_table(spark, data_dir, "playback_events")
    sessions = materialize(
        _build_session_profiles(
            deduplicate_events(history, "user_id", "event_ts", "device", "content_id")
        )
    )
    group_keys = ["day", "device"]
    cumulative_counts = with_running_aggregates(
        sessions.groupBy(*group_keys, "duration_ms").count(),
        group_keys,
        ["duration_ms"],
        within=RunningAggregate("sum", "count"),
        longer=RunningAggregate("sum", "count", over="after"),
    ).withColumn("total", F.col("within") + F.zeroifnull("longer"))
    quantiles = cumulative_counts.groupBy(*group_keys).agg(
        min_if("100 * within >= 50 * total", "duration_ms").alias("median_ms"),
        min_if("100 * within >= 95 * total", "duration_ms").alias("p95_ms"),
    )
    totals = sessions.groupBy(*group_keys).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("contents").alias("mean_contents"),
    )
    return totals.join(quantiles, group_keys).select(
        *group_keys, "sessions", "users", "median_ms", "p95_ms", "mean_contents"
    )


def _build_session_profiles(events: DataFrame) -> DataFrame:
    """Return each session's user, start day, first device, duration and distinct title count."""
    bucket_keys = ["user_id", "bucket"]
    bucketed = events.withColumn("bucket", floor_to("event_ts", SESSION_GAP))
    bucket_spans = first_per_key(
        bucketed.select(*bucket_keys, *EVENT_TIME_ORDER, "device"),
        bucket_keys,
        EVENT_TIME_ORDER,
        last_ts=F.max("event_ts"),
    )
    session_window = (
        Window.partitionBy("user_id", "run_start")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    session_buckets = with_run_start(
        bucket_spans, ["user_id"], "event_ts", "last_ts", SESSION_GAP
    ).select(
        *bucket_keys,
        "run_start",
        F.max("last_ts").over(session_window).alias("run_end"),
        F.first("device").over(session_window).alias("device"),
    )
    return (
        bucketed.select(*bucket_keys, "content_id")
        .distinct()
        .join(session_buckets, bucket_keys)
        .groupBy("user_id", "run_start", "run_end", "device")
        .agg(F.count_distinct("content_id").alias("contents"))
        .select(
            "user_id",
            utc_day("run_start").alias("day"),
            "device",
            periods_between("run_start", "run_end", MILLISECOND).alias("duration_ms"),
            "contents",
        )
    )
