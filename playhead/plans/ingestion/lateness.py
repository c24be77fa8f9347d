"""Metrics on event lateness and on late events dropped by windows with a limited grace period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER
from playhead.functions.aggregates import sum_if
from playhead.functions.times import MILLISECOND, MINUTE, floor_to, periods_between
from playhead.operators.dedup import deduplicate_events, deduplicate_per_type
from playhead.operators.ordering import RunningAggregate, with_running_aggregates
from playhead.operators.windows import STORM_WINDOWS, TRENDING_WINDOWS, SlidingWindows
from playhead.sources.tables import read_table

CANDIDATE_GRACE_MINUTES = [0, 1, 2, 5, 30, 60, 120, 180, 360]

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def past_grace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events that windows would drop if they closed based on stream time.

    Stream time (`stream_ts`) is the running maximum event time per event type, updated per record.
    """

    def count_closed_windows(windows: SlidingWindows) -> Column:
        starts = windows.starts("event_ts")
        return F.size(
            F.filter(starts, lambda start: F.col("stream_ts") >= windows.closing(start))
        )

    playback_events = read_table(spark, data_dir, "playback_events")
    events = deduplicate_per_type(
        playback_events, "event_ts", types=("PLAY", "BUFFERING")
    ).drop("event_id")
    with_stream_ts = with_running_aggregates(
        events,
        ["event_type"],
        ARRIVAL_ORDER,
        stream_ts=RunningAggregate("max", "event_ts"),
    )
    is_play = F.col("event_type") == "PLAY"
    windows_missed = F.when(is_play, count_closed_windows(TRENDING_WINDOWS)).otherwise(
        count_closed_windows(STORM_WINDOWS)
    )
    return (
        with_stream_ts.filter("stream_ts > event_ts")
        .select(
            "seq",
            "event_type",
            "event_ts",
            "stream_ts",
            windows_missed.alias("windows_missed"),
        )
        .filter("windows_missed > 0")
    )


def grace_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that one-minute windows would drop, per type and candidate grace period."""
    events = deduplicate_per_type(
        read_table(spark, data_dir, "playback_events"), "event_ts"
    )
    lag_minutes = periods_between(floor_to("event_ts", MINUTE), "record_ts", MINUTE)
    histogram = events.groupBy("event_type", lag_minutes.alias("behind")).count()
    return (
        histogram.withColumn("grace_minutes", F.explode(F.lit(CANDIDATE_GRACE_MINUTES)))
        .groupBy("event_type", "grace_minutes")
        .agg(
            F.sum("count").alias("events"),
            sum_if("behind > grace_minutes", "count").alias("lost"),
        )
        .withColumn("lost_share", F.col("lost") / F.col("events"))
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival time, per region and device."""
    playback_events = read_table(spark, data_dir, "playback_events")
    delay_ms = periods_between("event_ts", "record_ts", MILLISECOND)
    quantiles = F.percentile_approx(delay_ms, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        deduplicate_events(playback_events, "region", "device", "event_ts")
        .groupBy("region", "device")
        .agg(
            F.count("*").alias("events"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max(delay_ms).alias("max_ms"),
        )
    )
