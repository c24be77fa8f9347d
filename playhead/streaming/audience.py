"""Streaming estimates of distinct viewers per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.functions.sketches import distinct_sketch
from playhead.functions.times import timestamp_sequence
from playhead.operators.windows import TRENDING_WINDOWS, SlidingWindows
from playhead.sources.tables import read_table
from playhead.streaming.feed import DEFAULT_NUM_DELIVERIES, replay_log
from playhead.streaming.job import StreamJob, build_upsert_job
from playhead.streaming.state import watermarked_close_time, filter_before_close


def live_audience_job(
    events: DataFrame, target: str, windows: SlidingWindows = TRENDING_WINDOWS
) -> StreamJob:
    """Upsert approximate distinct viewer counts per region and sliding window into `live_audience`.

    Events are pre-aggregated into per-minute HLL sketches, so only sketches are exploded across
    overlapping windows. Sketch union is idempotent, so re-merging an updated sketch does not
    double-count viewers.
    """
    windowed_events = events.withColumns(
        {
            "first_window": windows.first_open("event_ts"),
            "last_window": windows.last("event_ts"),
        }
    )
    minute_sketches = (
        filter_before_close(windowed_events, windows.closing("last_window"))
        .groupBy("region", "first_window", "last_window", "closes_at")
        .agg(distinct_sketch("user_id").alias("sketch"))
    )
    window_starts = timestamp_sequence("first_window", "last_window", windows.slide)
    viewer_counts = (
        minute_sketches.select(
            "region", "sketch", F.explode(window_starts).alias("window_start")
        )
        .select(
            "*", watermarked_close_time(windows.closing(), minute_sketches, "closes_at")
        )
        .groupBy("region", "window_start", "closes_at")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"))
        .select("region", "window_start", windows.end().alias("window_end"), "viewers")
    )
    return build_upsert_job(
        viewer_counts, target, "live_audience", ["region", "window_start"]
    )


def stream_live_audience(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the event history and return the latest viewer estimate per region and window."""
    events = read_table(spark, data_dir, "playback_events")
    return replay_log(live_audience_job, events, target, deliveries)
