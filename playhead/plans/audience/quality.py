"""Playback quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import HEARTBEAT_INTERVAL, EVENT_TIME_ORDER, PLAYER_KEYS
from playhead.functions.aggregates import count_if
from playhead.functions.times import HOUR, shift_timestamp, utc_day
from playhead.operators.dedup import deduplicate_events
from playhead.operators.windows import TimeBlocks, player_block_window
from playhead.sources.tables import read_table

# A heartbeat is compared with the player's previous one if at most one was missed between them.
_HEARTBEAT_LOOKBACK_BLOCKS = TimeBlocks(reach=-2 * HEARTBEAT_INTERVAL)


def playback_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buffering per hour watched, mean bitrate and downshifts by day, region and device.

    Players do not validate bitrates, so bitrate metrics use only heartbeats with a positive value.
    """
    playback_events = read_table(spark, data_dir, "playback_events")
    events = deduplicate_events(
        playback_events,
        *PLAYER_KEYS,
        "region",
        "event_type",
        "event_ts",
        "bitrate_kbps"
    )
    group_cols = [utc_day("event_ts").alias("day"), "region", "device"]
    player_window = player_block_window().orderBy(*EVENT_TIME_ORDER)
    is_downshift = F.col("bitrate_kbps") < F.lag("bitrate_kbps").over(player_window)
    within_lookback = F.lag("event_ts").over(player_window) >= shift_timestamp(
        "event_ts", _HEARTBEAT_LOOKBACK_BLOCKS.reach
    )
    bitrates = (
        _HEARTBEAT_LOOKBACK_BLOCKS.assign(
            events.filter("event_type = 'HEARTBEAT' AND bitrate_kbps > 0")
        )
        .select(
            *group_cols,
            "bitrate_kbps",
            (is_downshift & within_lookback).alias("dropped"),
            "at_home"
        )
        .filter("at_home")
    )
    heartbeat_count = count_if("event_type = 'HEARTBEAT'")
    buffering_count = count_if("event_type = 'BUFFERING'")
    bufferings_per_hour = F.try_divide(
        buffering_count * (HOUR // HEARTBEAT_INTERVAL), heartbeat_count
    )
    return (
        events.select(*group_cols, "event_type")
        .unionByName(bitrates, allowMissingColumns=True)
        .groupBy("day", "region", "device")
        .agg(
            heartbeat_count.alias("heartbeats"),
            buffering_count.alias("bufferings"),
            bufferings_per_hour.alias("bufferings_per_hour"),
            F.avg("bitrate_kbps").alias("mean_bitrate"),
            F.count_if("dropped").alias("downshifts"),
        )
    )
