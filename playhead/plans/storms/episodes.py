"""Group alert minutes into storms and measure their duration, user impact and scope."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.domain import SITE_KEYS, SITE_MINUTE_KEYS, STORM_THRESHOLD
from playhead.functions.aggregates import count_if
from playhead.functions.times import MINUTE
from playhead.operators.counts import bufferings_by_minute, find_alerts
from playhead.operators.dedup import deduplicate_events
from playhead.operators.graphs import connected_components
from playhead.operators.joins import lookup
from playhead.operators.windows import STORM_WINDOWS, SlidingWindows, with_run_start
from playhead.runtime import materialize
from playhead.sources.tables import read_table

# A stop is attributed to a storm minute if it occurs in that minute or the next two.
_STOP_WINDOWS = SlidingWindows(size=3 * MINUTE, slide=MINUTE)


def _with_minute_run_start(minutes: DataFrame, *keys: str) -> DataFrame:
    """Add `run_start`, the start of each run of consecutive minutes per key."""
    return with_run_start(minutes, keys, "window_start", "window_start", MINUTE)


def _select_buffering_events(events: DataFrame) -> DataFrame:
    bufferings = bufferings_by_minute(events, "user_id")
    return materialize(bufferings.select(*SITE_MINUTE_KEYS, "user_id", "event_ts"))


def _detect_alerts(bufferings: DataFrame) -> DataFrame:
    return (
        bufferings.groupBy(*SITE_MINUTE_KEYS)
        .count()
        .filter(F.col("count") >= STORM_THRESHOLD)
    )


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alert minutes at a site into one row, so each storm is reported once."""
    bufferings = _select_buffering_events(
        read_table(spark, data_dir, "playback_events")
    )
    return (
        lookup(
            bufferings,
            _with_minute_run_start(_detect_alerts(bufferings), *SITE_KEYS),
            SITE_MINUTE_KEYS,
        )
        .groupBy(*SITE_KEYS, F.col("run_start").alias("episode_start"))
        .agg(
            F.max(STORM_WINDOWS.end()).alias("episode_end"),
            F.count("*").alias("buffering_count"),
            F.max("count").alias("peak_count"),
            F.count_distinct("user_id").alias("affected_users"),
        )
    )


def storm_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the affected users per alert minute, and how many of them then stopped the title."""
    events = read_table(spark, data_dir, "playback_events")
    bufferings = _select_buffering_events(events)
    affected_users = (
        lookup(bufferings, _detect_alerts(bufferings), SITE_MINUTE_KEYS)
        .groupBy(*SITE_MINUTE_KEYS, "user_id")
        .agg(F.min("event_ts").alias("hit_ts"))
    )
    # The latest stop is enough to tell if any followed the buffering, so aggregate before joining.
    join_keys = ["user_id", "content_id", "window_start"]
    stops = deduplicate_events(
        events.filter("event_type = 'STOP'"), "user_id", "content_id", "event_ts"
    )
    last_stops = (
        _STOP_WINDOWS.assign(stops)
        .groupBy(*join_keys)
        .agg(F.max("event_ts").alias("stop_ts"))
    )
    return (
        affected_users.join(last_stops, join_keys, "left")
        .groupBy(*SITE_MINUTE_KEYS)
        .agg(
            F.count("*").alias("affected_users"),
            count_if("stop_ts >= hit_ts").alias("stopped_users"),
        )
        .withColumn("stop_share", F.col("stopped_users") / F.col("affected_users"))
    )


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts into outages, each identified by its first alert.

    An outage is a connected component of alerts, linked when they share a region or title and are
    at most a minute apart. Consecutive alert minutes of one region or title are always connected,
    so the graph has one node per such run and at most one edge per alert.
    """
    events = read_table(spark, data_dir, "playback_events")
    alerts = materialize(find_alerts(events).select(*SITE_MINUTE_KEYS))
    for key in SITE_KEYS:
        alerts = alerts.join(
            _get_first_alert_per_run(alerts, key), [key, "window_start"]
        )
    alerts = materialize(alerts)
    components = connected_components(
        alerts.selectExpr("region_run AS a", "content_id_run AS b")
    )
    region_runs = (
        alerts.groupBy("region_run")
        .count()
        .join(components, F.expr("region_run = node"), "left")
        .selectExpr("region_run", "count", "coalesce(root, region_run) AS root")
    )
    outage_sizes = region_runs.groupBy("root").agg(
        F.sum("count").alias("outage_alerts")
    )
    return lookup(
        alerts, region_runs.join(outage_sizes, "root"), ["region_run"]
    ).selectExpr(
        *SITE_MINUTE_KEYS,
        "root.window_start AS outage_start",
        "root.content_id AS root_content_id",
        "root.region AS root_region",
        "outage_alerts",
    )


def _get_first_alert_per_run(alerts: DataFrame, key: str) -> DataFrame:
    minutes = alerts.groupBy(key, "window_start").agg(
        F.min(F.struct("window_start", *SITE_KEYS)).alias("first_alert")
    )
    first_alert = F.min("first_alert").over(Window.partitionBy(key, "run_start"))
    return _with_minute_run_start(minutes, key).select(
        key, "window_start", first_alert.alias(f"{key}_run")
    )
