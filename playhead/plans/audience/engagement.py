"""Exact engagement metrics: views, watch time, audience retention and viewer cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.domain import HEARTBEAT_INTERVAL
from playhead.functions.aggregates import count_if
from playhead.functions.times import utc_day
from playhead.operators.catalog import name_or_default, with_titles
from playhead.operators.dedup import (
    deduplicate_events,
    deduplicate_per_type,
    unique_plays,
)
from playhead.operators.joins import lookup
from playhead.sources.tables import read_catalog, read_table


def views_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct viewers for every combination of day, genre, region and device.

    `rolled_up` is a bitmask of the rolled-up dimensions: 8 for day, 4 for genre, 2 for region and
    1 for device. It distinguishes a null genre from the total across all genres.
    """
    events = read_table(spark, data_dir, "playback_events")
    plays = unique_plays(
        events, "content_id", "user_id", "region", "device", "event_ts"
    )
    genres = read_catalog(spark, data_dir, "genre")
    dimensions = ("day", "genre", "region", "device")
    per_viewer = (
        lookup(plays, genres.withColumn("listed", F.lit(True)), ["content_id"], "left")
        .withColumns({"day": utc_day("event_ts"), "genre": name_or_default("genre")})
        .groupBy(*dimensions, "user_id")
        .count()
    )
    cube = per_viewer.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("views"),
        F.count_distinct("user_id").alias("viewers"),
    )
    return cube.select("rolled_up", *dimensions, "views", "viewers")


def watch_time_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily plays, watch time and viewers per title. A heartbeat counts as one interval."""
    events = read_table(spark, data_dir, "playback_events")
    heartbeat_seconds = int(HEARTBEAT_INTERVAL.total_seconds())
    daily_stats = (
        deduplicate_per_type(events, "content_id", "user_id", "event_ts")
        .groupBy(utc_day("event_ts").alias("day"), "content_id")
        .agg(
            count_if("event_type = 'PLAY'").alias("plays"),
            (count_if("event_type = 'HEARTBEAT'") * heartbeat_seconds).alias(
                "watch_seconds"
            ),
            F.count_distinct("user_id").alias("viewers"),
        )
    )
    catalog = read_catalog(spark, data_dir, "title", "genre")
    return with_titles(daily_stats, catalog)


def audience_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each title's viewers who reached each 10% mark of its duration."""
    events = read_table(spark, data_dir, "playback_events")
    max_positions = (
        deduplicate_events(events, "content_id", "user_id", "position_seconds")
        .groupBy("content_id", "user_id")
        .agg(F.max("position_seconds").alias("position"))
    )
    catalog = read_catalog(spark, data_dir, "duration_seconds")
    position, duration = (
        F.col(name).cast("bigint") for name in ("position", "duration_seconds")
    )
    max_decile = F.call_function("div", position * 10, duration)
    curve = F.array(*(F.count_if(max_decile >= decile) for decile in range(1, 11)))
    return (
        lookup(max_positions, catalog.filter("duration_seconds > 0"), ["content_id"])
        .groupBy("content_id")
        .agg(F.count("*").alias("viewers"), curve.alias("curve"))
        .select("*", F.posexplode("curve").alias("step", "reached"))
        .withColumn("percent", (F.col("step") + 1) * 10)
        .select("content_id", "percent", "viewers", "reached")
        .withColumn("share", F.col("reached") / F.col("viewers"))
    )


def viewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: the share of each day's new viewers who play on each later day."""
    plays = unique_plays(
        read_table(spark, data_dir, "playback_events"), "user_id", "event_ts"
    )
    # In both windows, a partition has at most one row per calendar day.
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.first("count").over(
        Window.partitionBy("cohort_day").orderBy("days_since")
    )
    return (
        plays.select("user_id", utc_day("event_ts").alias("day"))
        .distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since"))
        .count()
        .select(
            "cohort_day",
            "days_since",
            cohort_size.alias("cohort_size"),
            F.col("count").alias("active_users"),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
