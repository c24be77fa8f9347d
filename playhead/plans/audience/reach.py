"""Audience size estimates from mergeable sketches, and heavy-hitter titles per region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.functions.sketches import (
    distinct_sketch,
    intersection_size,
    set_sketch,
    union_size,
)
from playhead.functions.times import utc_day
from playhead.operators.catalog import plays_with_genre
from playhead.operators.dedup import unique_plays
from playhead.operators.ordering import top_n_per_group, with_row_number
from playhead.sinks.tables import publish
from playhead.sources.tables import read_catalog, read_table

REACH_DAYS = 7
HEAVY_PERCENT = 1


def build_daily_viewer_sketches(events: DataFrame) -> DataFrame:
    """Return the play count and a bounded-size HLL sketch of viewers per content ID and day."""
    return (
        unique_plays(events, "content_id", "user_id", "event_ts")
        .groupBy("content_id", utc_day("event_ts").alias("day"))
        .agg(F.count("*").alias("plays"), distinct_sketch("user_id").alias("viewers"))
    )


def estimate_rolling_reach(sketches: DataFrame, days: int = REACH_DAYS) -> DataFrame:
    """Estimate distinct viewers over a rolling window of `days` days ending at each sketch."""
    rolling_window = (
        Window.partitionBy("content_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    viewers = F.hll_sketch_estimate(F.hll_union_agg("viewers").over(rolling_window))
    return sketches.select(
        "content_id", "day", "plays", viewers.alias(f"viewers_{days}d")
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches to `viewer_sketches` and estimate seven-day reach from that table."""
    sketches = build_daily_viewer_sketches(
        read_table(spark, data_dir, "playback_events")
    )
    return estimate_rolling_reach(publish(sketches, target, "viewer_sketches"))


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of genres.

    Uses one theta sketch per genre to avoid a viewer-level join.
    """
    events = read_table(spark, data_dir, "playback_events")
    plays = plays_with_genre(events, read_catalog(spark, data_dir, "genre"))
    sketches = plays.groupBy("genre").agg(set_sketch("user_id").alias("sketch"))
    numbered = with_row_number(sketches, [], ["genre"], "number")
    left = numbered.selectExpr("number AS partner", "genre AS genre_a", "sketch AS a")
    right = numbered.filter("number > 1").selectExpr(
        "explode(sequence(1L, number - 1)) AS partner",
        "genre AS genre_b",
        "sketch AS b",
    )
    return left.join(right, "partner").select(
        "genre_a",
        "genre_b",
        union_size("a", "b").alias("either_viewers"),
        intersection_size("a", "b").alias("shared_viewers"),
    )


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with at least 1% of a region's heartbeats, as candidates for regional caching.

    The counts are exact, since partial aggregation makes them as cheap as a sketch.
    """
    heartbeats = read_table(spark, data_dir, "playback_events").filter(
        "event_type = 'HEARTBEAT'"
    )
    counts = heartbeats.groupBy("region", "content_id").agg(
        F.count("*").alias("heartbeats")
    )
    region_totals = counts.groupBy("region").agg(
        F.sum("heartbeats").alias("region_total")
    )
    # At most 100 titles per region can reach 1%, so it is safe to take the top N before the join.
    top_titles = top_n_per_group(
        counts, ["region"], [F.desc("heartbeats")], 100 // HEAVY_PERCENT
    )
    is_heavy_hitter = F.col("heartbeats") * 100 >= F.col("region_total") * HEAVY_PERCENT
    return top_titles.join(region_totals, "region").filter(is_heavy_hitter).drop("rank")
