"""Point-in-time catalog lookups and coverage checks for played content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.operators.catalog import (
    catalog_changes,
    decode_catalog,
    with_titles_as_of,
)
from playhead.operators.dedup import last_per_key, unique_plays
from playhead.sources.tables import read_table


def plays_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to its catalog title and genre as of the play's arrival time."""
    plays = unique_plays(read_table(spark, data_dir, "playback_events"), "content_id")
    changes = catalog_changes(
        decode_catalog(read_table(spark, data_dir, "catalog_records"))
    )
    arrivals = plays.select("event_id", "content_id", "record_ts")
    return with_titles_as_of(arrivals, changes, time="record_ts")


def catalog_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report played content not in the catalog as 'never_listed', 'unreadable' or 'deleted'."""
    events = read_table(spark, data_dir, "playback_events")
    play_stats = (
        unique_plays(events, "content_id", "user_id", "event_ts")
        .groupBy("content_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("viewers"),
            F.max("event_ts").alias("last_played_ts"),
        )
    )
    records = decode_catalog(read_table(spark, data_dir, "catalog_records")).selectExpr(
        "record_key AS content_id",
        "record_value IS NULL OR readable AS usable",
        "record_ts",
        "seq",
        "record_value IS NULL AS deletes",
    )
    catalog_state = last_per_key(
        records, ["content_id"], ["usable", "record_ts", "seq"]
    )
    status = (
        F.when(F.isnull("usable"), "never_listed")
        .when(~F.col("usable"), "unreadable")
        .when(F.col("deletes"), "deleted")
    )
    return (
        play_stats.join(catalog_state, "content_id", "left")
        .select(
            "content_id", status.alias("status"), "plays", "viewers", "last_played_ts"
        )
        .filter("status IS NOT NULL")
    )
