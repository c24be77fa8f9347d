"""All-time view counts: full refresh, incremental updates and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER
from playhead.operators.counts import lookup_view_counts, count_views
from playhead.operators.dedup import unique_plays
from playhead.operators.ordering import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from playhead.operators.validation import parse_valid_events
from playhead.runtime import resolve_output_dir
from playhead.sinks.seen_events import SeenEvents
from playhead.sinks.tables import KeyedTable, publish
from playhead.sources.loads import split_into_loads
from playhead.sources.tables import read_table


def views_by_content(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recompute view counts per title from the raw log and write them to the `views` table."""
    plays = parse_valid_events(read_table(spark, data_dir, "playback_records"), "PLAY")
    return publish(count_views(plays), target, "views")


def views_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the view counts, then serve every view request using only the stored table."""
    views = views_by_content(spark, data_dir, target)
    return lookup_view_counts(read_table(spark, data_dir, "view_requests"), views)


def views_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count changelog: one row per play, with its title's running count."""
    plays = unique_plays(read_table(spark, data_dir, "playback_events"), "content_id")
    updates = with_row_number(plays, ["content_id"], ARRIVAL_ORDER, "count")
    return updates.select("event_id", "content_id", "record_ts", "count")


def views_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's point-in-time view count, from the plays that had arrived by then."""
    events = parse_valid_events(read_table(spark, data_dir, "playback_records"), "PLAY")
    plays = unique_plays(events, "content_id").selectExpr(
        "content_id", "record_ts AS time", "false AS asks", "seq AS id"
    )
    requests = read_table(spark, data_dir, "view_requests").selectExpr(
        "content_id", "requested_ts AS time", "true AS asks", "request_id AS id"
    )
    timeline = with_running_aggregates(
        plays.unionByName(requests),
        ["content_id"],
        ["time", "asks", "id"],
        count=RunningAggregate("sum", (~F.col("asks")).cast("int")),
    )
    return timeline.filter("asks").selectExpr(
        "id AS request_id", "content_id", "time AS requested_ts", "count"
    )


class ViewCounts:
    """A view count table that is updated incrementally from batches of events."""

    SCHEMA = "content_id string, count bigint, first_event_ts timestamp, last_event_ts timestamp"

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/view_counts", ["content_id"], self.SCHEMA
        )
        self._seen = SeenEvents(spark, f"{folder}/counted_play_ids")

    def merge(self, batch: DataFrame) -> None:
        """Add the batch's new plays, upserting counts only for the affected titles."""
        plays = unique_plays(batch, "content_id", "event_ts").drop(*ARRIVAL_ORDER)
        with self._seen.admit(plays) as (new_plays, version):
            increments = new_plays.selectExpr(
                "content_id",
                "1L AS count",
                "event_ts AS first_event_ts",
                "event_ts AS last_event_ts",
            )
            affected_ids = new_plays.select("content_id").distinct()
            existing = self.table.read(before=version).join(
                affected_ids, "content_id", "left_semi"
            )
            totals = (
                existing.unionByName(increments)
                .groupBy("content_id")
                .agg(
                    F.sum("count").alias("count"),
                    F.min("first_event_ts").alias("first_event_ts"),
                    F.max("last_event_ts").alias("last_event_ts"),
                )
            )
            self.table.upsert(totals, version)


def views_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge the event history into the stored view counts in batches, and return the counts."""
    counts = ViewCounts(spark, resolve_output_dir(spark, target))
    for batch in split_into_loads(
        read_table(spark, data_dir, "playback_events"), loads
    ):
        counts.merge(batch)
    return counts.table.read()
