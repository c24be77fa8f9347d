"""Trending titles over stored events: sliding-window counts, rankings and late-data corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.functions.times import HOUR, arrived_within
from playhead.operators.catalog import with_titles
from playhead.operators.counts import count_trending, genre_leaderboard
from playhead.operators.dedup import unique_plays
from playhead.operators.ordering import top_n_per_group
from playhead.operators.validation import parse_valid_events
from playhead.operators.windows import TRENDING_WINDOWS, SlidingWindows, windowed_count
from playhead.runtime import materialize, resolve_output_dir, collect_timestamp_literal
from playhead.sinks.tables import KeyedTable, publish
from playhead.sources.tables import read_catalog, read_table

RISERS_PER_HOUR = 10


def _compute_trending(spark: SparkSession, data_dir: str, time_col: str) -> DataFrame:
    plays = parse_valid_events(read_table(spark, data_dir, "playback_records"), "PLAY")
    catalog = read_catalog(spark, data_dir, "title", "genre")
    return count_trending(plays, catalog, time=time_col)


def trending_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count views per title and ten-minute event-time window, and write them to `trending`."""
    return publish(_compute_trending(spark, data_dir, "event_ts"), target, "trending")


def trending_record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trending counts by arrival time, for comparison with consumers that window on it."""
    return _compute_trending(spark, data_dir, "record_ts")


def top_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed titles per genre and trending window."""
    return genre_leaderboard(_compute_trending(spark, data_dir, "event_ts"))


def trending_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the largest hour-over-hour increase in views for each hour."""
    plays = unique_plays(
        read_table(spark, data_dir, "playback_events"), "content_id", "event_ts"
    )
    content_window = Window.partitionBy("content_id").orderBy("window_start")
    is_consecutive = F.lag("window_end").over(content_window) == F.col("window_start")
    hourly_views = windowed_count(
        plays, ["content_id"], SlidingWindows(HOUR, HOUR)
    ).select(
        F.col("window_start").alias("hour_start"),
        "content_id",
        F.col("count").alias("views"),
        F.when(is_consecutive, F.lag("count").over(content_window))
        .otherwise(0)
        .alias("previous_views"),
    )
    growth = F.col("views") - F.col("previous_views")
    risers = top_n_per_group(
        hourly_views.filter(growth > 0),
        ["hour_start"],
        [growth.desc(), "content_id"],
        RISERS_PER_HOUR,
    ).select("hour_start", "rank", "content_id", "views", "previous_views")
    catalog = read_catalog(spark, data_dir, "title", "genre")
    return with_titles(risers, catalog)


class CorrectedTrending:
    """Window counts that initially match the streaming output and are backfilled with late plays."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows = TRENDING_WINDOWS,
    ):
        self._windows = windows
        self._table = KeyedTable(
            spark, f"{folder}/window_counts", ["content_id", "window_start"]
        )

    def store_on_time(self, plays: DataFrame) -> None:
        """Initialize the table from deduplicated plays that arrived before their window closed."""
        on_time_counts = windowed_count(
            plays, ["content_id"], self._windows, within_grace=True
        )
        counts = on_time_counts.selectExpr(
            *self._table.keys, "count", "0L AS late_count"
        )
        self._table.replace(counts.sortWithinPartitions("window_start"))

    def correct(self, plays: DataFrame) -> None:
        """Upsert corrected counts for windows with late-arriving plays.

        Idempotent, because each window's late count is overwritten rather than incremented.
        The table's files are sorted by time, so only the affected time range is scanned.
        """
        delayed_plays = plays.filter(~arrived_within(self._windows.grace))
        late_plays = self._windows.assign(delayed_plays).filter(
            F.col("record_ts") >= self._windows.closing()
        )
        late_counts = materialize(late_plays.groupBy(self._table.keys).count())
        min_start, max_start = (
            collect_timestamp_literal(late_counts, agg("window_start"))
            for agg in (F.min, F.max)
        )
        counts_in_range = self._table.read().filter(
            F.col("window_start").between(min_start, max_start)
        )
        on_time_counts = counts_in_range.selectExpr(
            *self._table.keys, "count - late_count AS on_time"
        )
        self._table.upsert(
            late_counts.join(on_time_counts, self._table.keys, "left").selectExpr(
                *self._table.keys,
                "coalesce(on_time, 0) + count AS count",
                "count AS late_count",
            )
        )

    def read(self) -> DataFrame:
        """Return the counts with a `change` column showing how corrections affected each row."""
        late_count = F.col("late_count")
        change_type = (
            F.when(late_count == 0, "unchanged")
            .when(late_count == F.col("count"), "inserted")
            .otherwise("updated")
        )
        return self._table.read().select(
            *self._table.keys,
            self._windows.end().alias("window_end"),
            "count",
            late_count,
            change_type.alias("change"),
        )


def trending_late_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the on-time trending counts, upsert corrections for late plays, and return the result."""
    events = read_table(spark, data_dir, "playback_events")
    plays = materialize(
        unique_plays(events, "content_id", "event_ts").drop("event_id", "seq")
    )
    trending = CorrectedTrending(spark, resolve_output_dir(spark, target))
    trending.store_on_time(plays)
    trending.correct(plays)
    return trending.read()
