"""Streaming trending jobs: windowed view counts with titles, and per-genre leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.operators.catalog import catalog_changes, decode_catalog, with_titles
from playhead.operators.counts import genre_leaderboard
from playhead.operators.validation import parse_valid_events
from playhead.runtime import (
    cached,
    resolve_output_dir,
    get_shuffle_partitions,
    spill,
    collect_timestamp_literal,
)
from playhead.sinks.tables import KeyedTable, Table
from playhead.sources.loads import compute_arrival_boundaries
from playhead.sources.tables import read_catalog, read_table
from playhead.streaming.catalog import CatalogTimeline
from playhead.streaming.feed import (
    DEFAULT_NUM_DELIVERIES,
    Feed,
    drain_feeds,
    replay_log,
)
from playhead.streaming.job import StreamJob, checkpoint_path
from playhead.streaming.state import TRENDING, LiveCounter, live_counts

_KEYS = ("content_id", "window_start")
_COLUMNS = (*_KEYS, "window_end", "count")
_LEADERBOARD_SCHEMA = (
    "window_start timestamp, window_end timestamp, genre string, rank int, content_id string, "
    "title string, count bigint"
)


def trending_job(
    records: DataFrame, target: str, catalog: DataFrame, counter: LiveCounter = TRENDING
) -> StreamJob:
    """Build a job that upserts view counts per content ID and window into `live_trending`.

    Counts are enriched with titles from a catalog that is loaded up front.
    """
    catalog = spill(catalog)
    table = KeyedTable(records.sparkSession, f"{target}/live_trending", _KEYS)
    counts_df = live_counts(parse_valid_events(records, "PLAY"), counter).select(
        *_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(with_titles(batch_df, catalog), batch_id)

    return StreamJob(
        counts_df, process_batch, checkpoint_path(target, "live_trending"), table.read
    )


def stream_trending(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the raw log and return trending counts for plays arriving within the grace period."""
    records = read_table(spark, data_dir, "playback_records")
    catalog = read_catalog(spark, data_dir, "title", "genre")
    return replay_log(trending_job, records, target, deliveries, catalog=catalog)


def genre_board_job(events: DataFrame, target: str, catalog: DataFrame) -> StreamJob:
    """Build a job that tracks the three most viewed titles per genre and window in `genre_board`.

    Counts only increase, so only the previous leaders and the updated counts need reranking. The
    leaderboard is keyed by rank, so a title that drops out is overwritten by its replacement. The
    catalog is snapshotted on the first start so that a restart cannot move a title between genres.
    """
    spark = events.sparkSession
    leaderboard_keys = ["window_start", "genre", "rank"]
    leaderboard_table = KeyedTable(
        spark, f"{target}/genre_board", leaderboard_keys, _LEADERBOARD_SCHEMA
    )
    catalog_snapshot = Table(spark, f"{target}/genre_board_catalog")
    if not catalog_snapshot.current_folders():
        catalog_snapshot.replace(catalog)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            genre_leaderboard(with_titles(batch_df, catalog_snapshot.read()))
        ) as updates_df:
            leaders_df = (
                leaderboard_table.read(before=batch_id)
                .filter(
                    F.col("window_start")
                    >= collect_timestamp_literal(updates_df, F.min("window_start"))
                )
                .join(updates_df.select("window_start"), "window_start", "left_semi")
                .join(updates_df, list(_KEYS), "left_anti")
            )
            leaderboard_table.upsert(
                genre_leaderboard(leaders_df.unionByName(updates_df).drop("rank")),
                batch_id,
            )

    counts_df = live_counts(events, TRENDING).select(*_COLUMNS)
    return StreamJob(
        counts_df,
        process_batch,
        checkpoint_path(target, "genre_board"),
        leaderboard_table.read,
    )


def stream_top_per_genre(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the event history and return the final leaderboard for each genre and window."""
    events = read_table(spark, data_dir, "playback_events")
    catalog = read_catalog(spark, data_dir, "title", "genre")
    return replay_log(genre_board_job, events, target, deliveries, catalog=catalog)


def live_catalog_trending_job(
    events: DataFrame, catalog_records: DataFrame, target: str
) -> StreamJob:
    """Build a job that upserts trending counts with catalog metadata into `trending_as_named`.

    Each count is enriched from the catalog as of its last play. Both streams run in one query, so
    they share micro-batches and a checkpoint. A catalog change alone does not update any rows.
    """
    spark = events.sparkSession
    table = KeyedTable(spark, f"{target}/trending_as_named", _KEYS)
    catalog = CatalogTimeline(spark, f"{target}/trending_catalog")
    counts_df = live_counts(events, TRENDING).select(*_KEYS, "count", "last_record_ts")
    changes_df = catalog_changes(decode_catalog(catalog_records))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_changes_df = batch_df.filter("count IS NULL").select(changes_df.columns)
            new_counts_df = batch_df.filter("count IS NOT NULL").select(
                counts_df.columns
            )
            enriched_df = catalog.name(new_counts_df, new_changes_df, batch_id)
            output_df = enriched_df.withColumn("window_end", TRENDING.windows.end())
            table.upsert(
                output_df.select("content_id", "title", "genre", *_COLUMNS[1:]),
                batch_id,
            )

    def read_result() -> DataFrame:
        return table.read(partitions=get_shuffle_partitions(spark))

    combined_df = counts_df.unionByName(changes_df, allowMissingColumns=True)
    return StreamJob(
        combined_df,
        process_batch,
        checkpoint_path(target, "trending_as_named"),
        read_result,
    )


def stream_trending_live_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay the event history and catalog changes together and return the trending counts."""
    target = resolve_output_dir(spark, target)
    events = read_table(spark, data_dir, "playback_events")
    catalog_records = read_table(spark, data_dir, "catalog_records")
    boundaries = compute_arrival_boundaries(events, deliveries)
    events_feed = Feed.cut_at(events, boundaries, f"{target}/feeds/trending_events")
    catalog_feed = Feed.cut_at(
        catalog_records, boundaries, f"{target}/feeds/trending_catalog"
    )
    job = live_catalog_trending_job(events_feed.stream, catalog_feed.stream, target)
    drain_feeds(job.catch_up, events_feed, catalog_feed)
    return job.result()
