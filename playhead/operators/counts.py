"""Core metrics over stored valid events: view counts, trending counts and buffering alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.domain import SITE_KEYS, STORM_THRESHOLD
from playhead.functions.times import MINUTE, floor_to
from playhead.operators.catalog import with_titles
from playhead.operators.dedup import unique_bufferings, unique_plays
from playhead.operators.joins import lookup
from playhead.operators.ordering import top_n_per_group
from playhead.operators.windows import (
    STORM_WINDOWS,
    TRENDING_WINDOWS,
    SlidingWindows,
    windowed_count,
)

LEADERBOARD_SIZE = 3


def count_views(events: DataFrame) -> DataFrame:
    """Count all-time views per content."""
    return unique_plays(events, "content_id").groupBy("content_id").count()


def count_trending(
    events: DataFrame,
    catalog: DataFrame,
    windows: SlidingWindows = TRENDING_WINDOWS,
    time: str = "event_ts",
    within_grace: bool = False,
) -> DataFrame:
    """Count views per content and sliding window, enriched with title and genre.

    With `time="record_ts"`, late plays are windowed by arrival time rather than event time.
    With `within_grace`, the result matches what a streaming job would have published.
    """
    plays = unique_plays(events, "content_id", time)
    add_titles = partial(with_titles, catalog=catalog)
    return windowed_count(
        plays, ["content_id"], windows, time, within_grace, enrich=add_titles
    )


def bufferings_by_minute(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated buffering events with their site, minute and any extra `columns`."""
    bufferings = unique_bufferings(events, *SITE_KEYS, "event_ts", *columns)
    return bufferings.withColumn("window_start", floor_to("event_ts", MINUTE))


def find_alerts(
    events: DataFrame,
    threshold: int = STORM_THRESHOLD,
    windows: SlidingWindows = STORM_WINDOWS,
    time: str = "event_ts",
    within_grace: bool = False,
    deduplicate: bool = True,
) -> DataFrame:
    """Return the windows with at least `threshold` buffering events for a content and region.

    See `count_trending` for `time` and `within_grace`. Without `deduplicate`, duplicates count.
    """
    if deduplicate:
        bufferings = unique_bufferings(events, *SITE_KEYS, time)
    else:
        bufferings = events.filter("event_type = 'BUFFERING'")
    counts = windowed_count(bufferings, SITE_KEYS, windows, time, within_grace)
    return counts.filter(F.col("count") >= threshold).withColumnRenamed(
        "count", "buffering_count"
    )


def genre_leaderboard(trending: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the most viewed titles per genre and window, breaking ties by lowest content id."""
    rank_order = [F.desc("count"), "content_id"]
    return top_n_per_group(
        trending, ["window_start", "genre"], rank_order, size
    ).select(
        "window_start", "window_end", "genre", "rank", "content_id", "title", "count"
    )


def lookup_view_counts(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Look up each request's view count. Unmatched requests get `found` false and a count of 0."""
    request_keys = requests.select("request_id", "content_id")
    return lookup(request_keys, views, ["content_id"], "left").selectExpr(
        "request_id",
        "content_id",
        "count IS NOT NULL AS found",
        "coalesce(count, 0) AS count",
    )
