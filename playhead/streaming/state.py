"""Stateful streaming operators whose state expires by arrival time.

An event-time watermark would make results depend on batch boundaries, and a single player with
clock skew could close every window. The watermark therefore follows `record_ts`, so whether an
event is on time depends only on the event itself: it must arrive before its window closes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import STORM_THRESHOLD
from playhead.files import Folder
from playhead.functions.times import MAX_EPOCH_MILLIS, MINUTE, timestamp_literal
from playhead.operators.dedup import deduplicate_per_type
from playhead.operators.windows import STORM_WINDOWS, TRENDING_WINDOWS, SlidingWindows

# Default limit on how far one input partition may lag behind another.
PARTITION_LAG = 30 * MINUTE


def filter_before_close(
    df: DataFrame, close_time: Column, lag: timedelta = PARTITION_LAG
) -> DataFrame:
    """Add `close_time` as the `closes_at` column and keep the rows that arrived before it.

    An aggregation grouped by `closes_at` evicts its state once the watermark passes that time.
    """
    watermarked_df = df.withWatermark(
        "record_ts", f"{int(lag.total_seconds())} seconds"
    )
    with_close_time_df = watermarked_df.select(
        "*", watermarked_close_time(close_time, watermarked_df, "record_ts")
    )
    return with_close_time_df.filter("record_ts < closes_at")


def watermarked_close_time(
    close_time: Column, df: DataFrame, watermark_column: str
) -> Column:
    """Alias `close_time` as `closes_at`, copying the watermark metadata from `watermark_column`."""
    return close_time.alias("closes_at", metadata=df.schema[watermark_column].metadata)


@dataclass(frozen=True)
class LiveCounter:
    """A streaming count of one event type per content ID, emitted once it reaches `minimum`.

    Without `windows`, the count is all-time. `time` is the column used to assign events to windows.
    With `deduplicate`, only the first arrival of each ID within the event type is counted. Input
    may be out of arrival order by up to `lag`: a closed window's state is retained for that long,
    after which its rows are dropped.
    """

    name: str
    event_type: str
    windows: SlidingWindows | None = None
    by_region: bool = False
    minimum: int = 1
    time: str = "event_ts"
    deduplicate: bool = True
    lag: timedelta = PARTITION_LAG


VIEWS = LiveCounter("views", "PLAY")
TRENDING = LiveCounter("trending", "PLAY", TRENDING_WINDOWS)
ALERTS = LiveCounter(
    "alerts", "BUFFERING", STORM_WINDOWS, by_region=True, minimum=STORM_THRESHOLD
)

# Variants for a consumer that windows by arrival time and does not deduplicate buffering events.
TRENDING_BY_ARRIVAL = replace(TRENDING, time="record_ts")
ALERTS_BY_ARRIVAL = replace(ALERTS, time="record_ts", deduplicate=False)


def live_counts(events: DataFrame, *counters: LiveCounter) -> DataFrame:
    """Compute count updates for any number of counters in a single streaming aggregation.

    The output has `counter`, `content_id`, `region`, `window_start`, `window_end`, `count` and
    `last_record_ts`. Columns that a counter does not use are null.
    """
    windows_by_counter = {
        counter.name: counter.windows for counter in counters if counter.windows
    }
    min_count = _lookup_by_counter(
        {counter.name: counter.minimum for counter in counters}
    )
    window_ends = {name: windows.end() for name, windows in windows_by_counter.items()}
    close_times = {
        name: windows.closing() for name, windows in windows_by_counter.items()
    }

    branches = []
    if dedup_counters := [counter for counter in counters if counter.deduplicate]:
        branches.append(
            _explode_counter_keys(
                _deduplicate_for_counters(events, dedup_counters), dedup_counters
            )
        )
    if raw_counters := [counter for counter in counters if not counter.deduplicate]:
        branches.append(_explode_counter_keys(events, raw_counters))
    exploded_df = reduce(DataFrame.union, branches)

    group_keys = ["counter", "content_id", "region", "window_start"]
    if windows_by_counter:
        max_timestamp = F.timestamp_millis(F.lit(MAX_EPOCH_MILLIS))
        lag = max(counter.lag for counter in counters if counter.windows)
        on_time_df = filter_before_close(
            exploded_df, _lookup_by_counter(close_times, max_timestamp), lag
        )
        grouped = on_time_df.groupBy(*group_keys, "closes_at")
    else:
        grouped = exploded_df.groupBy(group_keys)
    return (
        grouped.agg(
            F.count("*").alias("count"), F.max("record_ts").alias("last_record_ts")
        )
        .filter(F.col("count") >= min_count)
        .withColumn(
            "window_end", _lookup_by_counter(window_ends, timestamp_literal(None))
        )
        .drop("closes_at")
    )


def read_views_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the latest all-time views from the state of a running or stopped `live_counts` query."""
    validate_state_path(spark, checkpoint)
    # The reader needs the state coordinator, which Spark starts on first access to `spark.streams`.
    _ = spark.streams
    operators_df = (
        spark.read.format("state-metadata").load(checkpoint).select("operatorId")
    )
    for (operator_id,) in operators_df.collect():
        state_df = spark.read.format("statestore").load(
            checkpoint, operatorId=operator_id
        )
        if "counter" in state_df.select("key.*").columns:
            views_df = state_df.filter(F.col("key.counter") == VIEWS.name)
            return views_df.select("key.content_id", "value.count")
    raise ValueError(f"{checkpoint} holds no live counts")


def validate_state_path(spark: SparkSession, checkpoint: str) -> None:
    """Raise `ValueError` if the path needs URL encoding, which breaks Spark's state reader."""
    uri = Folder(spark, checkpoint).uri()
    if quote(uri, "/:@=+,") != uri:
        raise ValueError(
            f"state cannot be read at {uri}: the path has special characters"
        )


def _deduplicate_for_counters(
    events: DataFrame, counters: Sequence[LiveCounter]
) -> DataFrame:
    """Deduplicate events once for all counters, keeping only the data they need in state."""
    columns = [counter.time for counter in counters if counter.windows]
    columns += ["region" for counter in counters if counter.by_region]
    event_types = [counter.event_type for counter in counters]
    return deduplicate_per_type(events, "content_id", *columns, types=event_types)


def _explode_counter_keys(
    events: DataFrame, counters: Sequence[LiveCounter]
) -> DataFrame:
    """Explode each event into one row per counter and window that it contributes to."""
    regional_names = [counter.name for counter in counters if counter.by_region]
    event_type = _lookup_by_counter(
        {counter.name: counter.event_type for counter in counters}
    )
    window_starts = {
        counter.name: counter.windows.starts(counter.time)
        for counter in counters
        if counter.windows
    }
    return (
        events.withColumn(
            "counter", F.explode(F.lit([counter.name for counter in counters]))
        )
        .filter(F.col("event_type") == event_type)
        .select(
            "counter",
            "content_id",
            _lookup_by_counter(dict.fromkeys(regional_names, F.col("region")))
            .cast("string")
            .alias("region"),
            F.explode(
                _lookup_by_counter(window_starts, F.array(timestamp_literal(None)))
            ).alias("window_start"),
            "record_ts",
        )
    )


def _lookup_by_counter(
    values: Mapping[str, object], default: Column | None = None
) -> Column:
    """Build a CASE expression that maps each row's `counter` to its value, or to `default`."""
    result = F.lit(default)
    for name, value in values.items():
        result = F.when(F.col("counter") == name, value).otherwise(result)
    return result
