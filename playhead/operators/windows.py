"""Time windows with a grace period, and helpers to partition a key's events by time range."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playhead.domain import MAX_LATENESS, PLAYER_KEYS
from playhead.functions.times import (
    DAY,
    MINUTE,
    floor_to,
    shift_timestamp,
    timestamp_sequence,
)


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned, end-exclusive windows of `size` that start every `slide`.

    In streaming, a window accepts events until it closes, `grace` after its end.
    """

    size: timedelta
    slide: timedelta
    grace: timedelta = timedelta(0)

    def __post_init__(self):
        if not timedelta(0) < self.slide < DAY:
            raise ValueError("the slide must be positive and shorter than a day")
        if self.size < self.slide or self.size % self.slide:
            raise ValueError("the window size must be a multiple of the slide")

    def first(self, time_col: Column | str) -> Column:
        """Return the start of the earliest window containing `time_col`."""
        return shift_timestamp(self.last(time_col), self.slide - self.size)

    def first_open(self, time_col: Column | str) -> Column:
        """Like `first`, but for windows still open at `record_ts`. Exceeds `last` if none is."""
        return F.greatest(
            self.first(time_col), self.first(shift_timestamp("record_ts", -self.grace))
        )

    def last(self, time_col: Column | str) -> Column:
        """Return the start of the latest window containing `time_col`."""
        return floor_to(time_col, self.slide)

    def starts(self, time_col: Column | str) -> Column:
        """Return an array of the start times of all windows containing `time_col`."""
        return timestamp_sequence(self.first(time_col), self.last(time_col), self.slide)

    def end(self, start: Column | str = "window_start") -> Column:
        """Return the window's exclusive end time."""
        return shift_timestamp(start, self.size)

    def closing(self, start: Column | str = "window_start") -> Column:
        """Return the time at which the window stops accepting events."""
        return shift_timestamp(start, self.size + self.grace)

    def assign(self, df: DataFrame, time_col: str = "event_ts") -> DataFrame:
        """Explode each row into one row per window containing `time_col`, adding `window_start`."""
        return df.withColumn("window_start", F.explode(self.starts(time_col)))


TRENDING_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=MINUTE, grace=MAX_LATENESS)
STORM_WINDOWS = SlidingWindows(size=MINUTE, slide=MINUTE, grace=2 * MINUTE)


def windowed_count(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    time_col: str = "event_ts",
    within_grace: bool = False,
    enrich: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> DataFrame:
    """Count stored events per key and window. `within_grace` excludes arrivals after it closes.

    Events are pre-aggregated per slide, so even a hot key has few rows per slide. These counts are
    summed over ranges of windows, which are exploded into one row per window only at the end.
    `enrich(counts)` may add columns that depend only on the keys. It runs before the explode, so
    a join does not have to sort a row for every window.
    """
    bounds = [windows.last(time_col).alias("last")]
    if within_grace:
        bounds.append(windows.first_open(time_col).alias("first"))
    first_start = F.col("first") if within_grace else windows.first("last")
    counts = events.groupBy(*keys, *bounds).count().filter(first_start <= F.col("last"))
    if windows.size == windows.slide:
        window_start = F.col("last")
    else:
        counts = _sum_overlapping_ranges(counts, keys, first_start, windows.slide)
        window_start = F.explode(timestamp_sequence("first", "last", windows.slide))
    counts = enrich(counts)
    dimensions = [
        name for name in counts.columns if name not in ("first", "last", "count")
    ]
    return counts.withColumn("window_start", window_start).select(
        *dimensions, "window_start", windows.end().alias("window_end"), "count"
    )


def _sum_overlapping_ranges(
    counts: DataFrame, keys: Sequence[str], first_start: Column, slide: timedelta
) -> DataFrame:
    """Sum counts over window ranges (`first_start` to `last`) into non-overlapping ranges.

    Uses a sweep line: each count is added to the key's running total at the start of its range and
    subtracted after the end.
    """
    count = F.col("count")
    deltas = F.stack(
        F.lit(2), first_start, count, shift_timestamp("last", slide), -count
    )
    key_window = Window.partitionBy(*keys).orderBy("first")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        counts.repartition(*keys)
        .select(*keys, deltas.alias("first", "change"))
        .select(
            *keys,
            "first",
            shift_timestamp(F.lead("first").over(key_window), -slide).alias("last"),
            F.sum("change").over(running_window).alias("count"),
        )
        # When several deltas share a timestamp, only the last one starts a range.
        .filter("first <= last AND count > 0")
    )


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Add `run_start`, shared by a key's consecutive intervals that are at most `gap` apart.

    One task processes all intervals of a key, so pre-aggregate to one interval per time bucket.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = F.isnull("_reached") | (
        F.col(start_col) > shift_timestamp("_reached", gap)
    )
    return (
        intervals.withColumn("_reached", F.max(end_col).over(preceding_window))
        .withColumn(
            "run_start",
            F.max(F.when(is_run_start, F.col(start_col))).over(running_window),
        )
        .drop("_reached")
    )


@dataclass(frozen=True)
class TimeBlocks:
    """Event-time blocks for window functions that look at most `reach` away from an event.

    A positive reach is a lookahead and a negative one a lookback. Neighbouring events within reach
    are replicated into each block, so a window partitioned by key and block has all the rows it
    needs while a hot key is spread over many tasks.
    """

    reach: timedelta

    @property
    def width(self) -> timedelta:
        """The block width: five times the reach, so a fifth of the events are replicated."""
        return 5 * abs(self.reach)

    def assign(self, events: DataFrame) -> DataFrame:
        """Add `block` and an `at_home` flag, which is false for replicated rows."""
        primary_block = floor_to("event_ts", self.width)
        offset_block = floor_to(shift_timestamp("event_ts", -self.reach), self.width)
        blocks = F.when(
            primary_block == offset_block, F.array(primary_block)
        ).otherwise(F.array(primary_block, offset_block))
        exploded = events.withColumn("block", F.explode(blocks))
        return exploded.withColumn("at_home", F.col("block") == primary_block)


def player_block_window() -> WindowSpec:
    """Return a window partitioned by player and block. The leading hash speeds up its sort."""
    return Window.partitionBy(F.xxhash64(*PLAYER_KEYS, "block"), *PLAYER_KEYS, "block")
