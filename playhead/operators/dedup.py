"""Deduplication operators that keep one complete row per key.

These use aggregations rather than window functions, so partial aggregation removes each task's
duplicates before the shuffle and heavily duplicated keys do not cause skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    in_key_order: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return each key's first row by `order`, plus any named aggregates over all of its rows.

    With `in_key_order`, rows are shuffled and sorted by the keys alone. That sort can be slower,
    but a join or a bucketed write on the same keys then needs no additional shuffle or sort.
    """
    return _one_per_key(F.min, df, keys, order, aggregates, in_key_order)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by `order`, plus any named aggregates over all of its rows."""
    return _one_per_key(F.max, df, keys, order, aggregates)


def deduplicate_events(
    events: DataFrame,
    *columns: str,
    keys: Sequence[str] = ("event_id",),
    in_key_order: bool = False,
) -> DataFrame:
    """Keep the first row to arrive for each event id in a batch or streaming DataFrame.

    Pass the required `columns` to prune the rest from the shuffle and streaming state; the keys
    and arrival columns are always kept. Pass `keys=("user_id", "event_id")` when ids are too short
    to be unique across users. `in_key_order` applies to batch input only; see `first_per_key`.

    Streaming queries must use update mode and emit each id once. `dropDuplicates` is unsuitable
    because it keeps an arbitrary row within a micro-batch, and rows that share an id can differ.
    """
    if columns:
        events = events.selectExpr(*dict.fromkeys((*keys, *ARRIVAL_ORDER, *columns)))
    if not events.isStreaming:
        return first_per_key(events, keys, ARRIVAL_ORDER, in_key_order)
    # Update mode emits every id seen in a micro-batch. An id is new if no other batch contained
    # it. In a stream, current_timestamp() is the batch timestamp and is stable across retries.
    timestamped = events.withColumn("_batch", F.current_timestamp())
    updates = first_per_key(
        timestamped, keys, ARRIVAL_ORDER, _new=F.min("_batch") == F.max("_batch")
    )
    return updates.filter("_new").drop("_batch", "_new")


def unique_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated plays (views), ignoring events of other types that share an id."""
    return deduplicate_events(events.filter("event_type = 'PLAY'"), *columns)


def unique_bufferings(events: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated buffering events used for storm detection."""
    return deduplicate_events(events.filter("event_type = 'BUFFERING'"), *columns)


def deduplicate_per_type(
    events: DataFrame, *columns: str, types: Sequence[str] = ()
) -> DataFrame:
    """Keep the first arrival per event id and event type, filtering to `types` if given."""
    if types:
        events = events.filter(F.col("event_type").isin(*types))
    return deduplicate_events(events, *columns, keys=("event_id", "event_type"))


def _one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column],
    in_key_order: bool = False,
) -> DataFrame:
    columns = df.columns
    value_columns = [name for name in columns if name not in (*keys, *order)]
    # Aggregating a struct sorts by the keys. Ids share long prefixes, so grouping by their hash
    # first lets the sort resolve comparisons from its eight-byte prefix alone.
    grouping = keys if in_key_order else [F.xxhash64(*keys), *keys]
    grouped = df.groupBy(*grouping).agg(
        agg_func(F.struct(*order, *value_columns)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = (name if name in keys else f"_row.{name}" for name in columns)
    return grouped.selectExpr(*output_columns, *aggregates)
