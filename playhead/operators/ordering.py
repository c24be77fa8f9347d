"""Running aggregates and rankings that stay parallel when keys are skewed."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playhead.runtime import materialize

# Each aggregate function, paired with a null-safe function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


class RunningAggregate(NamedTuple):
    """An aggregate of a value over a key's rows up to, before or after the current row."""

    function: Literal["sum", "min", "max"]
    value: Column | str
    over: Literal["up_to", "before", "after"] = "up_to"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. `order` must have no ties and keys must not be null.

    A plain window would send each key to one task, or all rows if there are no keys. Instead, rows
    are range-partitioned evenly by key and order, so a hot key spans many partitions. Each
    partition computes its own window, then merges in the carry-over from the key's other
    partitions. The result keeps this partitioning, so without keys its partitions follow `order`.

    Range partitioning samples `df` before reading it; materialize it first if it is expensive to
    compute and does not come directly from a shuffle.
    """
    group_keys = ["_hash", *keys]
    partition_keys = [*group_keys, "_slice"]
    # The checkpoint fixes the sampled boundaries, so both uses below see the same partitions.
    partitioned = materialize(
        df.withColumn("_hash", F.xxhash64(F.lit(0), *keys))
        .repartitionByRange(*group_keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )

    local_exprs = []
    total_exprs = []
    carry_exprs = {}
    result_exprs = []
    for name, (function, value, over) in aggregates.items():
        aggregate, merge = _AGGREGATE_FUNCTIONS[function]
        local_window = _build_window_frame(partition_keys, order, over)
        carry_window = _build_window_frame(
            group_keys, ["_slice"], "after" if over == "after" else "before"
        )
        local_exprs.append(aggregate(value).over(local_window).alias(f"_within_{name}"))
        total_exprs.append(aggregate(value).alias(f"_total_{name}"))
        carry_exprs[f"_carry_{name}"] = aggregate(f"_total_{name}").over(carry_window)
        result_exprs.append(
            merge(F.col(f"_within_{name}"), F.col(f"_carry_{name}")).alias(name)
        )

    # Only keys that cross a boundary have a carry-over, so there are at most two rows per partition.
    carry_over = (
        partitioned.groupBy(partition_keys).agg(*total_exprs).withColumns(carry_exprs)
    )
    carry_over = carry_over.dropna(how="all", subset=list(carry_exprs))
    return (
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), "_slice"
        )
        .select("*", *local_exprs)
        .join(F.broadcast(carry_over), partition_keys, "left")
        .select(*df.columns, *result_exprs)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key using `with_running_aggregates`."""
    return with_running_aggregates(
        df, keys, order, **{output_col: RunningAggregate("sum", F.lit(1))}
    )


def _build_window_frame(
    partition_keys: Sequence[str], order: Sequence[str], over: str
) -> WindowSpec:
    # Unbounded-following frames take quadratic time in Spark, so "after" reverses the sort instead.
    sort_columns = [F.desc(name) for name in order] if over == "after" else order
    frame_end = Window.currentRow if over == "up_to" else -1
    window = Window.partitionBy(*partition_keys).orderBy(*sort_columns)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `rank`.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
