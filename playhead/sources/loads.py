"""Split a stored log into incremental loads by arrival time."""

import math
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER
from playhead.files import Folder
from playhead.functions.times import timestamp_literal, periods_since_epoch
from playhead.runtime import resolve_output_dir, write_parquet

ROWS_PER_LOAD = 10**9


def compute_arrival_boundaries(
    records: DataFrame, num_loads: int, rows_per_load: float = ROWS_PER_LOAD
) -> list[Column]:
    """Return the timestamps that split the arrival time range into equal intervals.

    Uses `num_loads` intervals, or more if they would average over `rows_per_load` rows.
    """
    row_count, min_micros, max_micros = records.selectExpr(
        "count(*)",
        "coalesce(unix_micros(min(record_ts)), 0)",
        "coalesce(unix_micros(max(record_ts)), 0)",
    ).first()
    num_loads = max(num_loads, math.ceil(row_count / rows_per_load))
    return [
        timestamp_literal(min_micros + (max_micros - min_micros) * i // num_loads)
        for i in range(1, num_loads)
    ]


def split_into_loads(records: DataFrame, num_loads: int) -> Iterator[DataFrame]:
    """Yield the records in consecutive, equal arrival time intervals with inclusive upper bounds."""
    for boundary in compute_arrival_boundaries(records, num_loads):
        yield records.filter(F.col("record_ts") <= boundary)
        records = records.filter(F.col("record_ts") > boundary)
    yield records


def iter_arrival_periods(records: DataFrame, period: timedelta) -> Iterator[DataFrame]:
    """Yield one DataFrame per non-empty arrival time period, in chronological order.

    The records are first written out partitioned by period, to avoid a full scan for each period.
    """
    spark = records.sparkSession
    staging_dir = resolve_output_dir(spark)
    records_with_period = records.withColumn(
        "period", periods_since_epoch("record_ts", period)
    )
    write_parquet(
        records_with_period.orderBy("period", *ARRIVAL_ORDER), staging_dir, ["period"]
    )
    partition_names = (
        name
        for name in Folder(spark, staging_dir).names()
        if name.startswith("period=")
    )
    for name in sorted(
        partition_names, key=lambda partition: int(partition.removeprefix("period="))
    ):
        yield spark.read.schema(records.schema).parquet(f"{staging_dir}/{name}")
