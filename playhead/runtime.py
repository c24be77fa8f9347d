"""Utilities for Spark sessions, shared directories, caching and checkpointing."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from playhead.functions.times import timestamp_literal

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
_PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Without this, AQE cannot coalesce small shuffle partitions in a cached result.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# A task that reaches this many output partitions falls back to sorting its remaining rows.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def build_session(
    master: str | None = None, settings: Mapping | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. `master` defaults to spark-submit's."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Each stream has its own session, and isolation makes each recompile all generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        **_PARQUET_SETTINGS,
        **_CACHE_SETTINGS,
    }
    builder = SparkSession.builder.appName("playhead").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by `spark.checkpoint.dir`.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="playhead-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, target: str | None = None) -> str:
    """Return `target` if given, otherwise a unique path under the shared directory."""
    return target or f"{get_shared_dir(spark)}/playhead-{uuid.uuid4().hex}"


def write_parquet(
    rows: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `rows` as Parquet to a new directory, adding a `_SUCCESS` marker on completion."""
    with parquet_writer(rows) as writer:
        writer.save(output_dir, partitionBy=list(partition_by) or None)


def configure_unsorted_write(rows: DataFrame) -> DataFrame:
    """Return `rows` in a session that uses concurrent output writers for partitioned writes.

    By default, a task buffers all of its rows uncompressed just to sort them by partition. With
    concurrent writers, it buffers one compressed row group per partition.
    """
    return with_isolated_session(rows, _UNSORTED_WRITE_SETTINGS)


@contextmanager
def parquet_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer that writes timestamp statistics and a `_SUCCESS` marker."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    with session_settings(rows.sparkSession, _PARQUET_SETTINGS):
        yield writer.format("parquet")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. The result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as Parquet so that joins are planned with accurate size statistics.

    A checkpoint inherits its plan's size estimate, which iterative joins inflate without bound.
    Filters on `partition_by` benefit from partition pruning. Partition columns must have low
    cardinality and no empty strings, and they come last in the result.
    """
    spill_dir = resolve_output_dir(rows.sparkSession)
    write_parquet(
        configure_unsorted_write(rows) if partition_by else rows,
        spill_dir,
        partition_by,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(spill_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse across actions, and unpersist on exit."""
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit.

    Settings that already have the requested value are skipped, so overlapping contexts cannot
    leak an override by restoring it.
    """
    current = {key: spark.conf.get(key, None) for key in settings}
    previous = {key: value for key, value in current.items() if value != settings[key]}
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_isolated_session(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `rows` bound to a cloned session, with `settings` applied only to the clone."""
    spark = rows.sparkSession
    view_name = f"playhead_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        # Unlike `newSession`, a clone keeps the caller's settings, functions and data sources.
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        for key, value in settings.items():
            cloned_session.conf.set(key, value)
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_scalar(rows: DataFrame, agg_expr: Column):
    """Evaluate an aggregate over `rows` and return its value."""
    return rows.select(agg_expr).first()[0]


def collect_timestamp_literal(rows: DataFrame, agg_expr: Column) -> Column:
    """Collect a timestamp aggregate as a literal, enabling predicate pushdown to Parquet scans."""
    return timestamp_literal(collect_scalar(rows, F.unix_micros(agg_expr)))


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in order."""

    def run_action(action: Callable):
        # New threads have no active session, which Spark needs for some internal lookups.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    # Apply the settings around all actions so one write cannot restore them while another runs.
    with session_settings(spark, _PARQUET_SETTINGS), ThreadPoolExecutor(
        len(actions)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]
