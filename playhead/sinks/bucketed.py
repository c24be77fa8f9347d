"""Bucketed tables, for joins that only need to shuffle the other side."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playhead.files import Folder
from playhead.functions.predicates import quoted
from playhead.runtime import (
    configure_unsorted_write,
    with_isolated_session,
    parquet_writer,
    get_shuffle_partitions,
)
from playhead.sinks.tables import MERGE_FACTOR, Table

_BUCKET_MARKER_PREFIX = "_buckets-"


class BucketedTable(Table):
    """An unpartitioned `Table` that is hash-bucketed by `key`.

    Joins on the key do not shuffle this table. The number of `buckets` defaults to the session's
    shuffle partition count, is fixed at table creation, and limits the parallelism of those joins.
    The layout is compatible with any `Table` reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: StructType | str | None = None,
        buckets: int | None = None,
        merge_factor: int = MERGE_FACTOR,
    ):
        super().__init__(spark, path, schema, merge_factor)
        self._key = key
        if markers := [
            name
            for name in self._folder.names()
            if name.startswith(_BUCKET_MARKER_PREFIX)
        ]:
            self._buckets = int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX))
        elif self.current_folders():
            raise ValueError(
                f"{path} was written without buckets; copy its rows to a new table"
            )
        else:
            self._buckets = buckets or get_shuffle_partitions(spark)
            Folder(spark, f"{path}/{_BUCKET_MARKER_PREFIX}{self._buckets}").create()

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Return `rows` in a session whose shuffle partition count matches the bucket count.

        A write can then reuse the last shuffle on the key without another shuffle or sort,
        regardless of the original session's shuffle partition count.
        """
        shuffle_settings = {"spark.sql.shuffle.partitions": str(self._buckets)}
        return configure_unsorted_write(with_isolated_session(rows, shuffle_settings))

    def _in_few_files(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        if partition_by:
            raise ValueError("a bucketed table has no partitions")
        location = Folder(self._spark, folder).uri()
        repartitioned_df = rows.repartition(self._buckets, self._key)
        with _temp_table_name(rows.sparkSession) as table_name, parquet_writer(
            repartitioned_df
        ) as writer:
            writer.bucketBy(self._buckets, self._key).saveAsTable(
                table_name, path=location
            )
        self._schema = rows.schema

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        unbucketed_df = super()._scan(paths)
        if not paths:
            return unbucketed_df
        dir_names = ",".join(path.rpartition("/")[2] for path in paths)
        location = f"{self._folder.uri()}/{{{dir_names}}}"
        with _temp_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({unbucketed_df.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self._key}) INTO {self._buckets} BUCKETS "
                f"LOCATION {quoted(location)}"
            )
            return self._spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit.

    The table is needed because Spark keeps bucketing metadata only in its catalog. Dropping an
    external table leaves its files in place, so DataFrames already read from it stay valid.
    """
    table_name = f"playhead_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
