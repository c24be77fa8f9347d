"""Table-backed streaming state with time-based retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.functions.times import shift_timestamp
from playhead.runtime import collect_timestamp_literal
from playhead.sinks.bucketed import BucketedTable
from playhead.sinks.tables import Table

COMPACTION_INTERVAL_BATCHES = 64


class RecentRows:
    """Stores a stream's rows until their `time` column falls `retention` behind the latest arrival.

    Each batch is appended, and the table is compacted every `rewrite_every` batches to remove
    expired rows. If a lookup `key` is given, the table is bucketed by it.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        path: str,
        time: str,
        retention: timedelta,
        rewrite_every: int = COMPACTION_INTERVAL_BATCHES,
        key: str | None = None,
    ):
        spark = stream_df.sparkSession
        schema = stream_df.schema
        self._table = (
            BucketedTable(spark, path, key, schema)
            if key
            else Table(spark, path, schema)
        )
        self._time = time
        self._memory = retention
        self._rewrite_every = rewrite_every

    def since(self, start_ts: Column, before_version: int) -> DataFrame:
        """Return rows written before `before_version` whose time is at or after `start_ts`."""
        return self._table.read(before_version).filter(F.col(self._time) >= start_ts)

    def add(self, batch_df: DataFrame, version: int) -> None:
        """Store a batch. Retrying a version overwrites its previous attempt."""
        cutoff_ts = shift_timestamp(
            collect_timestamp_literal(batch_df, F.max("record_ts")), -self._memory
        )
        within_retention = cutoff_ts.isNull() | (F.col(self._time) >= cutoff_ts)
        if (version + 1) % self._rewrite_every:
            self._table.append(batch_df.filter(within_retention), version)
        else:
            combined_df = self._table.read(before=version).unionByName(batch_df)
            self._table.replace(combined_df.filter(within_retention), version)
