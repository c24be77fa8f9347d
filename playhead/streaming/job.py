"""Configuration and lifecycle management for streaming queries."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from playhead.files import Folder
from playhead.runtime import with_isolated_session
from playhead.sinks.tables import KeyedTable, Table

log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    # Deduplication state outgrows the heap, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Spark rejects chained aggregations in update mode, as the second would double-count a key
    # whenever the first updates it. Ours emit each key once or feed an idempotent merge.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # In update mode a no-data batch emits nothing, and the next batch evicts state anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# These only affect performance, so values set on the session take precedence.
_STREAM_TUNING = {
    # Upload a changelog for each batch instead of the state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the total number of state rows costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A mounted file system renames atomically and Hadoop already checksums its files. The default
# checkpoint writer would add a second checksum and spawn several shell processes for each file.
_MOUNTED_CHECKPOINT_TUNING = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

DEFAULT_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class StreamJob:
    """A stream of updated `rows`, with its micro-batch handler, checkpoint and result reader.

    Spark retries a failed batch with the same batch ID. `on_batch` receives that ID and uses it as
    the version of its writes, which makes the outputs exactly-once. It must consume the batch once
    and in full, because doing so is what advances the stream's state.
    """

    rows: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    checkpoint: str
    result: Callable[[], DataFrame] | None = None

    def start(
        self,
        interval: str | None = DEFAULT_INTERVAL,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. With `interval=None`, process the available input and stop.

        `state_partitions` defaults to the session's shuffle partitions and only applies on the
        first start. The query runs in an isolated session, so the caller's `spark.streams` does not
        list it.
        """
        spark = self.rows.sparkSession
        is_mounted = Folder(spark, self.checkpoint).uri().startswith("file:")
        tuning = _STREAM_TUNING | (_MOUNTED_CHECKPOINT_TUNING if is_mounted else {})
        settings = _STREAM_SETTINGS | {
            key: spark.conf.get(key, tuning[key]) for key in tuning
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = with_isolated_session(self.rows, settings).writeStream.outputMode(
            "update"
        )
        writer = writer.foreachBatch(self.on_batch).trigger(**trigger)
        return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, state_partitions: int | None = None) -> StreamingQuery:
        """Resume from the checkpoint, process all available input, and stop."""
        query = self.start(None, state_partitions)
        query.awaitTermination()
        _warn_of_dropped_rows(query.recentProgress)
        return query


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a query gracefully after its current micro-batch completes."""

    def get_last_batch_id() -> int | None:
        return progress.batchId if (progress := query.lastProgress) else None

    completed_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == completed_batch_id
    ):
        time.sleep(0.1)
    query.stop()
    _warn_of_dropped_rows(query.recentProgress)


class ProgressLogger:
    """Logs each batch of a running query once. Spark only retains the last 100 progress updates."""

    def __init__(self, name: str, query: StreamingQuery):
        self._name = name
        self._query = query
        self._logged = -1

    def update(self) -> None:
        """Log the non-empty batches completed since the last call and warn about dropped rows."""
        batches = (
            progress for progress in self._query.recentProgress if progress.numInputRows
        )
        for batch in (
            progress for progress in batches if progress.batchId > self._logged
        ):
            metrics = (batch.batchId, batch.numInputRows, batch.batchDuration)
            log.info("%s: batch %d took in %d records in %d ms", self._name, *metrics)
            _warn_of_dropped_rows([batch])
            self._logged = batch.batchId


def _warn_of_dropped_rows(batches: Sequence[StreamingQueryProgress]) -> None:
    operators = (
        operator for progress in batches for operator in progress.stateOperators
    )
    if num_dropped := sum(operator.numRowsDroppedByWatermark for operator in operators):
        log.warning(
            "%d updates were lost because the input was far out of arrival order",
            num_dropped,
        )


def checkpoint_path(target: str, name: str) -> str:
    """Return the checkpoint location of the job that writes the table `name` under `target`."""
    return f"{target}/checkpoints/{name}"


def build_append_job(stream_df: DataFrame, target: str, name: str) -> StreamJob:
    """Build a job that appends a stream to the table `name` under `target`."""
    table = Table(stream_df.sparkSession, f"{target}/{name}")
    return StreamJob(stream_df, table.append, checkpoint_path(target, name), table.read)


def build_upsert_job(
    stream_df: DataFrame, target: str, name: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a stream by `keys` into the table `name` under `target`."""
    table = KeyedTable(stream_df.sparkSession, f"{target}/{name}", keys)
    return StreamJob(stream_df, table.upsert, checkpoint_path(target, name), table.read)
