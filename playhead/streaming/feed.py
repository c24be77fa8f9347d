"""Utilities for replaying a stored log through streaming jobs."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.files import Folder
from playhead.runtime import (
    configure_unsorted_write,
    resolve_output_dir,
    get_shuffle_partitions,
    write_parquet,
)
from playhead.sinks.tables import Table
from playhead.sources.loads import compute_arrival_boundaries
from playhead.sources.tables import stream_folder
from playhead.streaming.job import StreamJob

# Minimum number of deliveries; very large logs are split into more.
DEFAULT_NUM_DELIVERIES = 2

_BYTES_PER_STATE_PARTITION = 32 << 20


class Feed:
    """Replays stored rows into a file stream, one delivery at a time.

    `df` must have a zero-based `delivery` column; the stream exposes the remaining columns. Rows
    are staged under `path` only once, so a feed reopened at the same path resumes without
    redelivering data. Each delivery is partitioned into subdirectories by the `partition_by`
    columns.
    """

    def __init__(
        self,
        df: DataFrame,
        deliveries: int,
        path: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = df.sparkSession
        self.deliveries = deliveries
        self.inbox = f"{path}/inbox"
        self._path = path
        self._no_rows = df.drop("delivery").limit(0)
        self._pending = Table(self.spark, f"{path}/pending")
        if not self._pending.current_folders():
            self._pending.replace(
                configure_unsorted_write(df), partition_by=["delivery", *partition_by]
            )
        Folder(self.spark, self.inbox).create()
        self.stream = stream_folder(self.spark, self.inbox, self._no_rows.schema)

    @classmethod
    def cut_at(
        cls,
        log_df: DataFrame,
        boundaries: Sequence[Column],
        path: str,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Create a feed that splits a log into deliveries at the given arrival-time boundaries."""
        delivery_index = sum(
            ((F.col("record_ts") > boundary).cast("int") for boundary in boundaries),
            start=F.lit(0),
        )
        return cls(
            log_df.withColumn("delivery", delivery_index),
            len(boundaries) + 1,
            path,
            partition_by,
        )

    def deliver(self, delivery_index: int) -> None:
        """Publish a delivery to the stream, writing an empty file if it has no records."""
        (staging_dir,) = self._pending.current_folders()
        pending_dir = Folder(self.spark, f"{staging_dir}/delivery={delivery_index}")
        delivered_dir = Folder(self.spark, f"{self.inbox}/{delivery_index}")
        if pending_dir.exists():
            pending_dir.move_to(delivered_dir.path)
        elif not delivered_dir.exists():
            write_parquet(self._no_rows, delivered_dir.path)

    def state_partitions(self) -> int:
        """Estimate the state partition count from the log size, as Spark cannot change it later."""
        estimated_partitions = (
            Folder(self.spark, self._path).size() // _BYTES_PER_STATE_PARTITION
        )
        cores = self.spark.sparkContext.defaultParallelism
        return min(max(estimated_partitions, cores), get_shuffle_partitions(self.spark))


def drain_feeds(catch_up: Callable[[int], object], *feeds: Feed) -> None:
    """Advance the feeds in lockstep, calling `catch_up(state_partitions)` after each delivery."""
    num_partitions = max(feed.state_partitions() for feed in feeds)
    for delivery_index in range(feeds[0].deliveries):
        for feed in feeds:
            feed.deliver(delivery_index)
        catch_up(num_partitions)


def replay_log(
    build_job: Callable[..., StreamJob],
    log_df: DataFrame,
    target: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    **job_kwargs,
) -> DataFrame:
    """Replay a stored log in arrival order through `build_job(stream, target, **job_kwargs)`.

    Returns the job's result. To resume an interrupted run, repeat the call with the same target.
    """
    target = resolve_output_dir(log_df.sparkSession, target)
    feed = Feed.cut_at(
        log_df,
        compute_arrival_boundaries(log_df, deliveries),
        f"{target}/feeds/{build_job.__name__}",
    )
    job = build_job(feed.stream, target, **job_kwargs)
    drain_feeds(job.catch_up, feed)
    return job.result()
