"""Exactly-once loading of events into a table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playhead.operators.joins import filter_new_rows
from playhead.runtime import materialize
from playhead.sinks.bucketed import BucketedTable


class SeenEvents:
    """Tracks the event IDs already loaded into a table to provide exactly-once semantics."""

    def __init__(self, spark: SparkSession, path: str):
        self._ids = BucketedTable(spark, path, "event_id", "event_id string")

    @contextmanager
    def admit(self, events: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """Yield the events not yet loaded and the table version to write them under.

        `events` must already be deduplicated. The caller reads its table's snapshot from before
        that version, then writes that version. Event IDs are committed last, so after a failure
        the next load reuses the version and supersedes any partial write.
        """
        version = self._ids.next_version()
        new_events = materialize(filter_new_rows(events, self._ids.read(), "event_id"))
        yield new_events, version
        self._ids.append(new_events.select("event_id"), version)
