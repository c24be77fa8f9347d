"""Build the session table with a full refresh or incremental loads."""

from pyspark.sql import DataFrame, SparkSession

from playhead.domain import ARRIVAL_ORDER
from playhead.operators.dedup import deduplicate_events
from playhead.operators.sessions import SESSION_INPUT, sessionize
from playhead.operators.validation import parse_valid_events
from playhead.runtime import resolve_output_dir
from playhead.sinks.seen_events import SeenEvents
from playhead.sinks.sessions import SessionStore
from playhead.sinks.tables import publish
from playhead.sources.loads import split_into_loads
from playhead.sources.tables import read_table


def viewing_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild every user's sessions from the raw log and write them to the `sessions` table."""
    events = parse_valid_events(read_table(spark, data_dir, "playback_records"))
    return publish(
        sessionize(deduplicate_events(events, *SESSION_INPUT)), target, "sessions"
    )


class SessionLoader:
    """Incremental session loader that tolerates overlapping, replayed or interrupted batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = SessionStore(spark, folder)
        self._seen = SeenEvents(spark, f"{folder}/session_event_ids")

    def merge(self, batch: DataFrame) -> None:
        """Merge the batch's new events into the stored sessions."""
        events = deduplicate_events(batch, *SESSION_INPUT).drop(*ARRIVAL_ORDER)
        with self._seen.admit(events) as (new_events, version):
            self.store.merge(new_events, version)


def sessions_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge the event history into the session store in batches, and return the sessions."""
    loader = SessionLoader(spark, resolve_output_dir(spark, target))
    for batch in split_into_loads(
        read_table(spark, data_dir, "playback_events"), loads
    ):
        loader.merge(batch)
    return loader.store.read()
