"""Ingest the raw log into event tables and route rejected records to a dead-letter table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ALLOWED_VALUES, ARRIVAL_ORDER, EVENT_COLUMNS
from playhead.operators.dedup import deduplicate_events, first_per_key
from playhead.operators.joins import can_broadcast, filter_new_rows
from playhead.operators.validation import (
    select_valid_events,
    classify_records,
    dead_letters,
    route_records,
    with_reject_reason,
)
from playhead.runtime import cached, resolve_output_dir, spill
from playhead.sinks.bucketed import BucketedTable
from playhead.sinks.ingested import IngestedTables
from playhead.sinks.tables import KeyedTable, publish
from playhead.sources.tables import EVENT_SCHEMA, read_table


def ingest_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the raw log into the `events` and `dead_letters` tables, overwriting both.

    Returns one row per record, with its decoded fields if valid or its reject reason otherwise.
    """
    tables = IngestedTables(spark, resolve_output_dir(spark, target))
    tables.replace(route_records(read_table(spark, data_dir, "playback_records")))
    rejects = tables.dead_letters().selectExpr(
        "seq", "key AS record_key", "record_ts", "reason"
    )
    return rejects.unionByName(tables.events("record_key"), allowMissingColumns=True)


def unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by ID, keeping the first arrival and the delivery count in `copies`."""
    events = read_table(spark, data_dir, "playback_events").select(
        *EVENT_COLUMNS, *ARRIVAL_ORDER
    )
    return first_per_key(events, ["event_id"], ARRIVAL_ORDER, copies=F.count("*"))


class EventStore:
    """An event table with one row per event ID, loaded incrementally from raw records."""

    SCHEMA = EVENT_SCHEMA.removeprefix("seq bigint, ") + ", origin string"

    def __init__(self, spark: SparkSession, folder: str):
        self.events = BucketedTable(
            spark, f"{folder}/unique_events", "event_id", self.SCHEMA
        )
        self.quarantine = KeyedTable(spark, f"{folder}/rejected_records", ARRIVAL_ORDER)

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from decoded events, removing any duplicates."""
        self.events.replace(self.events.aligned(self._rows(history, "stored")))

    def merge(self, batch: DataFrame) -> None:
        """Insert events with new IDs. Existing rows are never updated, so reruns are idempotent."""
        records = spill(
            route_records(batch, "reason IS NULL AS valid"), partition_by=["valid"]
        )
        self.quarantine.upsert(dead_letters(records.filter("NOT valid")))
        incoming = self._rows(select_valid_events(records.filter("valid")), "inserted")
        is_broadcastable = can_broadcast(incoming.select("event_id"))
        new_events = filter_new_rows(
            incoming, self.events.read(), "event_id", narrow=is_broadcastable
        )
        self.events.append(self.events.aligned(new_events))

    @staticmethod
    def _rows(events: DataFrame, origin: str) -> DataFrame:
        deduplicated = deduplicate_events(events, in_key_order=True)
        return deduplicated.select(
            *EVENT_COLUMNS, "record_ts", F.lit(origin).alias("origin")
        )


def events_table_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the raw log into a table initialized from the event history, and return the table."""
    store = EventStore(spark, resolve_output_dir(spark, target))
    store.start_from(read_table(spark, data_dir, "playback_events"))
    store.merge(read_table(spark, data_dir, "playback_records"))
    return store.events.read()


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Apply safe repairs to classified rejects and flag those that are now valid as `recovered`.

    Categorical values are trimmed and uppercased (ASCII only), and a missing user ID is filled from
    the record key. `reason` keeps the original reject reason.
    """
    repairs = {
        name: F.translate(F.trim(name), ascii_lowercase, ascii_uppercase)
        for name in ALLOWED_VALUES
    }
    repairs["user_id"] = F.coalesce("user_id", F.nullif("record_key", F.lit("")))
    revalidated = with_reject_reason(
        rejects.withColumnRenamed("reason", "original").withColumns(repairs)
    )
    return (
        revalidated.withColumn("recovered", F.isnull("reason"))
        .drop("reason")
        .withColumnRenamed("original", "reason")
    )


def dead_letter_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the rejected records that pass validation after repair.

    These are written to `recovered_events`, and the rest to `remaining_dead_letters`.
    """
    target = resolve_output_dir(spark, target)
    rejects = classify_records(read_table(spark, data_dir, "playback_records")).filter(
        "reason IS NOT NULL"
    )
    with cached(repair_rejects(rejects)) as repair_results:
        publish(
            dead_letters(repair_results.filter("NOT recovered")),
            target,
            "remaining_dead_letters",
        )
        events = repair_results.filter("recovered").select(
            *ARRIVAL_ORDER, "reason", *EVENT_COLUMNS
        )
        return publish(events, target, "recovered_events").drop("record_ts")
