"""Retention and log compaction for the stored input topics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER, CATALOG_TOPIC, EVENTS_TOPIC
from playhead.functions.times import DAY, HOUR, shift_timestamp
from playhead.operators.catalog import decode_catalog
from playhead.operators.dedup import last_per_key
from playhead.runtime import resolve_output_dir, spill, collect_timestamp_literal
from playhead.sinks.tables import KeyedTable, Table
from playhead.sources.tables import RECORD_SCHEMA, read_table

EVENT_RETENTION = DAY


class StoredTopics:
    """The event and catalog topics as tables of raw log records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = Table(spark, f"{folder}/{EVENTS_TOPIC}", RECORD_SCHEMA)
        self.catalog = Table(spark, f"{folder}/{CATALOG_TOPIC}", RECORD_SCHEMA)
        self.quarantine = KeyedTable(
            spark, f"{folder}/catalog_quarantine", ARRIVAL_ORDER
        )

    def clean(self, now: Column, retention: timedelta = EVENT_RETENTION) -> None:
        """Expire events older than `retention` and compact the catalog to each key's latest record.

        A tombstone is kept if it is the latest record. Null-key and unreadable catalog records are
        quarantined first. Each step is one atomic write, so an interrupted cleanup can be rerun.
        Superseded files are then listed in each table's `expired_folders`.
        """
        within_retention = F.col("record_ts") >= shift_timestamp(now, -retention)
        self.events.replace(self.events.read().filter(within_retention))

        records = self.catalog.read()
        usable_expr = (
            "record_key IS NOT NULL AND (record_value IS NULL OR readable) AS usable"
        )
        classified = spill(
            decode_catalog(records).selectExpr(*records.columns, usable_expr)
        )
        self.quarantine.upsert(classified.filter("NOT usable").drop("usable"))
        latest = last_per_key(
            classified.filter("usable").drop("usable"), ["record_key"], ARRIVAL_ORDER
        )
        self.catalog.replace(latest)

    def read(self) -> DataFrame:
        """Return the union of both topics, with a `topic` column."""
        events = self.events.read().select(F.lit(EVENTS_TOPIC).alias("topic"), "*")
        return events.union(self.catalog.read().select(F.lit(CATALOG_TOPIC), "*"))


def topic_log_cleanup(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    after: timedelta = 12 * HOUR,
) -> DataFrame:
    """Store both raw logs as topics, clean them up, and return the remaining records.

    Cleanup runs as of the latest record timestamp plus `after`.
    """
    topics = StoredTopics(spark, resolve_output_dir(spark, target))
    topics.events.replace(read_table(spark, data_dir, "playback_records"))
    topics.catalog.replace(read_table(spark, data_dir, "catalog_records"))
    topics.clean(
        shift_timestamp(
            collect_timestamp_literal(topics.read(), F.max("record_ts")), after
        )
    )
    return topics.read()
