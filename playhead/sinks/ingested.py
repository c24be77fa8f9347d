"""Output tables for ingested records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.operators.validation import select_valid_events, dead_letters
from playhead.runtime import configure_unsorted_write
from playhead.sinks.tables import Table
from playhead.sources.tables import SCHEMAS

_ROUTED_SCHEMA = f"{SCHEMAS['playback_events']}, record_key string, reason string, record_value string"


class IngestedTables:
    """The valid events table and the dead-letter table.

    Each write populates the `table=events` and `table=dead_letters` partitions in one pass over
    the output of `validation.route_records`. This avoids caching or reparsing the records, and
    commits both tables atomically.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._both = Table(spark, f"{target}/ingested", _ROUTED_SCHEMA)

    def replace(self, records: DataFrame) -> None:
        """Overwrite both tables with the routed records."""
        self._both.replace(self._addressed(records), partition_by=["table"])

    def append(self, records: DataFrame, version: int) -> None:
        """Append the routed records to their respective tables."""
        self._both.append(self._addressed(records), version, partition_by=["table"])

    def events(self, *extra_cols: str) -> DataFrame:
        """Return valid events, including duplicates, with any `extra_cols` from their records."""
        return select_valid_events(
            self._both.read(partition="table=events"), *extra_cols
        )

    def dead_letters(self) -> DataFrame:
        """Return rejected records with their key, rejection reason and raw payload."""
        return dead_letters(self._both.read(partition="table=dead_letters"))

    @staticmethod
    def _addressed(records: DataFrame) -> DataFrame:
        target_table = F.when(F.isnull("reason"), "events").otherwise("dead_letters")
        return configure_unsorted_write(records.withColumn("table", target_table))
