"""Input tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playhead.operators.catalog import current_catalog

# Raw log record: sequence number, key, payload and arrival time.
RECORD_SCHEMA = (
    "seq bigint, record_key string, record_value string, record_ts timestamp"
)

EVENT_SCHEMA = (
    "seq bigint, event_id string, event_type string, user_id string, content_id string, "
    "device string, region string, position_seconds int, bitrate_kbps int, "
    "event_ts timestamp, record_ts timestamp"
)

SCHEMAS = {
    "playback_records": RECORD_SCHEMA,
    "gateway_records": RECORD_SCHEMA,
    "catalog_records": RECORD_SCHEMA,
    "playback_events": EVENT_SCHEMA,
    "premiere_events": EVENT_SCHEMA,
    "archive_lines": "folder string, file_name string, line_no bigint, line_text string",
    "view_requests": "request_id bigint, content_id string, requested_ts timestamp",
    "incident_log": (
        "incident_id bigint, incident_kind string, content_id string, region string, "
        "started_ts timestamp, ended_ts timestamp, note_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files recursively from a directory, starting with the existing files."""
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def read_catalog(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the current catalog from its changelog, limited to the ID and `columns` if given."""
    return current_catalog(read_table(spark, data_dir, "catalog_records"), *columns)
