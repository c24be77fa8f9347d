"""Helpers for building small test inputs and comparing results with reference SQL."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playhead.sources.tables import SCHEMAS

START = datetime(2025, 1, 6, 10, 0)
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = count(1)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return `START` plus the given offset. All test timestamps are naive and represent UTC."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_event(event_type: str = "PLAY", time: datetime = START, **overrides) -> dict:
    """Build a `playback_events` row, defaulting to a unique ID and `seq` and no arrival delay."""
    seq = next(_id_counter)
    return {
        "seq": seq,
        "event_id": f"e{seq:06d}",
        "event_type": event_type,
        "user_id": "u1",
        "content_id": "c1",
        "device": "TV",
        "region": "APAC",
        "position_seconds": 0,
        "bitrate_kbps": 3000,
        "event_ts": time,
        "record_ts": time,
    } | overrides


def make_payload(row: dict | None = None, **overrides) -> str:
    """Serialize an event as a player's JSON payload, omitting fields set to `ABSENT`."""
    row = row or make_event()
    fields = {
        name: row[name] for name in row if name not in ("seq", "event_ts", "record_ts")
    }
    fields |= {"timestamp": f"{row['event_ts'].isoformat()}Z"} | overrides
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def record(value: str | None, time: datetime = START, key: str | None = "u1") -> dict:
    """Build a raw log record."""
    return {
        "seq": next(_id_counter),
        "record_key": key,
        "record_value": value,
        "record_ts": time,
    }


def sent(row: dict) -> dict:
    """Convert an event to a raw log record keyed by user ID."""
    return record(make_payload(row), row["record_ts"], row["user_id"])


def make_catalog_record(key: str | None, time: datetime = START, **fields) -> dict:
    """Build a catalog record that upserts an item."""
    return record(json.dumps(fields), time, key)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet, empty unless rows are given, and return the folder path."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), _arrow_schema(ddl))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = _arrow_schema(ddl)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def _arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.split(", "))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting the given columns (all by default)."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(
        zip(*values, strict=True), key=lambda row: [(v is not None, v) for v in row]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> list[tuple]:
    """Assert that the result's columns and rows match the SQL output, and return the rows."""
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    exact_cols = [name for name, dtype in result_df.dtypes if dtype != "double"]
    columns = [
        *exact_cols,
        *(name for name in result_df.columns if name not in exact_cols),
    ]
    actual_rows = collect_sorted_rows(result_df, *columns)
    expected_rows = collect_sorted_rows(expected, *columns)

    actual_keys, expected_keys = (
        Counter(row[: len(exact_cols)] for row in rows)
        for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not extra and not missing
    ), f"extra rows {extra[:5]}, missing rows {missing[:5]}"
    doubles = (
        np.array([row[len(exact_cols) :] for row in rows], float)
        for rows in (actual_rows, expected_rows)
    )
    np.testing.assert_allclose(*doubles, rtol=1e-9)
    return actual_rows


def assert_close_counts(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that counts in the last column are within tolerance and other columns match exactly."""
    approx_rows = collect_sorted_rows(result_df)
    exact_rows = collect_sorted_rows(expected)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows] != []
    errors = [
        (abs(a[-1] - e[-1]), e[-1])
        for a, e in zip(approx_rows, exact_rows, strict=True)
    ]
    assert all(row[-1] >= 1 for row in approx_rows)
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def assert_no_recent_duplicates(result_df: DataFrame, events: list[dict]) -> None:
    """Assert that each ID's first arrival appears once, with no duplicates in the next three hours."""
    first_by_id, recent_duplicates = {}, set()
    for row in sorted(events, key=lambda row: (row["record_ts"], row["seq"])):
        first = first_by_id.setdefault(row["event_id"], row)
        if row != first and row["record_ts"] <= first["record_ts"] + timedelta(hours=3):
            recent_duplicates.add(tuple(row.values()))
    actual_rows = collect_sorted_rows(result_df)
    allowed_rows = {tuple(row.values()) for row in events} - recent_duplicates
    assert len(actual_rows) == len(set(actual_rows))
    assert (
        {tuple(row.values()) for row in first_by_id.values()}
        <= set(actual_rows)
        <= allowed_rows
    )
