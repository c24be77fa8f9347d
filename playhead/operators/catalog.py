"""Decode the content catalog's change log, build snapshots and enrich rows with its metadata."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.domain import (
    ARRIVAL_ORDER,
    ITEM_COLUMNS,
    ITEM_FIELDS,
    UNKNOWN_GENRE,
    UNKNOWN_TITLE,
)
from playhead.operators.decoding import decode_payloads
from playhead.operators.dedup import last_per_key, unique_plays
from playhead.operators.joins import lookup
from playhead.operators.ordering import RunningAggregate, with_running_aggregates


def decode_catalog(records: DataFrame) -> DataFrame:
    """Decode catalog records, adding the item fields and a `readable` flag."""
    return decode_payloads(records, ITEM_FIELDS)


def unreadable_items(decoded: DataFrame) -> DataFrame:
    """Return malformed records (neither an item nor a tombstone), with their payload as `raw`."""
    malformed = decoded.filter("record_value IS NOT NULL AND NOT readable")
    return malformed.selectExpr("seq", "record_key", "record_ts", "record_value AS raw")


def require_readable(decoded: DataFrame) -> None:
    """Raise `ValueError` if any decoded record is neither an item nor a tombstone."""
    if malformed_record := unreadable_items(decoded).first():
        raise ValueError(f"catalog record {malformed_record.seq} is unreadable")


def catalog_changes(decoded: DataFrame) -> DataFrame:
    """Return the valid catalog upserts and deletes. `listed` is false for a delete.

    The content id comes from the record key, regardless of the id in the payload.
    """
    valid_records = decoded.filter(
        "record_key IS NOT NULL AND (record_value IS NULL OR readable)"
    )
    return valid_records.selectExpr(
        "record_key AS content_id",
        *ARRIVAL_ORDER,
        "record_value IS NOT NULL AS listed",
        *ITEM_COLUMNS,
    )


def latest_items(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each non-deleted item, limited to `columns` if given."""
    columns = columns or ITEM_COLUMNS
    projected = changes.select("content_id", *ARRIVAL_ORDER, "listed", *columns)
    return (
        last_per_key(projected, ["content_id"], ARRIVAL_ORDER)
        .filter("listed")
        .drop("listed", *ARRIVAL_ORDER)
    )


def current_catalog(
    records: DataFrame, *columns: str, strict: bool = False
) -> DataFrame:
    """Build the current catalog from raw records. Skip malformed ones, or raise if `strict`."""
    decoded = decode_catalog(records)
    if strict:
        require_readable(decoded)
    return latest_items(catalog_changes(decoded), *columns)


def item_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one numbered version per period an item was listed unchanged."""
    state = F.struct("listed", *ITEM_COLUMNS)
    states = changes.select("content_id", *ARRIVAL_ORDER, state.alias("state"))
    previous = RunningAggregate("max", F.struct(*ARRIVAL_ORDER, "state"), over="before")
    state_changes = (
        with_running_aggregates(
            states, ["content_id"], ARRIVAL_ORDER, previous=previous
        )
        .filter("NOT (state <=> previous.state)")
        .select("content_id", *ARRIVAL_ORDER, "state.*")
    )
    periods = with_running_aggregates(
        state_changes,
        ["content_id"],
        ARRIVAL_ORDER,
        version=RunningAggregate("sum", F.col("listed").cast("int")),
        valid_to=RunningAggregate("min", "record_ts", over="after"),
    )
    return periods.filter("listed").selectExpr(
        "content_id",
        "int(version)",
        *ITEM_COLUMNS,
        "record_ts AS valid_from",
        "valid_to",
    )


def name_or_default(column: Literal["title", "genre"]) -> Column:
    """Return the column's value (even if null) when `listed`, and its placeholder otherwise."""
    default = {"title": UNKNOWN_TITLE, "genre": UNKNOWN_GENRE}[column]
    return F.when(F.col("listed"), F.col(column)).otherwise(default).alias(column)


def with_titles(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `title` and `genre` after `content_id` in a per-content aggregate.

    Aggregated rows are not skewed by content, so a plain join works at any catalog size, and
    Spark broadcasts the catalog while it is small. For events, use `joins.lookup`.
    """
    columns = summary.columns
    insert_index = columns.index("content_id") + 1
    metadata = catalog.selectExpr("content_id", "title", "genre", "true AS listed")
    return summary.join(metadata, "content_id", "left").select(
        *columns[:insert_index],
        name_or_default("title"),
        name_or_default("genre"),
        *columns[insert_index:],
    )


def with_titles_as_of(df: DataFrame, changes: DataFrame, time: str) -> DataFrame:
    """Add `listed`, `title` and `genre` with an as-of join to the catalog on each row's `time`.

    Rows and changes are unioned into one timeline per content, where each row takes the latest
    change at or before it. This avoids joining each row to every change of its content.
    """
    probe_rows = df.withColumns(
        {"_time": F.col(time), "_asks": F.lit(True), "_tie": F.xxhash64(*df.columns)}
    )
    change_rows = changes.selectExpr(
        "content_id",
        "record_ts AS _time",
        "false AS _asks",
        "seq AS _tie",
        "struct(record_ts, seq, listed, title, genre) AS _change",
    )
    timeline = with_running_aggregates(
        probe_rows.unionByName(change_rows, allowMissingColumns=True),
        ["content_id"],
        ["_time", "_asks", "_tie"],
        _item=RunningAggregate("max", "_change"),
    )
    return (
        timeline.filter("_asks")
        .select(*df.columns, "_item.listed", "_item.title", "_item.genre")
        .fillna({"listed": False})
        .select(
            *df.columns, "listed", name_or_default("title"), name_or_default("genre")
        )
    )


def plays_with_genre(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the user and genre of each deduplicated play whose content has a catalog genre."""
    plays = unique_plays(events, "content_id", "user_id")
    genres = catalog.filter("genre IS NOT NULL").select("content_id", "genre")
    return lookup(plays, genres, ["content_id"]).select("user_id", "genre")
