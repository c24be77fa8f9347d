"""Tests for output tables and the jobs that update them, including retried and interrupted loads."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playhead.cli import main
from playhead.operators.dedup import unique_plays
from playhead.plans.archive.cleanup import StoredTopics
from playhead.plans.catalog.load import catalog_current, catalog_strict_load
from playhead.plans.ingestion.load import EventStore
from playhead.plans.sessions.build import SessionLoader
from playhead.plans.views.totals import ViewCounts
from playhead.plans.views.trending import CorrectedTrending
from playhead.sinks.bucketed import BucketedTable
from playhead.sinks.tables import KeyedTable, Table
from playhead.sources.tables import RECORD_SCHEMA, read_table
from playhead.sql_specs import build_sql_spec
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    make_catalog_record,
    record,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_appending_same_version_overwrites_previous_write(spark, target):
    table = Table(spark, target, KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 1)]), version=1)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]), version=1)
    assert collect_sorted_rows(Table(spark, target).read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]


def test_compaction_preserves_partitions(spark, target):
    table = Table(spark, target, KEY_VALUE_SCHEMA, merge_factor=3)
    for value in range(10):
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [("ab"[value % 2], value)]),
            partition_by=["key"],
        )
    assert len(table.current_folders()) == 2
    assert collect_sorted_rows(table.read(partition="key=b"), "value") == [
        (1,),
        (3,),
        (5,),
        (7,),
        (9,),
    ]


def test_bucketed_table_opens_as_plain_table_but_not_vice_versa(spark, target):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, 2)])
    BucketedTable(spark, f"{target}/bucketed", "key").append(df)
    assert collect_sorted_rows(
        Table(spark, f"{target}/bucketed").read()
    ) == collect_sorted_rows(df)
    Table(spark, f"{target}/plain").append(df)
    with pytest.raises(ValueError, match="without buckets"):
        BucketedTable(spark, f"{target}/plain", "key")


def test_interrupted_or_repeated_cleanup_preserves_retained_records(
    spark, target, monkeypatch
):
    def make_records_df(*records):
        return make_df(spark, RECORD_SCHEMA, [rec.values() for rec in records])

    retained = [
        record("at the limit", at()),
        record(None, at(days=-9), ""),
        make_catalog_record("c1", title="New"),
    ]
    malformed = [record("not json", at(1), "c1"), make_catalog_record(None)]
    topics = StoredTopics(spark, target)
    topics.events.replace(
        make_records_df(record("expired", at(microseconds=-1)), retained[0])
    )
    topics.catalog.replace(
        make_records_df(
            make_catalog_record("", at(days=-10)),
            make_catalog_record("c1", at(-1)),
            *retained[1:],
            *malformed,
        )
    )
    now = F.to_timestamp(F.lit(f"{at(days=1)}Z"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(topics.catalog, "replace", None)
        topics.clean(now)
    for _ in range(2):
        topics.clean(now)
        assert collect_sorted_rows(topics.read(), "seq") == [
            (rec["seq"],) for rec in retained
        ]
    assert collect_sorted_rows(topics.quarantine.read(), "seq") == [
        (rec["seq"],) for rec in malformed
    ]


def test_uncommitted_write_is_not_visible_to_readers(spark, target):
    table = Table(spark, target)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    uncommitted_dir = Path(table.new_folder())
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert collect_sorted_rows(table.read()) == [("old", 1)]
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("new", 1)]))
    assert collect_sorted_rows(table.read()) == [("new", 1)]


def test_compaction_preserves_upserts_and_deletes(spark, target):
    table = KeyedTable(spark, target, ["key"], merge_factor=2)

    def upsert(rows, deleting=()):
        delete_keys_df = make_df(spark, "key string", [(key,) for key in deleting])
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, rows), deleting=delete_keys_df)

    upsert([("a", 1), ("b", 1), ("c", 1), (None, 1)])
    upsert([("a", 0)], deleting="ab")
    assert collect_sorted_rows(table.changes(1)) == [("a", 0, False), ("b", None, True)]
    upsert([(None, None)])
    upsert([])
    upsert([], deleting="c")
    upsert([("b", 2)])
    assert collect_sorted_rows(table.read()) == [(None, None), ("a", 0), ("b", 2)]
    assert collect_sorted_rows(table.read(before=3)) == [
        (None, None),
        ("a", 0),
        ("c", 1),
    ]
    assert len(Table(spark, target).current_folders()) == 2


def test_compaction_does_not_restore_replaced_rows(spark, target):
    table = KeyedTable(spark, target, ["key"], merge_factor=2)
    for key in "ab":
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(key, 1)]))
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("c", 1)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("d", 1)]))
    assert collect_sorted_rows(table.read()) == [("c", 1), ("d", 1)]


@pytest.mark.parametrize(
    "loader_class, result, statement",
    [
        (ViewCounts, lambda counts: counts.table.read(), "views_incremental_merge"),
        (
            SessionLoader,
            lambda loader: loader.store.read(),
            "sessions_incremental_merge",
        ),
    ],
)
def test_interrupted_and_overlapping_loads_do_not_double_count(
    spark, odd_dir, target, monkeypatch, loader_class, result, statement
):
    events_df = read_table(spark, odd_dir, "playback_events")
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    loader_class(spark, target).merge(events_df.filter(f"record_ts <= '{at(10)}Z'"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        loader_class(spark, target).merge(
            events_df.filter(f"record_ts <= '{at(200)}Z'")
        )
    loader = loader_class(spark, target)
    loader.merge(events_df)
    assert_matches_sql(result(loader), odd_dir, build_sql_spec(statement))


def test_event_store_initialized_empty_can_be_reopened(spark, tables, target):
    EventStore(spark, target).start_from(read_table(spark, tables(), "playback_events"))
    assert EventStore(spark, target).events.read().isEmpty()


def test_trending_correction_is_idempotent(spark, odd_dir, target):
    plays_df = unique_plays(read_table(spark, odd_dir, "playback_events"))
    trending = CorrectedTrending(spark, target)
    trending.store_on_time(plays_df)
    for _ in range(2):
        trending.correct(plays_df)
    assert_matches_sql(trending.read(), odd_dir, build_sql_spec("trending_late_upsert"))


def test_malformed_catalog_record_blocks_only_strict_load(spark, tables, target):
    valid_dir = tables(
        catalog_records=[make_catalog_record("c1", title="Old"), record(None, key="c2")]
    )
    malformed_dir = tables(
        catalog_records=[
            make_catalog_record("c1", title="New"),
            record("", at(1), "c1"),
        ]
    )
    catalog = Table(spark, f"{target}/catalog")

    assert catalog_strict_load(spark, valid_dir, target).isEmpty()
    assert collect_sorted_rows(
        catalog_strict_load(spark, malformed_dir, target), "raw"
    ) == [("",)]
    assert collect_sorted_rows(catalog.read(), "title") == [("Old",)]

    catalog_current(spark, malformed_dir, target)
    assert collect_sorted_rows(catalog.read(), "title") == [("New",)]
    assert collect_sorted_rows(
        Table(spark, f"{target}/catalog_quarantine").read(), "raw"
    ) == [("",)]


def test_retained_versions_are_readable_without_expired_folders(
    spark, tmp_path, capsys
):
    source_dir = tmp_path / "whole"
    pruned_dir = tmp_path / "trimmed"
    table = KeyedTable(spark, str(source_dir), ["key"], merge_factor=2)
    for version in range(6):
        table.upsert(make_df(spark, "key int, value int", [(version % 4, version)]))
    main(["expired", str(source_dir), "--keep", "2"])
    expired_folders = [Path(line).name for line in capsys.readouterr().out.splitlines()]
    assert len(expired_folders) == 5

    shutil.copytree(
        source_dir, pruned_dir, ignore=shutil.ignore_patterns(*expired_folders)
    )
    pruned_table = KeyedTable(spark, str(pruned_dir), ["key"])
    for before in (5, None):
        assert (
            collect_sorted_rows(pruned_table.read(before))
            == collect_sorted_rows(table.read(before))
            != []
        )
