"""Tests for scans, data movement and deduplication in event store merges."""

import re

import pytest

from playhead.plans.ingestion.load import EventStore, events_table_merge
from playhead.runtime import session_settings
from playhead.sinks import bucketed
from playhead.sources.tables import read_table
from tests.support import at, make_event, record, collect_sorted_rows, sent

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def write_plans(monkeypatch, capsys):
    """Return a list that captures the physical plan of each write to a bucketed table."""
    plans = []
    original_writer = bucketed.parquet_writer

    def capture_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_writer(df)

    monkeypatch.setattr(bucketed, "parquet_writer", capture_plan)
    return plans


def test_batch_too_large_to_broadcast_is_scanned_once(spark, odd_dir, write_plans):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        events_table_merge(spark, odd_dir)
    _, merge_plan = write_plans
    assert merge_plan.count("FileScan") == 2 and merge_plan.count("Bucketed: true") == 1


def test_rejected_and_valid_event_scans_use_partition_pruning(
    spark, odd_dir, target, write_plans, capsys
):
    store = EventStore(spark, target)
    rejected_dfs = []
    store.quarantine.upsert = rejected_dfs.append
    store.merge(read_table(spark, odd_dir, "playback_records"))
    rejected_dfs[0].explain()
    assert re.search(r"PartitionFilters: \[[^]]*NOT valid", capsys.readouterr().out)
    assert re.search(r"PartitionFilters: \[[^]]*, valid", write_plans[0])


def test_small_batch_filters_stored_ids_with_broadcast_semi_join(
    spark, odd_dir, write_plans
):
    events_table_merge(spark, odd_dir)
    _, merge_plan = write_plans
    assert "LeftSemi, BuildRight" in merge_plan


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"]
)
def test_null_empty_and_duplicate_ids_are_stored_once(spark, tables, target, settings):
    existing_events = [
        make_event(time=at(minute), event_id=event_id, user_id=user_id)
        for event_id in (None, "", "a")
        for minute, user_id in ((2, "later"), (1, None))
    ]
    incoming_records = [
        sent(make_event(time=at(minute), event_id=event_id, user_id=user_id))
        for event_id in (None, "", "a", "A")
        for minute, user_id in ((3, "later"), (0, "earlier"))
    ]
    data_dir = tables(
        playback_events=existing_events * 2,
        playback_records=[*incoming_records * 2, record(None)],
    )
    stored_rows = [(event_id, None, "stored") for event_id in (None, "", "a")]

    with session_settings(spark, settings):
        store = EventStore(spark, target)
        store.start_from(read_table(spark, data_dir, "playback_events"))
        for batch_dir in (data_dir, tables(), data_dir):
            store.merge(read_table(spark, batch_dir, "playback_records"))
            rows = collect_sorted_rows(
                store.events.read(), "event_id", "user_id", "origin"
            )
            assert rows == [
                *stored_rows[:2],
                ("A", "earlier", "inserted"),
                stored_rows[2],
            ]
