"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from playhead.jobs import JOBS
from playhead.operators.counts import count_views
from playhead.operators.validation import decode_events, parse_valid_events
from playhead.plans.ingestion.reports import payload_field_profile
from playhead.plans.views.trending import top_per_genre
from playhead.runtime import session_settings
from playhead.sinks.tables import KeyedTable
from playhead.sources.tables import read_table
from tests.support import at, make_df


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir, plan_of):
    records_df = read_table(spark, odd_dir, "playback_records")
    filtered_plan = plan_of(
        count_views(parse_valid_events(records_df, "PLAY").filter("device = 'TV'"))
    )
    assert filtered_plan.count("from_json") == plan_of(decode_events(records_df)).count(
        "from_json"
    )


def test_profiling_parses_each_payload_once(spark, odd_dir, plan_of):
    assert plan_of(payload_field_profile(spark, odd_dir)).count("from_json") == 1


@pytest.mark.parametrize(
    "job, table",
    [
        ("alert_incident_match", "playback_events"),
        ("approx_heavy_titles", "playback_events"),
        ("archive_topic_counts", "archive_lines"),
        ("playback_quality_daily", "playback_events"),
    ],
)
def test_report_scans_source_table_once(spark, odd_dir, plan_of, job, table):
    report_df = JOBS[job](spark, odd_dir)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        report_df.collect()
    final_plan = plan_of(report_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(f"FileScan .*/{table}.parquet", final_plan)) == 1


def test_count_views_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, plan_of
):
    plan = plan_of(count_views(read_table(spark, odd_dir, "playback_events")))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(event_type,PLAY\)", plan)
    assert "user_id" not in plan
    assert "partial_min" in plan


def test_ranking_runs_in_jvm_and_applies_group_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(top_per_genre(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_catalog_is_not_broadcast_above_session_threshold(spark, odd_dir, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan_of(top_per_genre(spark, odd_dir))


def test_time_filter_is_pushed_down_to_keyed_table_scan(spark, target, plan_of):
    table = KeyedTable(spark, target, ["time"])
    for minute in range(2):
        table.upsert(make_df(spark, "time timestamp, value int", [(at(minute), 1)]))
    plan = plan_of(table.read().filter(f"time >= '{at(1)}Z'"))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(time", plan)
