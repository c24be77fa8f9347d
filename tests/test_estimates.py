"""Tests that approximate jobs stay within their documented error bounds."""

from datetime import timedelta

import pytest

from playhead.plans.audience.reach import approx_genre_overlap, approx_rolling_reach
from playhead.plans.ingestion.lateness import approx_lateness_quantiles
from playhead.sql_specs import build_sql_spec
from playhead.streaming.audience import stream_live_audience
from playhead.streaming.ingest import stream_bounded_dedup
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_close_counts,
    assert_no_recent_duplicates,
    at,
    make_event,
    make_catalog_record,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write the edge-case tables plus audiences too large for a sketch to count exactly."""
    rows_by_table = make_edge_case_tables()
    for n in range(60_000):
        event_ts = at(days=n % 9, seconds=n % 700)
        fields = {"user_id": f"v{n % 35_001}", "content_id": f"big{n % 2}"}
        delay = timedelta(milliseconds=n**2 % 9973)
        rows_by_table["playback_events"].append(
            make_event(time=event_ts, record_ts=event_ts + delay, **fields)
        )
    rows_by_table["catalog_records"] += [
        make_catalog_record(f"big{n}", genre=f"BIG{n}") for n in range(2)
    ]
    return write_tables(tmp_path_factory.mktemp("crowd"), **rows_by_table)


def test_rolling_reach(spark, crowd_dir):
    exact = run_sql(crowd_dir, build_sql_spec("exact_rolling_reach"))
    assert_close_counts(approx_rolling_reach(spark, crowd_dir), exact)


def test_live_audience(spark, crowd_dir):
    exact = run_sql(crowd_dir, build_sql_spec("exact_live_audience"))
    assert_close_counts(stream_live_audience(spark, crowd_dir), exact)


def test_genre_overlap(spark, crowd_dir):
    result = collect_sorted_rows(approx_genre_overlap(spark, crowd_dir))
    exact = collect_sorted_rows(
        run_sql(crowd_dir, build_sql_spec("exact_genre_overlap"))
    )
    assert [row[:2] for row in result] == [row[:2] for row in exact] != []
    for (_, _, approx_union, approx_intersection), (_, _, union, intersection) in zip(
        result, exact, strict=True
    ):
        assert (
            max(abs(approx_union - union), abs(approx_intersection - intersection))
            <= 0.05 * union + 2
        )
        assert 0 <= approx_intersection <= approx_union


def test_lateness_quantiles(spark, crowd_dir):
    result = collect_sorted_rows(approx_lateness_quantiles(spark, crowd_dir))
    exact = collect_sorted_rows(run_sql(crowd_dir, build_sql_spec("event_delays")))
    for row, (*group_key, delays) in zip(result, exact, strict=True):
        event_count = len(delays)
        assert (*row[:3], row[-1]) == (*group_key, event_count, max(delays))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6], strict=True):
            assert (
                sum(delay < estimate for delay in delays)
                <= (quantile + 0.002) * event_count + 1
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (quantile - 0.002) * event_count - 1
            )


def test_bounded_dedup_keeps_first_arrivals_and_drops_recent_duplicates(spark, tables):
    events = make_edge_case_tables()["playback_events"]
    # This early arrival shifts a boundary between input batches into the busiest minutes.
    events.append(make_event(time=at(-5980)))
    deduplicated_df = stream_bounded_dedup(
        spark, tables(playback_events=events), deliveries=4
    )
    assert_no_recent_duplicates(deduplicated_df, events)
