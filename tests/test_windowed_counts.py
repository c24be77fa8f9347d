"""Test windowed counts against a brute-force reference and check that the plan explodes windows late."""

from collections import Counter
from random import Random

import pytest

from playhead.functions.times import MINUTE
from playhead.operators.counts import count_trending
from playhead.operators.windows import SlidingWindows, windowed_count
from playhead.runtime import session_settings
from playhead.sources.tables import read_catalog, read_table
from tests.support import (
    at,
    make_event,
    make_df,
    make_catalog_record,
    collect_sorted_rows,
)

EVENTS_SCHEMA = "key string, event_ts timestamp, record_ts timestamp"


def compute_trending(spark, data_dir):
    events_df = read_table(spark, data_dir, "playback_events")
    return count_trending(events_df, read_catalog(spark, data_dir))


@pytest.mark.parametrize("within_grace", [False, True])
@pytest.mark.parametrize("size, slide", [(10, 1), (6, 2), (1, 1)])
def test_counts_are_exact_with_gaps_duplicates_and_nulls(
    spark, size, slide, within_grace
):
    windows = SlidingWindows(size * MINUTE, slide * MINUTE, grace=3 * MINUTE)
    rng = Random(7)
    minutes = [0, 0, 10, 21, 30, *(rng.randrange(200, 600) / 4 for _ in range(40))]
    rows = [
        (key, at(minute), at(minute + rng.choice([-2, 0, 3, 4, 8, 30])))
        for key in (None, "", "a")
        for minute in minutes
    ]
    rows += [("a", None, at()), ("timeless", None, None), ("a", at(5), None)]
    expected = Counter(
        (key, at(start), at(start + size))
        for key, event_ts, record_ts in rows
        for start in range(-20, 160, slide)
        if event_ts and at(start) <= event_ts < at(start + size)
        if not (
            within_grace and record_ts and record_ts >= at(start + size) + windows.grace
        )
    )

    def collect_window_counts(rows):
        events_df = make_df(spark, EVENTS_SCHEMA, rows)
        return collect_sorted_rows(
            windowed_count(events_df, ["key"], windows, within_grace=within_grace)
        )

    assert Counter(collect_window_counts(rows)) == Counter(
        (*group_key, count) for group_key, count in expected.items()
    )
    assert collect_window_counts([]) == []


def test_plays_with_null_content_id_are_deduplicated_and_get_default_labels(
    spark, tables
):
    plays = [
        make_event(event_id=event_id, content_id=None)
        for event_id in (None, None, "x", "x")
    ]
    data_dir = tables(
        playback_events=plays,
        catalog_records=[make_catalog_record(None, title="Keyless")],
    )
    assert collect_sorted_rows(compute_trending(spark, data_dir)) == [
        (None, "titre inconnu", "genre inconnu", at(start), at(start + 10), 2)
        for start in range(-9, 1)
    ]


def test_no_aggregate_sort_join_or_shuffle_after_window_explode(spark, odd_dir, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        compute_trending(spark, odd_dir).explain()
    after_explode, _, before_explode = capsys.readouterr().out.partition(
        "Generate explode(sequence"
    )
    assert "SortMergeJoin" in before_explode
    assert not any(
        operator in after_explode
        for operator in ("Aggregate", "Sort", "Join", "Exchange")
    )
