"""Tests for enriching live counts with titles as of their last play, and the batch scans required."""

from pyspark.sql import functions as F
from playhead.operators.catalog import catalog_changes, decode_catalog
from playhead.sources.tables import RECORD_SCHEMA
from playhead.streaming.trending import stream_trending_live_catalog
from tests.support import (
    at,
    make_event,
    make_df,
    make_catalog_record,
    collect_sorted_rows,
)

COUNTS_SCHEMA = "content_id string, count bigint, last_record_ts timestamp"


def make_catalog_changes(spark, *records):
    records_df = make_df(spark, RECORD_SCHEMA, [record.values() for record in records])
    return catalog_changes(decode_catalog(records_df))


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator incremented on every row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        read_counter.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()()), read_counter


def test_latest_row_per_window_uses_single_sort(spark, tables, capsys):
    data_dir = tables(
        playback_events=[
            make_event(time=at(0)),
            make_event(time=at(1)),
            make_event(content_id=None),
        ]
        * 2,
        catalog_records=[
            make_catalog_record("c1", at(0), title="Old"),
            make_catalog_record("c1", at(1), title=None),
        ],
    )
    trending_df = stream_trending_live_catalog(spark, data_dir)
    trending_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert collect_sorted_rows(
        trending_df, "window_start", "window_end", "title", "count"
    ) == [
        (at(-9), at(1), "Old", 1),
        *((at(start), at(start + 10), None, 2) for start in range(-8, 1)),
        (at(1), at(11), None, 1),
    ]
