"""Tests for archive processing using files on disk. The malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playhead.cli import main
from playhead.plans.archive.inspection import audit_lines
from playhead.sinks.tables import Table
from playhead.sources.tables import read_table
from playhead.sql_specs import build_sql_spec
from tests.support import (
    assert_matches_sql,
    make_event,
    make_payload,
    collect_sorted_rows,
)


def write_files(root: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("".join(f"{line}\n" for line in lines))
    return str(root)


def test_audit_detects_out_of_order_timestamps_across_blocks(spark, odd_dir):
    audit_df = audit_lines(
        read_table(spark, odd_dir, "archive_lines"), lines_per_block=2
    )
    assert_matches_sql(audit_df, odd_dir, build_sql_spec("archive_audit"))


def test_backfill_from_files_writes_all_outputs(spark, tmp_path, target):
    payloads = [
        make_payload(make_event(event_type))
        for event_type in ["PLAY"] + ["BUFFERING"] * 30
    ] + ["not json"]
    files = {
        "playback.events.jsonl": [
            *(json.dumps({"value": payload}) for payload in payloads),
            "broken",
        ],
        "catalog.jsonl": [
            json.dumps({"key": "c1", "value": f'{{"title": "{t}"}}'}) for t in "BA"
        ],
    }
    main(["backfill", write_files(tmp_path / "in", files), "--target", target])

    def read_column(table_name, column):
        return [
            value
            for (value,) in collect_sorted_rows(
                Table(spark, f"{target}/{table_name}").read(), column
            )
        ]

    assert read_column("malformed_lines", "line_text") == ["broken"]
    assert read_column("dead_letters", "raw") == ["not json"]
    assert read_column("views", "count") == [1]
    assert read_column("trending", "title") == ["A"] * 10
    assert read_column("alerts", "buffering_count") == [30]
    assert read_column("sessions", "event_count") == [31]
