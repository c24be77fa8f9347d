"""Tests for the command-line interface."""

import json
import subprocess
import sys

import pytest

from playhead.cli import main
from playhead.jobs import JOBS
from playhead.runtime import write_parquet
from playhead.sinks.tables import Table
from playhead.sources.tables import RECORD_SCHEMA
from tests.support import (
    at,
    make_event,
    make_df,
    make_catalog_record,
    collect_sorted_rows,
    sent,
)


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(descriptions.values())


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "in", "--target", "out"])


def test_app_applies_counting_options(spark, tmp_path, target):
    late_event = make_event("BUFFERING", at(0), record_ts=at(60))
    for name, rows in (
        ("events", [sent(late_event), sent(late_event)]),
        ("catalog", [make_catalog_record("c1")]),
    ):
        for index, row in enumerate(rows):
            record_df = make_df(spark, RECORD_SCHEMA, [row.values()]).coalesce(1)
            write_parquet(record_df, f"{tmp_path}/{name}/{index}")
    input_args = ["--events", f"{tmp_path}/events", "--catalog", f"{tmp_path}/catalog"]
    output_args = ["--target", target, "--state", f"{tmp_path}/state"]
    counting_args = ["--time", "arrival", "--count-repeats", "--threshold", "1"]
    main(
        [
            "app",
            *input_args,
            *output_args,
            *counting_args,
            "--option",
            "maxFilesPerTrigger=1",
            "--once",
        ]
    )

    updates = collect_sorted_rows(
        Table(spark, f"{target}/grp00.alerts.qoe").history(), "version", "value"
    )
    alerts = [json.loads(value) for _, value in updates]
    assert [(alert["windowStart"], alert["bufferingCount"]) for alert in alerts] == [
        ("2025-01-06T11:00:00Z", 1),
        ("2025-01-06T11:00:00Z", 2),
    ]
