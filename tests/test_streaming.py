"""Test the output and retained state of streaming jobs after each micro-batch."""

import json
import time
from dataclasses import replace
from itertools import count
from threading import Event

import pytest

from playhead.functions.times import HOUR
from playhead.runtime import write_parquet
from playhead.sinks.tables import Table
from playhead.sources.tables import RECORD_SCHEMA, SCHEMAS, stream_folder
from playhead.streaming.alerts import alerts_job, final_alerts_job
from playhead.streaming.ingest import bounded_dedup_job, stream_ingest
from playhead.streaming.job import StreamJob
from playhead.streaming.players import silent_players_job
from playhead.streaming.recent import RecentRows
from playhead.streaming.state import ALERTS
from playhead.streaming.views import stream_views_lookup
from tests.support import at, make_event, make_df, record, collect_sorted_rows, sent


class FileStreamSource:
    """A streaming file source backed by a directory that tests can append rows to."""

    def __init__(self, spark, path, schema=RECORD_SCHEMA):
        path.mkdir()
        self.path = str(path)
        self.stream = stream_folder(spark, self.path, schema)
        self._schema = schema
        self._numbers = count()

    def add(self, *rows):
        batch_df = make_df(
            self.stream.sparkSession, self._schema, [row.values() for row in rows]
        )
        write_parquet(batch_df.coalesce(1), f"{self.path}/{next(self._numbers)}")


def make_buffering_records(num_records, event_ts, **overrides):
    return [
        sent(make_event("BUFFERING", event_ts, **overrides)) for _ in range(num_records)
    ]


def send_and_collect(source, job, rows, *columns):
    source.add(*rows)
    job.catch_up()
    return collect_sorted_rows(job.result(), *columns)


def test_alert_fires_at_threshold_and_state_expires(spark, tmp_path, target, caplog):
    source = FileStreamSource(spark, tmp_path / "in")
    job = alerts_job(source.stream, target)
    clock_skewed_records = make_buffering_records(1, at(days=400), record_ts=at())
    assert (
        send_and_collect(
            source, job, make_buffering_records(29, at()) + clock_skewed_records
        )
        == []
    )
    assert send_and_collect(
        source,
        job,
        make_buffering_records(1, at(), record_ts=at(2.9)),
        "buffering_count",
    ) == [(30,)]
    late_records = make_buffering_records(1, at(), record_ts=at(3))
    assert send_and_collect(
        source, job, late_records + make_buffering_records(1, at(60)), "buffering_count"
    ) == [(30,)]

    source.add(*make_buffering_records(1, at(60)))
    operators = job.catch_up().lastProgress["stateOperators"]
    assert sum(operator["numRowsRemoved"] for operator in operators) == 1

    assert send_and_collect(
        source, job, make_buffering_records(31, at()), "buffering_count"
    ) == [(30,)]
    assert "out of arrival order" in caplog.text


def test_final_alert_is_emitted_after_window_closes(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path / "in")
    job = final_alerts_job(source.stream, target)
    assert (
        send_and_collect(
            source,
            job,
            make_buffering_records(30, at(), record_ts=at(3, microseconds=-1)),
        )
        == []
    )
    assert send_and_collect(
        source,
        job,
        make_buffering_records(1, at(-500), record_ts=at(3)),
        "buffering_count",
    ) == [(30,)]
    out_of_order = make_buffering_records(30, at())
    assert send_and_collect(source, job, out_of_order, "buffering_count") == [(30,)]


def test_silent_player_is_reported_on_timeout(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path / "in", SCHEMAS["playback_events"])
    job = silent_players_job(source.stream, target)
    inactive_user_events = [
        make_event(user_id="crashed"),
        make_event("PAUSE", user_id="paused"),
    ]
    assert (
        send_and_collect(source, job, [*inactive_user_events, make_event(time=at(1.5))])
        == []
    )
    assert send_and_collect(
        source, job, [make_event(time=at(1.5, microseconds=1))], "user_id"
    ) == [("crashed",)]


def test_final_outputs_can_wait_for_lagging_partition(spark, tmp_path, target):
    record_source = FileStreamSource(spark, tmp_path / "records")
    alert_job = final_alerts_job(record_source.stream, target, lag=HOUR)
    assert (
        send_and_collect(
            record_source,
            alert_job,
            make_buffering_records(30, at()) + make_buffering_records(1, at(62)),
        )
        == []
    )
    late_records = make_buffering_records(1, at(), record_ts=at(2))
    assert send_and_collect(
        record_source,
        alert_job,
        late_records + make_buffering_records(1, at(63)),
        "buffering_count",
    ) == [(31,)]

    event_source = FileStreamSource(
        spark, tmp_path / "events", SCHEMAS["playback_events"]
    )
    inactivity_job = silent_players_job(event_source.stream, target, lag=HOUR)
    assert (
        send_and_collect(
            event_source,
            inactivity_job,
            [make_event(user_id="lagging"), make_event(time=at(30))],
        )
        == []
    )
    stop_events = [
        make_event("STOP", at(1), user_id="lagging"),
        make_event("STOP", at(99), user_id="other"),
    ]
    assert send_and_collect(event_source, inactivity_job, stop_events, "user_id") == [
        ("u1",)
    ]


def test_bounded_deduplication_state_expires_after_three_hours(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path / "in", SCHEMAS["playback_events"])
    job = bounded_dedup_job(source.stream, target)
    duplicate = make_event("STOP", at(), event_id="x")
    original = make_event(
        time=at(days=-400), event_id="x", record_ts=at(), seq=0, bitrate_kbps=None
    )
    assert send_and_collect(source, job, [duplicate, original, original]) == [
        tuple(original.values())
    ]
    assert send_and_collect(
        source, job, [make_event(time=at(180), event_id="x")], "seq"
    ) == [(0,)]

    next_day_event = make_event(time=at(days=1), event_id="x")
    assert send_and_collect(source, job, [next_day_event], "seq") == [
        (0,),
        (next_day_event["seq"],),
    ]
    out_of_order = make_event(time=at(0))
    assert (out_of_order["seq"],) in send_and_collect(
        source, job, [out_of_order], "seq"
    )


def test_recent_rows_expire_after_retention_period(spark, target):
    batches = [
        make_df(spark, "record_ts timestamp", [(at(minute),)])
        for minute in (0, 50, 110)
    ]
    recent_rows = RecentRows(batches[0], target, "record_ts", HOUR, rewrite_every=3)
    for version, batch_df in enumerate(batches):
        recent_rows.add(batch_df, version)
    assert collect_sorted_rows(Table(spark, target).read()) == [(at(50),), (at(110),)]


def test_stream_ingest_is_idempotent(spark, tables, target):
    data_dir = tables(
        playback_records=[sent(make_event(time=at(minute))) for minute in range(3)]
    )
    stream_ingest(spark, data_dir, target)
    assert stream_ingest(spark, data_dir, target).count() == 3


def test_stream_conf_is_isolated_from_caller_session(spark, tmp_path, target):
    conf_keys = [
        "spark.sql.streaming.stateStore.providerClass",
        "spark.sql.session.timeZone",
    ]
    original_conf, captured = spark.conf.getAll, {}

    def capture_conf(batch_df, version):
        captured.update(
            callers=spark.conf.getAll,
            own=list(map(batch_df.sparkSession.conf.get, conf_keys)),
        )
        batch_df.collect()

    source = FileStreamSource(spark, tmp_path / "in")
    source.add(record("anything"))
    job = StreamJob(source.stream.groupBy("seq").count(), capture_conf, target)
    (state_operator,) = job.catch_up(state_partitions=3).lastProgress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert (
        "RocksDB" in captured["own"][0]
        and captured["own"][1] == original_conf[conf_keys[1]]
    )
    assert captured["callers"] == original_conf


@pytest.fixture
def started_queries(monkeypatch):
    queries, original_start = [], StreamJob.start

    def start_and_track(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "start", start_and_track)
    return queries


def test_longer_lag_accepts_out_of_order_records(spark, tmp_path, target):
    source = FileStreamSource(spark, tmp_path / "in")
    job = alerts_job(source.stream, target, replace(ALERTS, lag=2 * HOUR))
    for _ in range(2):
        assert send_and_collect(source, job, make_buffering_records(1, at(60))) == []
    assert send_and_collect(
        source, job, make_buffering_records(31, at()), "buffering_count"
    ) == [(31,)]


def test_lookup_rejects_path_with_space_before_stream_starts(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="special characters"):
        stream_views_lookup(spark, odd_dir, str(tmp_path / "a b"))
    assert not (tmp_path / "a b").exists()
