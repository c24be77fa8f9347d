"""Tests for the application's Kafka integration, using a file-backed fake connector."""

import json
from collections import defaultdict
from datetime import UTC
from pathlib import Path
from time import time_ns
from uuid import uuid4

import pytest
from pyspark.sql import Row
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from playhead.runtime import session_settings
from playhead.streaming.broker import SERVERS_SETTING, broker_topics_run
from tests.support import (
    START,
    at,
    make_event,
    make_catalog_record,
    record,
    collect_sorted_rows,
    sent,
)


@pytest.fixture
def connector(spark):
    """Register a fake data source with Kafka's options and columns, and return its name.

    `kafka.bootstrap.servers` is a directory path. The classes are local so that Spark serializes them to its workers.
    """
    arrival_ts = START.replace(tzinfo=UTC)

    headers_column = "headers:array<struct<key:string,value:binary>>"

    def read_messages(options):
        assert options["startingOffsets"] == "earliest"
        broker_dir = Path(options["kafka.bootstrap.servers"])
        topic = options["subscribe"]
        files = [*broker_dir.glob(topic), *sorted(broker_dir.glob(f"{topic}@*"))]
        stored_messages = (
            message for file in files for message in json.loads(file.read_text())
        )
        rows = []
        for offset, (key, value, *headers) in enumerate(stored_messages):
            row = (encode_nullable(key), encode_nullable(value), 0, offset, arrival_ts)
            if options["includeHeaders"] == "true":
                row += ([(name, encode_nullable(text)) for name, text in headers],)
            rows.append(row)
        return rows

    def encode_nullable(text):
        return None if text is None else text.encode()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            columns = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
            if self.options.get("includeHeaders") == "true":
                columns += ", " + headers_column.replace(":", " ")
            return columns

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            columns = "key:string,value:string"
            if "topic" not in self.options:
                columns = f"topic:string,{columns},{headers_column}"
            assert schema.simpleString() == f"struct<{columns}>"
            return Writer(self.options)

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class Reader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return iter(read_messages(self.options))

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(read_messages(self.options))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(read_messages(self.options)[start["offset"] : end["offset"]])

    class Writer(OptionsMixin, DataSourceWriter):
        def write(self, rows):
            batches = defaultdict(list)
            for row in map(Row.asDict, rows):
                headers = [
                    (name, value.decode()) for name, value in row.get("headers", ())
                ]
                topic = self.options.get("topic") or row["topic"]
                batches[topic].append((row["key"], row["value"], *headers))
            for topic, batch in batches.items():
                name = f"{topic}@{time_ns()}-{uuid4()}"
                Path(self.options["kafka.bootstrap.servers"], name).write_text(
                    json.dumps(batch)
                )
            return WriterCommitMessage()

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


def test_kafka_and_file_backends_produce_same_updates(
    spark, connector, tmp_path, tables
):
    first_play = make_event(time=at(0))
    plays = [
        first_play,
        first_play | {"record_ts": at(20)},
        make_event(time=at(0), record_ts=at(20)),
    ]
    data_dir = tables(
        playback_records=[*map(sent, plays), record("not json", key=None)],
        catalog_records=[make_catalog_record("c1", title="One")],
    )

    def collect_updates(**settings):
        result_df = broker_topics_run(spark, data_dir, namespace="qa", **settings)
        updates_by_key = defaultdict(list)
        for topic, _, key, value in collect_sorted_rows(result_df):
            message = json.loads(value)
            updates_by_key[topic, key, message.get("windowStart")].append(message)
        return updates_by_key

    with session_settings(spark, {SERVERS_SETTING: str(tmp_path)}):
        kafka_updates = collect_updates(connector=connector)
    assert [
        update["count"] for update in kafka_updates["qa.views.by-title", "c1", None]
    ] == [1, 2]
    assert len(kafka_updates) == 12
    assert kafka_updates == collect_updates()
