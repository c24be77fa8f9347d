"""Test that a task streams rows to multiple output partitions without buffering them all."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from playhead.sinks.ingested import IngestedTables
from playhead.streaming.feed import Feed

NUM_ROWS = 2_000_000


def make_file_counting_df(spark, output_dir):
    """Return a one-partition DataFrame whose `seq` is the file count in `output_dir` at row creation."""

    def add_file_count(batches):
        for batch in batches:
            num_files = len(list(Path(output_dir).rglob("part-*")))
            yield batch.append_column("seq", pa.repeat(num_files, len(batch)))

    return spark.range(NUM_ROWS, numPartitions=1).mapInArrow(
        add_file_count, "id bigint, seq bigint"
    )


def test_replay_feed_writes_all_batches_while_reading_input(spark, target):
    original_conf = spark.conf.getAll
    df = make_file_counting_df(spark, target).selectExpr("seq", "id % 2 AS delivery")
    feed = Feed(df, 2, target)
    for batch_id in range(2):
        feed.deliver(batch_id)
        batch_df = spark.read.parquet(f"{feed.inbox}/{batch_id}")
        assert batch_df.select(F.count("*"), F.max("seq")).first() == (NUM_ROWS // 2, 2)
    assert spark.conf.getAll == original_conf


def test_ingestion_writes_both_tables_while_reading_input(spark, target):
    reason_expr = "if(id % 2 = 0, 'unreadable', NULL) AS reason"
    sink = IngestedTables(spark, target)
    sink.replace(make_file_counting_df(spark, target).selectExpr("seq", reason_expr))
    reopened = IngestedTables(spark, target)
    for df in (reopened.events(), reopened.dead_letters()):
        assert df.select(F.count("*"), F.max("seq")).first() == (NUM_ROWS // 2, 2)
