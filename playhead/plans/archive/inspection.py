"""Record counts and data quality checks for an archive, without publishing it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.functions.aggregates import count_if
from playhead.sources.archive import parse_lines
from playhead.sources.tables import read_table

LINES_PER_BLOCK = 10_000


def count_by_topic(records: DataFrame, time_col: Column | str) -> DataFrame:
    """Return the record count and time range per topic. Always adds a total row with null topic."""
    per_topic = records.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
    )
    total = per_topic.selectExpr(
        "NULL", "coalesce(sum(records), 0)", "min(first_ts)", "max(last_ts)"
    )
    return per_topic.union(total)


def count_lines(lines: DataFrame) -> DataFrame:
    """Count archived records per topic. The time range ignores records without a timestamp."""
    return count_by_topic(
        parse_lines(lines).filter("kind = 'record'"), F.timestamp_millis("ts_ms")
    )


def archive_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a replay of the archive would publish, per topic and in total."""
    return count_lines(read_table(spark, data_dir, "archive_lines"))


def audit_lines(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Count the lines in each file that are blank, malformed, missing a timestamp or out of order.

    Order is checked within blocks of lines, then between blocks, to split large files across tasks.
    """
    file_keys = ("folder", "file_name")

    def previous_non_null(
        time_col: str, *partition_cols: str, order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(time_col, ignorenulls=True).over(preceding_window)

    timestamped_line_no = F.when(F.isnotnull("ms"), F.col("line_no"))
    block_stats = (
        parse_lines(lines)
        .withColumn("block", F.floor(F.col("line_no") / lines_per_block))
        .withColumn("ms", F.when(F.col("kind") == "record", F.col("ts_ms")))
        .withColumn(
            "previous",
            previous_non_null("ms", *file_keys, "block", order_col="line_no"),
        )
        .groupBy(*file_keys, "block")
        .agg(
            count_if("kind = 'blank'").alias("blank_lines"),
            count_if("kind = 'malformed'").alias("malformed_lines"),
            count_if("kind = 'record'").alias("records"),
            count_if("kind = 'record' AND ms IS NULL").alias("untimed"),
            count_if("ms < previous").alias("steps_within"),
            F.min_by("ms", timestamped_line_no).alias("first_ms"),
            F.max_by("ms", timestamped_line_no).alias("last_ms"),
        )
    )
    count_cols = ("blank_lines", "malformed_lines", "records", "untimed")
    return (
        block_stats.withColumn(
            "previous", previous_non_null("last_ms", *file_keys, order_col="block")
        )
        .groupBy(*file_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            (F.sum("steps_within") + count_if("first_ms < previous")).alias(
                "backward_steps"
            ),
        )
        .withColumn("clean", F.expr("malformed_lines + untimed + backward_steps = 0"))
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archive file before a replay; `clean` marks files that pass all checks."""
    return audit_lines(read_table(spark, data_dir, "archive_lines"))
