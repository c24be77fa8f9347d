"""Detect buffering storms by minute, including those below the fixed threshold."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.domain import SITE_KEYS, SITE_MINUTE_KEYS, STORM_THRESHOLD
from playhead.models.training import holdout_start, logistic_score
from playhead.operators.counts import bufferings_by_minute
from playhead.operators.incidents import logged_storms, with_storm_label
from playhead.runtime import materialize
from playhead.sources.tables import read_table


def buffering_minutes(events: DataFrame) -> DataFrame:
    """Compute storm detection features for each site and minute with buffering events."""
    minutes = (
        bufferings_by_minute(events, "user_id", "bitrate_kbps", "position_seconds")
        .groupBy(*SITE_MINUTE_KEYS)
        .agg(
            F.count("*").alias("buffering_count"),
            F.count_distinct("user_id").alias("viewers"),
            F.zeroifnull(F.avg(F.ln("bitrate_kbps"))).alias("log_bitrate"),
            F.zeroifnull(F.avg(F.log1p("position_seconds"))).alias("log_position"),
        )
    )
    window = (
        Window.partitionBy(*SITE_KEYS)
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-60, 60)
    )
    count = F.col("buffering_count")
    return minutes.withColumn("in_adjacent_minutes", F.sum(count).over(window) - count)


def storm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on incident log labels and score each buffering minute of the holdout week."""
    events = read_table(spark, data_dir, "playback_events")
    cutoff = holdout_start(events)
    minutes = materialize(buffering_minutes(events))
    storms = logged_storms(read_table(spark, data_dir, "incident_log"))
    examples = materialize(with_storm_label(minutes, storms))
    # Storm indicators: many buffering events, multiple affected viewers, buffering in adjacent
    # minutes, and low bitrates or early playback positions.
    count = F.col("buffering_count")
    features = [
        F.ln(count),
        F.ln("viewers"),
        F.log1p("in_adjacent_minutes"),
        F.col("log_bitrate"),
        F.col("log_position"),
    ]
    is_training = F.col("window_start") < cutoff
    prior = count / (count + STORM_THRESHOLD)
    score = logistic_score(examples.filter(is_training), features, "label", prior)
    return examples.filter(~is_training).select(
        *SITE_MINUTE_KEYS, count, "label", score.alias("score")
    )
