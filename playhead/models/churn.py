"""Predict viewer churn, defined as a week of inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.functions.aggregates import count_if, max_if, min_if, sum_if
from playhead.functions.times import DAY, WEEK, floor_to, to_micros, shift_timestamp
from playhead.models.training import holdout_start, logistic_score
from playhead.operators.dedup import deduplicate_events
from playhead.runtime import materialize
from playhead.sources.tables import read_table


def viewer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each viewer's probability of having no events in the holdout week from past activity.

    The model is trained on the same features and label, with the cutoff one week earlier.
    """
    events = read_table(spark, data_dir, "playback_events")
    viewers = materialize(
        _viewers_at_cutoffs(_daily_activity(events), holdout_start(events))
    )
    # Count features look back at most two weeks, so they are comparable across history lengths.
    days_inactive = F.col("days_away")
    features = [
        F.log1p(days_inactive),
        F.col("days_last_week"),
        F.col("days_week_before"),
        F.log1p("recent_events"),
        F.col("bufferings") / (F.col("events") + 10),
    ]
    prior = days_inactive / (days_inactive + 7)
    score = logistic_score(viewers.filter("training"), features, "churned", prior)
    return viewers.filter("NOT training").select(
        "user_id", "last_seen_ts", "churned", score.alias("score")
    )


def _daily_activity(events: DataFrame) -> DataFrame:
    return (
        deduplicate_events(events, "user_id", "event_type", "event_ts")
        .groupBy("user_id", floor_to("event_ts", DAY))
        .agg(
            F.count("*").alias("events"),
            count_if("event_type = 'BUFFERING'").alias("bufferings"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def _viewers_at_cutoffs(daily_activity: DataFrame, cutoff: str) -> DataFrame:
    """Compute viewer features and labels as of the cutoff, and a week earlier for `training`."""
    is_training = F.col("training")
    as_of = F.when(is_training, shift_timestamp(cutoff, -WEEK)).otherwise(cutoff)
    return (
        daily_activity.withColumn("training", F.explode(F.lit([True, False])))
        .filter(~is_training | (F.col("last_ts") < cutoff))
        .withColumn(
            "age", (F.unix_micros(as_of) - F.unix_micros("last_ts")) / to_micros(DAY)
        )
        .groupBy("user_id", "training")
        .agg(
            (count_if("age <= 0") == 0).alias("churned"),
            max_if("age > 0", "last_ts").alias("last_seen_ts"),
            min_if("age > 0", "age").alias("days_away"),
            count_if("age > 0 AND age <= 7").alias("days_last_week"),
            count_if("age > 7 AND age <= 14").alias("days_week_before"),
            sum_if("age > 0 AND age <= 14", "events").alias("recent_events"),
            sum_if("age > 0", "events").alias("events"),
            sum_if("age > 0", "bufferings").alias("bufferings"),
        )
        .filter("last_seen_ts IS NOT NULL")
    )
