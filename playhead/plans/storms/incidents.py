"""Evaluate alerts against the incident log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER, SITE_MINUTE_KEYS, STORM_THRESHOLD
from playhead.functions.aggregates import count_if
from playhead.operators.counts import bufferings_by_minute, find_alerts
from playhead.operators.incidents import (
    join_overlapping_storms,
    logged_storms,
    with_storm_label,
)
from playhead.operators.ordering import top_n_per_group
from playhead.runtime import materialize
from playhead.sources.tables import read_table

CANDIDATE_THRESHOLDS = list(range(5, 61, 5))


def alert_incident_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged storm was detected, with its first alert time and peak count.

    An alert fires at the arrival time of the event that reaches the threshold.
    """
    bufferings = bufferings_by_minute(read_table(spark, data_dir, "playback_events"))
    ranked = top_n_per_group(
        bufferings, SITE_MINUTE_KEYS, ARRIVAL_ORDER, STORM_THRESHOLD
    )
    alerts = ranked.filter(F.col("rank") == STORM_THRESHOLD).join(
        bufferings.groupBy(*SITE_MINUTE_KEYS).count(), list(SITE_MINUTE_KEYS)
    )
    storms = logged_storms(read_table(spark, data_dir, "incident_log"))
    matches = (
        join_overlapping_storms(alerts, storms)
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("minutes"),
            F.min("record_ts").alias("first_fired_ts"),
            F.max("count").alias("peak_count"),
        )
    )
    return storms.join(matches, "incident_id", "left").selectExpr(
        "incident_id",
        "minutes IS NOT NULL AS detected",
        "coalesce(minutes, 0) AS alert_minutes",
        "first_fired_ts",
        "peak_count",
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall against the incident log for each candidate threshold.

    Minutes are joined to storms only once. A storm is detected at any threshold up to its peak.
    """
    events = read_table(spark, data_dir, "playback_events")
    candidate_alerts = materialize(
        find_alerts(events, threshold=min(CANDIDATE_THRESHOLDS))
    )
    storms = logged_storms(read_table(spark, data_dir, "incident_log"))
    labeled_alerts = with_storm_label(candidate_alerts, storms).selectExpr(
        "if(label, 'true alert', 'false alert') AS kind", "buffering_count AS level"
    )
    storm_peaks = (
        join_overlapping_storms(candidate_alerts, storms)
        .unionByName(storms, allowMissingColumns=True)
        .groupBy("incident_id")
        .agg(F.max("buffering_count").alias("level"))
        .selectExpr("'storm' AS kind", "level")
    )
    # An uncounted placeholder ensures one output row per threshold even when the input is empty.
    placeholder = spark.sql("SELECT 'none' AS kind, 0L AS level")
    return (
        labeled_alerts.unionByName(storm_peaks)
        .unionByName(placeholder)
        .withColumn("threshold", F.explode(F.lit(CANDIDATE_THRESHOLDS)))
        .groupBy("threshold")
        .agg(
            count_if("kind LIKE '% alert' AND level >= threshold").alias("alerts"),
            count_if("kind = 'true alert' AND level >= threshold").alias("true_alerts"),
            count_if("kind = 'storm'").alias("incidents"),
            count_if("kind = 'storm' AND level >= threshold").alias("detected"),
        )
        .withColumn("precision", F.try_divide("true_alerts", "alerts"))
        .withColumn("recall", F.try_divide("detected", "incidents"))
    )
