"""Data quality reports on the input: rejected records, schema drift and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ALLOWED_VALUES, ARRIVAL_ORDER, EVENT_COLUMNS, EVENT_FIELDS
from playhead.functions.json_values import STRICT_JSON, json_type, tag_scalars
from playhead.functions.times import HOUR, MINUTE, floor_to, shift_timestamp
from playhead.operators.dedup import deduplicate_events
from playhead.operators.validation import (
    FAULT_CONDITIONS,
    REJECT_RULES,
    classify_records,
)
from playhead.runtime import materialize
from playhead.sources.tables import read_table

LATE_ARRIVAL_THRESHOLD = 30 * MINUTE


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and share for each reject reason and 'valid', including zeros."""
    outcomes = [*REJECT_RULES, "valid"]
    outcome = F.coalesce("reason", F.lit("valid"))
    totals = classify_records(read_table(spark, data_dir, "playback_records")).agg(
        F.count("*").alias("total"),
        *(F.count_if(outcome == name).alias(name) for name in outcomes),
    )
    counts = totals.unpivot("total", outcomes, "reason", "records")
    return counts.select(
        "reason", "records", F.try_divide("records", "total").alias("share")
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly record counts into rejected, accepted and duplicate records.

    `late` counts the accepted events that took half an hour or more to arrive.
    """
    classified = classify_records(read_table(spark, data_dir, "playback_records"))
    outcomes = materialize(
        classified.select(
            "event_id", *ARRIVAL_ORDER, "event_ts", F.isnull("reason").alias("valid")
        )
    )
    hour = floor_to("record_ts", HOUR).alias("hour_start")
    received_counts = outcomes.groupBy(hour).agg(
        F.count("*").alias("records"), F.count_if(~F.col("valid")).alias("rejected")
    )
    is_late = F.col("record_ts") >= shift_timestamp("event_ts", LATE_ARRIVAL_THRESHOLD)
    accepted_counts = (
        deduplicate_events(outcomes.filter("valid"), "event_ts")
        .groupBy(hour)
        .agg(F.count("*").alias("accepted"), F.count_if(is_late).alias("late"))
    )
    return (
        received_counts.join(accepted_counts, "hour_start", "left")
        .fillna(0)
        .withColumn("duplicates", F.expr("records - rejected - accepted"))
        .select("hour_start", "records", "rejected", "accepted", "duplicates", "late")
    )


def rule_failures_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by hour and device. A record counts toward every rule it fails."""
    device = F.col("device")
    is_readable = F.col("readable")
    return (
        classify_records(read_table(spark, data_dir, "playback_records"))
        .groupBy(
            floor_to("record_ts", HOUR).alias("hour_start"),
            F.when(device.isin(*ALLOWED_VALUES["device"]), device)
            .otherwise("UNKNOWN")
            .alias("device"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count("reason").alias("rejected"),
            F.count_if(~is_readable).alias("unreadable"),
            *(
                F.count_if(is_readable & F.expr(condition)).alias(name)
                for name, condition in FAULT_CONDITIONS.items()
            ),
        )
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level field names and JSON types in player payloads to detect schema drift.

    There are few distinct payload schemas, so records are aggregated by schema before exploding.
    """
    fields = F.from_json(
        F.expr(tag_scalars("record_value")), "map<string,string>", STRICT_JSON
    )
    type_tags = F.transform(
        F.map_values("fields"), lambda value: F.substring(value, 1, 1)
    )
    # The single-element explode blocks pushdown of a filter on `names`, which would parse twice.
    schema_counts = (
        read_table(spark, data_dir, "playback_records")
        .withColumn("fields", F.explode_outer(F.array(fields)))
        .groupBy(F.map_keys("fields").alias("names"), type_tags.alias("marks"))
        .agg(
            F.count("*").alias("records"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
    )
    is_last_occurrence = (
        "array_position(reverse(names), field_name) = size(names) - place"
    )
    return (
        schema_counts.select("*", F.posexplode("names").alias("place", "field_name"))
        .filter(is_last_occurrence)
        .groupBy(
            "field_name",
            F.expr(json_type("marks[place]")).alias("json_type"),
            F.col("field_name").isin(*EVENT_FIELDS).alias("known"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicated event ID as an exact duplicate ('repeat') or an ID 'collision'.

    In a collision, different events share an ID, and deduplication discards all but one of them.
    """
    events = read_table(spark, data_dir, "playback_events")
    # Map-side aggregation combines duplicates, so a heavily redelivered event is not a hot key.
    variants = events.groupBy(*EVENT_COLUMNS).agg(
        F.count("*").alias("deliveries"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
    stats_by_id = variants.groupBy("event_id").agg(
        F.when(F.count("*") == 1, "repeat").otherwise("collision").alias("kind"),
        F.sum("deliveries").alias("copies"),
        F.count("*").alias("variants"),
        F.count_distinct("user_id").alias("users"),
        F.min("first_ts").alias("first_record_ts"),
        F.max("last_ts").alias("last_record_ts"),
    )
    return stats_by_id.filter("copies > 1")
