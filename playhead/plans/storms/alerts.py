"""Buffering alerts over stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER, SITE_KEYS, SITE_MINUTE_KEYS, STORM_THRESHOLD
from playhead.functions.aggregates import count_if
from playhead.functions.times import MINUTE, floor_to
from playhead.operators.counts import bufferings_by_minute, find_alerts
from playhead.operators.joins import lookup
from playhead.operators.ordering import with_row_number
from playhead.operators.validation import parse_valid_events
from playhead.operators.windows import STORM_WINDOWS
from playhead.runtime import materialize, spill
from playhead.sinks.tables import publish
from playhead.sources.tables import read_table


def buffering_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect storm minutes in the raw log, including late events, and write them to `alerts`."""
    bufferings = parse_valid_events(
        read_table(spark, data_dir, "playback_records"), "BUFFERING"
    )
    return publish(find_alerts(bufferings), target, "alerts")


def buffering_alert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-record alert updates, windowed by arrival time and without deduplication.

    Emits one row per event, with the running count, once its minute reaches `STORM_THRESHOLD`.
    """
    events = parse_valid_events(
        read_table(spark, data_dir, "playback_records"), "BUFFERING"
    )
    arrivals = materialize(
        STORM_WINDOWS.assign(events.select(*SITE_KEYS, *ARRIVAL_ORDER), "record_ts")
    )
    storm_minutes = (
        arrivals.groupBy(*SITE_MINUTE_KEYS)
        .count()
        .filter(F.col("count") >= STORM_THRESHOLD)
    )
    storm_events = lookup(arrivals, storm_minutes.drop("count"), SITE_MINUTE_KEYS)
    return (
        with_row_number(
            storm_events, SITE_MINUTE_KEYS, ARRIVAL_ORDER, "buffering_count"
        )
        .filter(F.col("buffering_count") >= STORM_THRESHOLD)
        .withColumn("window_end", STORM_WINDOWS.end())
        .select(*SITE_MINUTE_KEYS, "window_end", "buffering_count", "seq", "record_ts")
    )


def alert_migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which live alerts are gained or lost by migrating from arrival time to event time.

    Returns one row per site and minute that alerts under either. `by_arrival` counts all buffering
    events that arrived in the minute, and `repeats` counts the duplicates among them.
    `by_event_time` counts distinct events that occurred in it and arrived within the grace period.
    """
    events = parse_valid_events(
        read_table(spark, data_dir, "playback_records"), "BUFFERING"
    )
    bufferings = spill(
        events.select("event_id", "event_type", *SITE_KEYS, "event_ts", *ARRIVAL_ORDER)
    )
    arrival_minute = floor_to("record_ts", MINUTE)
    on_time_event_minute = F.when(
        F.col("record_ts") < STORM_WINDOWS.closing(), F.col("window_start")
    )
    first_deliveries = (
        bufferings_by_minute(bufferings)
        .select(
            *SITE_KEYS,
            arrival_minute.alias("first"),
            on_time_event_minute.alias("happened"),
        )
        .unpivot(list(SITE_KEYS), ["first", "happened"], "role", "window_start")
        .filter("window_start IS NOT NULL")
    )
    all_deliveries = bufferings.select(
        *SITE_KEYS, F.lit("arrived").alias("role"), arrival_minute
    )
    is_arrival_alert, is_event_time_alert = (
        F.col(name) >= STORM_THRESHOLD for name in ("by_arrival", "by_event_time")
    )
    return (
        first_deliveries.union(all_deliveries)
        .groupBy(*SITE_MINUTE_KEYS)
        .agg(
            count_if("role = 'arrived'").alias("by_arrival"),
            (count_if("role = 'arrived'") - count_if("role = 'first'")).alias(
                "repeats"
            ),
            count_if("role = 'happened'").alias("by_event_time"),
        )
        .filter(is_arrival_alert | is_event_time_alert)
        .withColumn(
            "change",
            F.when(~is_event_time_alert, "lost")
            .when(~is_arrival_alert, "gained")
            .otherwise("kept"),
        )
    )


def buffering_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buffering events per site and minute in three ways to show the effect of late data.

    The counts are by event time, by event time within the grace period, and by arrival time.
    """
    bufferings = bufferings_by_minute(
        read_table(spark, data_dir, "playback_events")
    ).select(
        *SITE_KEYS,
        (F.col("record_ts") < STORM_WINDOWS.closing()).alias("in_time"),
        F.col("window_start").alias("happened"),
        floor_to("record_ts", MINUTE).alias("arrived"),
    )
    return (
        bufferings.unpivot(
            [*SITE_KEYS, "in_time"], ["happened", "arrived"], "clock", "window_start"
        )
        .groupBy(*SITE_MINUTE_KEYS)
        .agg(
            count_if("clock = 'happened'").alias("by_event_time"),
            count_if("clock = 'happened' AND in_time").alias("within_grace"),
            count_if("clock = 'arrived'").alias("by_record_time"),
        )
    )
