"""Forecast hourly plays per region from weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.functions.aggregates import sum_if
from playhead.functions.times import HOUR, WEEK, to_micros, periods_between
from playhead.models.training import holdout_start
from playhead.operators.dedup import unique_plays
from playhead.runtime import collect_timestamp_literal
from playhead.sources.tables import read_table

HOURS_PER_WEEK = WEEK // HOUR

# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.8

# Play count at which an hour-of-week slot's average gets the same weight as the daily pattern.
CREDIBLE_PLAYS = 300

# Pseudocount added to both weeks of a growth ratio, so that small regions do not extrapolate noise.
GROWTH_PRIOR = 1_000


def regional_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual plays per region for every hour of the holdout week.

    The forecast is the region's weekly seasonal profile, scaled to its trend-adjusted level.
    """
    events = read_table(spark, data_dir, "playback_events")
    cutoff = holdout_start(events)
    hours_of_history = (
        periods_between(
            collect_timestamp_literal(events, F.min("record_ts")), cutoff, HOUR
        )
        + 1
    )
    slots = _weekly_slots(unique_plays(events, "region", "event_ts"), cutoff)
    seasonal_index = F.zeroifnull(F.try_divide("shape", _region_mean("shape")))
    hour_start = F.timestamp_micros(
        F.unix_micros(cutoff) + F.col("slot") * to_micros(HOUR)
    )
    return _with_seasonality(slots, hours_of_history).select(
        "region",
        hour_start.alias("hour_start"),
        "actual",
        (seasonal_index * _forecast_level(hours_of_history)).alias("forecast"),
    )


def _weekly_slots(plays: DataFrame, cutoff: Column) -> DataFrame:
    """Aggregate historical and holdout plays by hour of the week for each region with history."""
    hour = periods_between(cutoff, "event_ts", HOUR).alias("hour")
    hourly_counts = plays.groupBy("region", hour).count()
    slot_grid = (
        hourly_counts.groupBy("region")
        .agg(sum_if("hour < 0", "count").alias("region_past"))
        .filter("region_past > 0")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .withColumn("count", F.lit(0))
    )
    return (
        hourly_counts.unionByName(slot_grid, allowMissingColumns=True)
        .withColumn("weeks_ago", -F.floor(F.col("hour") / HOURS_PER_WEEK))
        .withColumn(
            "weighted", F.col("count") * F.pow(WEEKLY_DECAY, F.col("weeks_ago") - 1)
        )
        .groupBy("region", F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.max("region_past").alias("region_past"),
            sum_if("weeks_ago = 0", "count").alias("actual"),
            sum_if("weeks_ago = 1", "count").alias("last_week"),
            sum_if("weeks_ago = 2", "count").alias("week_before"),
            sum_if("weeks_ago > 0", "count").alias("past"),
            sum_if("weeks_ago > 0", "weighted").alias("weighted"),
        )
        .filter("region_past > 0")
    )


def _with_seasonality(slots: DataFrame, hours_of_history: Column) -> DataFrame:
    """Add `shape`: each slot's average, shrunk towards the time-of-day and weekday pattern."""
    slot, past_plays = F.col("slot"), F.col("past")
    weeks_observed = F.greatest(
        F.floor((slot + hours_of_history) / HOURS_PER_WEEK), F.lit(1)
    )
    total_weight = (1 - F.pow(WEEKLY_DECAY, weeks_observed)) / (1 - WEEKLY_DECAY)
    time_of_day_mean = _region_mean("average", slot % 24)
    weekday_mean = _region_mean("average", F.floor(slot / 24))
    pattern = F.try_divide(time_of_day_mean * weekday_mean, _region_mean("average"))
    credibility = past_plays / (past_plays + CREDIBLE_PLAYS)
    averaged = slots.withColumn("average", F.col("weighted") / total_weight)
    return averaged.withColumn(
        "shape", credibility * F.col("average") + (1 - credibility) * pattern
    )


def _forecast_level(hours_of_history: Column) -> Column:
    """Return the latest week's mean hourly plays, with damped growth given two weeks of history."""
    latest_mean = _region_mean("last_week")
    prior = GROWTH_PRIOR / HOURS_PER_WEEK
    growth = F.sqrt((latest_mean + prior) / (_region_mean("week_before") + prior))
    return latest_mean * F.when(
        hours_of_history >= 2 * HOURS_PER_WEEK, growth
    ).otherwise(1)


def _region_mean(column: str, *partition_cols: Column) -> Column:
    """Average `column` over a region's 168 slots, optionally split by `partition_cols`."""
    return F.avg(column).over(Window.partitionBy("region", *partition_cols))
