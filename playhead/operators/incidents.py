"""Match per-minute buffering data to the storms recorded in the incident log."""

from pyspark.sql import DataFrame

from playhead.domain import SITE_KEYS, SITE_MINUTE_KEYS
from playhead.operators.joins import join_minutes_to_periods


def logged_storms(incidents: DataFrame) -> DataFrame:
    """Return the buffering storm incidents, defaulting a null `ended_ts` to `started_ts`."""
    return incidents.filter("incident_kind = 'buffering_storm'").selectExpr(
        "incident_id",
        *SITE_KEYS,
        "started_ts",
        "coalesce(ended_ts, started_ts) AS ended_ts"
    )


def join_overlapping_storms(minutes: DataFrame, storms: DataFrame) -> DataFrame:
    """Join each site minute to every logged storm that overlaps it at the same site."""
    return join_minutes_to_periods(
        minutes, storms, SITE_KEYS, "window_start", "started_ts", "ended_ts"
    )


def with_storm_label(minutes: DataFrame, storms: DataFrame) -> DataFrame:
    """Add a boolean `label` indicating whether any logged storm overlaps each site minute."""
    storm_counts = (
        join_overlapping_storms(minutes.select(*SITE_MINUTE_KEYS), storms)
        .groupBy(*SITE_MINUTE_KEYS)
        .count()
    )
    return minutes.join(storm_counts, list(SITE_MINUTE_KEYS), "left").selectExpr(
        *minutes.columns, "count IS NOT NULL AS label"
    )
