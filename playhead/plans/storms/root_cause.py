"""Root cause analysis for buffering storms.

Each candidate cause (the storm's region, its title, a device family or a bitrate) is a hypothesis
that all of its traffic buffered at some multiple of its baseline rate. This rate ratio is estimated
from the candidate's other sites in the same minutes, and the candidate whose ratio best predicts
the storm's own buffering is selected. The result is therefore not biased by devices with a high
baseline rate or by the volume of healthy traffic elsewhere.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playhead.domain import SITE_KEYS, SITE_MINUTE_KEYS, STORM_THRESHOLD
from playhead.functions.aggregates import count_if
from playhead.functions.times import MINUTE, floor_to
from playhead.operators.dedup import deduplicate_per_type
from playhead.operators.incidents import join_overlapping_storms, logged_storms
from playhead.operators.joins import lookup
from playhead.operators.windows import STORM_WINDOWS, with_run_start
from playhead.runtime import materialize, collect_scalar
from playhead.sources.tables import read_table

_STORM_KEYS = [*SITE_KEYS, "run_start"]
_CAUSE_KEYS = ["cause", "cause_value"]

# A title can fail in a single region, so at least this share of a storm's excess is attributed to
# it even if it is healthy elsewhere. A broader cause must explain more to rank higher.
LOCAL_SHARE = 0.5

# Pseudocount of buffering events that smooths a baseline rate toward the broader rate.
PRIOR_BUFFERINGS = 10


def storm_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storm with its most likely `cause`: 'region', 'title', 'device' or 'bitrate'.

    A storm is a run of minutes at one site that raised an alert or buffered during a logged storm.
    `excess_bufferings` is the buffering attributed to the cause, and `evidence` is the cause's
    log-likelihood ratio. A small `margin` over the runner-up means the attribution is ambiguous.
    """
    events = read_table(spark, data_dir, "playback_events")
    return explain_storms(events, read_table(spark, data_dir, "incident_log"))


def premiere_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root causes of storms on premiere days, when one failure affects many sites."""
    events = read_table(spark, data_dir, "premiere_events")
    return explain_storms(events, read_table(spark, data_dir, "incident_log"))


def explain_storms(events: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the `storm_root_cause` report for the given events and incident log."""
    traffic = materialize(_aggregate_traffic(events))
    storm_minutes = materialize(_get_storm_minutes(traffic, logged_storms(incidents)))
    cause_totals = _aggregate_traffic_by_cause(
        _with_expected_bufferings(traffic, storm_minutes), storm_minutes
    )
    # Break ties in favor of the most specific cause, which is the title.
    rank_window = Window.partitionBy(_STORM_KEYS).orderBy(
        *map(F.desc, ["evidence", *_CAUSE_KEYS])
    )
    ranked = _with_evidence(cause_totals).select(
        *SITE_KEYS,
        F.col("run_start").alias("storm_start"),
        "storm_end",
        "incident_id",
        "buffering_count",
        *_CAUSE_KEYS,
        "excess_bufferings",
        "evidence",
        (F.col("evidence") - F.lead("evidence").over(rank_window)).alias("margin"),
        F.row_number().over(rank_window).alias("place"),
    )
    return ranked.filter("place = 1").drop("place")


def _aggregate_traffic(events: DataFrame) -> DataFrame:
    """Count total and buffering events by site, minute, device and bitrate (nearest 100 kbps)."""
    bitrate = F.round(F.col("bitrate_kbps").cast("long"), -2)
    band = F.when(bitrate > 0, F.format_string("%d kbps", bitrate)).otherwise("unknown")
    return (
        deduplicate_per_type(events, *SITE_KEYS, "device", "bitrate_kbps", "event_ts")
        .withColumn("window_start", floor_to("event_ts", MINUTE))
        .groupBy(*SITE_MINUTE_KEYS, "device", band.alias("band"))
        .agg(
            F.count("*").alias("events"),
            count_if("event_type = 'BUFFERING'").alias("bufferings"),
        )
    )


def _explode_candidate_causes(traffic: DataFrame) -> DataFrame:
    """Explode each traffic row into four rows, one per candidate cause."""
    cause_map = (
        "map('title', content_id, 'region', region, 'device', device, 'bitrate', band)"
    )
    return traffic.select("*", F.explode(F.expr(cause_map)).alias(*_CAUSE_KEYS))


def _get_storm_minutes(traffic: DataFrame, storms: DataFrame) -> DataFrame:
    """Return each site and minute in a storm, with its buffering count (`own`) and storm start."""
    by_site_minute = traffic.filter("bufferings > 0").groupBy(*SITE_MINUTE_KEYS)
    minute_counts = by_site_minute.agg(F.sum("bufferings").alias("own"))
    incident_minutes = (
        join_overlapping_storms(minute_counts, storms)
        .groupBy(*SITE_MINUTE_KEYS)
        .agg(F.min("incident_id").alias("incident_id"))
    )
    storm_minutes = minute_counts.join(
        incident_minutes, list(SITE_MINUTE_KEYS), "left"
    ).filter((F.col("own") >= STORM_THRESHOLD) | F.isnotnull("incident_id"))
    return with_run_start(
        storm_minutes, SITE_KEYS, "window_start", "window_start", MINUTE
    )


def _with_expected_bufferings(
    traffic: DataFrame, storm_minutes: DataFrame
) -> DataFrame:
    """Return all sites' traffic during storm minutes, with the `expected` buffering count.

    The baseline is the service-wide rate outside storms, adjusted first for the combination of
    region, device and bitrate, and then for the title.
    """
    baseline = materialize(
        traffic.join(storm_minutes, list(SITE_MINUTE_KEYS), "left_anti")
    )
    storm_traffic = lookup(
        traffic, storm_minutes.select("window_start").distinct(), ["window_start"]
    )
    global_rate = (
        collect_scalar(baseline, (F.sum("bufferings") + 1) / (F.sum("events") + 2))
        or 0.5
    )
    expected = F.col("events") * global_rate
    for factor_col, keys in {
        "by_path": ["region", "device", "band"],
        "by_title": ["content_id"],
    }.items():
        factor = (F.sum("bufferings") + PRIOR_BUFFERINGS) / (
            F.sum(expected) + PRIOR_BUFFERINGS
        )
        factors = baseline.groupBy(keys).agg(factor.alias(factor_col))
        baseline, storm_traffic = (
            lookup(df, factors, keys, "left") for df in (baseline, storm_traffic)
        )
        expected *= F.coalesce(factor_col, F.lit(1))
    return materialize(
        storm_traffic.select(*traffic.columns, expected.alias("expected"))
    )


def _aggregate_traffic_by_cause(
    traffic: DataFrame, storm_minutes: DataFrame
) -> DataFrame:
    """Sum actual and expected buffering per storm and cause, at the storm's site and elsewhere."""
    cause_minute_keys = ["window_start", *_CAUSE_KEYS]
    measures = ("bufferings", "expected")
    candidates = _explode_candidate_causes(traffic)
    site_totals = candidates.groupBy(*SITE_KEYS, *cause_minute_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    global_totals = candidates.groupBy(cause_minute_keys).agg(
        *(F.sum(name).alias(f"all_{name}") for name in measures)
    )
    storms = storm_minutes.groupBy(_STORM_KEYS).agg(
        F.max(STORM_WINDOWS.end()).alias("storm_end"),
        F.min("incident_id").alias("incident_id"),
        F.sum("own").alias("buffering_count"),
    )
    return (
        site_totals.join(storm_minutes, list(SITE_MINUTE_KEYS))
        .join(global_totals, cause_minute_keys)
        .groupBy(_STORM_KEYS + _CAUSE_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            *(
                F.expr(f"sum(all_{name} - {name}) AS {name}_elsewhere")
                for name in measures
            ),
        )
        .join(storms, _STORM_KEYS)
    )


def _with_evidence(cause_totals: DataFrame) -> DataFrame:
    bufferings = F.col("bufferings")
    expected = F.col("expected")
    site_ratio = bufferings / expected
    other_sites_ratio = (F.col("bufferings_elsewhere") + 0.1) / (
        F.col("expected_elsewhere") + 0.1
    )
    min_title_ratio = F.when(
        F.col("cause") == "title", 1 + LOCAL_SHARE * (site_ratio - 1)
    )
    rate_ratio = F.greatest(
        F.least(site_ratio, other_sites_ratio), min_title_ratio, F.lit(1)
    )
    excess = (rate_ratio - 1) * expected
    log_likelihood_ratio = F.round(bufferings * F.ln(rate_ratio) - excess, 6)
    return cause_totals.withColumns(
        {"excess_bufferings": excess, "evidence": log_likelihood_ratio}
    )
