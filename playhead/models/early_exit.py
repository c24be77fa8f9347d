"""Model the probability that a viewer exits shortly after starting playback."""

import math
from datetime import timedelta

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.domain import HEARTBEAT_INTERVAL, PLAYER_KEYS
from playhead.functions.times import shift_timestamp
from playhead.models.training import index_values, map_to_vector
from playhead.operators.dedup import deduplicate_per_type
from playhead.operators.players import STARTUP_PERIOD, lookahead_window
from playhead.operators.windows import TimeBlocks
from playhead.runtime import materialize, collect_scalar
from playhead.sinks.tables import publish
from playhead.sources.tables import read_table

# A play counts as an early exit if the player sends no heartbeat within this timeout.
EXIT_AFTER = 2 * HEARTBEAT_INTERVAL

MAX_REFITS = 30


def exit_counts(events: DataFrame) -> DataFrame:
    """Count plays and early exits by device, region and startup buffering (`stalled`)."""
    types = ("PLAY", "BUFFERING", "HEARTBEAT")
    deduplicated = deduplicate_per_type(
        events, *PLAYER_KEYS, "region", "event_ts", types=types
    )
    window = lookahead_window("event_ts")

    def is_followed_by(event_type: str, within: timedelta) -> Column:
        next_ts = F.min(
            F.when(F.col("event_type") == event_type, F.col("event_ts"))
        ).over(window)
        return F.coalesce(next_ts < shift_timestamp("event_ts", within), F.lit(False))

    return (
        TimeBlocks(reach=EXIT_AFTER)
        .assign(deduplicated)
        .select(
            "*",
            is_followed_by("BUFFERING", STARTUP_PERIOD).alias("stalled"),
            (~is_followed_by("HEARTBEAT", EXIT_AFTER)).alias("exited"),
        )
        .filter("event_type = 'PLAY' AND at_home")
        .groupBy("device", "region", "stalled")
        .agg(F.count("*").alias("plays"), F.count_if("exited").alias("exits"))
    )


def early_exit_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a ridge logistic model of early exits and return a prediction per feature combination.

    The weights are published as `early_exit_weights`. The counts from `exit_counts` are sufficient
    statistics for the likelihood, so each combination is one weighted example.
    """
    counts = materialize(exit_counts(read_table(spark, data_dir, "playback_events")))
    terms = F.array(
        F.format_string("device = '%s'", "device"),
        F.format_string("region = '%s'", "region"),
        F.when(F.col("stalled"), "stalled = True"),
    )
    indicators = counts.withColumn("term", F.explode(F.array_compact(terms)))
    term_index = index_values(indicators, "term")
    plays, exits = counts.select(F.sum("plays"), F.sum("exits")).first()
    if not exits or exits == plays:
        weights = [math.inf if exits else -math.inf] + [0.0] * term_index.count()
        predictions = counts.withColumn("probability", F.col("exits") / F.col("plays"))
    else:
        examples = materialize(
            indicators.join(term_index, "term")
            .groupBy(counts.columns)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("axis", F.lit(1.0)))).alias(
                    "features"
                )
            )
            .withColumn("features", map_to_vector("features", term_index.count()))
            .withColumn("label", F.col("exits") / F.col("plays"))
        )
        model = _fit_ridge_logistic(examples, variance=exits * (1 - exits / plays))
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
        predictions = model.transform(examples).selectExpr(
            *counts.columns, "prediction AS probability"
        )

    all_terms = term_index.union(spark.range(1).selectExpr("'intercept'", "id"))
    weight = F.get(F.lit(weights), F.col("axis").cast("int")).alias("weight")
    publish(all_terms.select("term", weight), target, "early_exit_weights")
    return predictions


def _fit_ridge_logistic(
    examples: DataFrame, variance: float
) -> GeneralizedLinearRegressionModel:
    """Minimise summed log loss plus half the squared weights, using MLlib's Newton solver.

    The solver scales its penalty by the variance of the exit count under the model. To cancel this,
    set `regParam` to the inverse variance and refit from an initial estimate until it converges.
    """
    solver = GeneralizedLinearRegression(
        family="binomial", weightCol="plays", maxIter=99, tol=1e-8
    )
    variance_expr = F.expr("sum(plays * prediction * (1 - prediction))")
    for _ in range(MAX_REFITS):
        model = solver.setRegParam(1 / variance).fit(examples)
        previous_variance = variance
        variance = collect_scalar(model.transform(examples), variance_expr)
        if math.isclose(variance, previous_variance, rel_tol=1e-7):
            break
    return model
