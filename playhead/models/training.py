"""Shared model training helpers: the holdout split, feature vectors and logistic scoring."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.functions.times import DAY, WEEK, floor_to, shift_timestamp
from playhead.operators.ordering import with_row_number
from playhead.runtime import materialize, collect_scalar, collect_timestamp_literal

log = logging.getLogger(__name__)


def holdout_start(events: DataFrame) -> Column:
    """Return the start of the last seven UTC days of arrivals, which are held out from training."""
    return collect_timestamp_literal(
        events, shift_timestamp(floor_to(F.max("record_ts"), DAY), DAY - WEEK)
    )


def index_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a column with its 1-based vector index in `axis`."""
    return materialize(
        with_row_number(df.select(column).distinct(), [], [column], "axis")
    )


def map_to_vector(map_column: str, size: int) -> Column:
    """Convert a map keyed by 1-based index to a vector, filling missing indices with 0."""
    indices = F.sequence(F.lit(1), F.lit(size).cast("long"))
    return array_to_vector(
        F.transform(
            indices, lambda index: F.zeroifnull(F.try_element_at(map_column, index))
        )
    )


def logistic_score(
    examples: DataFrame, features: Sequence[Column], label: str, prior: Column
) -> Column:
    """Fit a logistic regression on a boolean label and return its probability expression.

    Training requires both classes. If either is missing, log a warning and return `prior`.
    """
    if collect_scalar(examples, F.count_distinct(label)) < 2:
        log.warning("%s does not take both values, so scores are not learned", label)
        return prior
    training_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training_df)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sigmoid(
        sum((feature * weight for feature, weight in terms), F.lit(model.intercept))
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
