"""Viewer transitions between consecutively played titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.domain import ARRIVAL_ORDER, EVENT_TIME_ORDER
from playhead.operators.dedup import unique_plays
from playhead.operators.ordering import RunningAggregate, with_running_aggregates
from playhead.runtime import materialize


def select_viewer_plays(events: DataFrame) -> DataFrame:
    """Return deduplicated plays with their user, content and event time."""
    return unique_plays(events, "user_id", "content_id", "event_ts").drop(
        *ARRIVAL_ORDER
    )


def with_previous_title(plays: DataFrame) -> DataFrame:
    """Return each play's user, content (`target`) and that user's previous content (`source`)."""
    previous = RunningAggregate(
        "max", F.struct(*EVENT_TIME_ORDER, "content_id"), over="before"
    )
    return with_running_aggregates(
        plays, ["user_id"], EVENT_TIME_ORDER, previous=previous
    ).selectExpr("user_id", "previous.content_id AS source", "content_id AS target")


def build_title_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return played titles as nodes and transitions between different titles as weighted edges."""
    transitions = with_previous_title(select_viewer_plays(events)).groupBy(
        "source", "target"
    )
    counts = materialize(transitions.agg(F.count("*").alias("weight")))
    return counts.selectExpr("target AS node").distinct(), counts.filter(
        "source <> target"
    )
