"""Title transition analysis: transition counts, PageRank and genre inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.operators.graphs import pagerank, propagate_labels
from playhead.operators.joins import lookup
from playhead.operators.transitions import (
    build_title_graph,
    select_viewer_plays,
    with_previous_title,
)
from playhead.runtime import materialize
from playhead.sources.tables import read_catalog, read_table


def next_title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions and distinct users from each title to each other title."""
    transitions = materialize(
        with_previous_title(
            select_viewer_plays(read_table(spark, data_dir, "playback_events"))
        )
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    outgoing_totals = transitions.groupBy("source").agg(
        F.sum("transitions").alias("leaving")
    )
    return lookup(transitions, outgoing_totals, ["source"]).selectExpr(
        "source AS from_content_id",
        "target AS to_content_id",
        "transitions",
        "users",
        "transitions / leaving AS share",
    )


def title_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the title transition graph. The scores sum to 1."""
    nodes, edges = build_title_graph(read_table(spark, data_dir, "playback_events"))
    return pagerank(nodes, edges).withColumnRenamed("node", "content_id")


def genre_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing genres for played titles by label propagation over the transition graph.

    `round_no` is the title's distance from the nearest title with a genre in the catalog.
    """
    nodes, edges = build_title_graph(read_table(spark, data_dir, "playback_events"))
    catalog = read_catalog(spark, data_dir, "genre")
    seed_labels = catalog.filter("genre IS NOT NULL").selectExpr(
        "content_id AS node", "genre AS label"
    )
    return propagate_labels(nodes, edges, seed_labels).selectExpr(
        "node AS content_id", "label AS genre", "distance AS round_no"
    )
