"""Iterative graph algorithms using joins and aggregations, truncating lineage via shared storage.

Every join between edges and nodes is either salted or a size-checked broadcast, so no single task
receives all the edges of a high-degree node.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.operators.dedup import first_per_key
from playhead.operators.joins import lookup, hash_salt
from playhead.runtime import materialize, spill

EDGES_PER_PART = 100_000
ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges `(a, b)` to `root`, its component's minimum node.

    Roots and isolated nodes are omitted. Each iteration applies the connect, shortcut and alter
    steps of Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"
    (2019). A long chain takes a logarithmic number of iterations, and the edge count never grows.
    """
    current_edges = spill(_distinct_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = spill(_distinct_edges(_relink_to_min_neighbours(current_edges)))
    return current_edges.selectExpr("high AS node", "low AS root")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return normalized.distinct()


def _relink_to_min_neighbours(edges: DataFrame) -> DataFrame:
    """Replace each endpoint with its minimum neighbour. A node stays on its own minimum edge."""
    salted = edges.withColumn("salt", hash_salt("high", "low"))
    min_neighbours = (
        salted.selectExpr("salt", "stack(2, high, low, low, low) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min("neighbour"), F.collect_set("salt").alias("salt"))
        .withColumn("salt", F.explode("salt"))
    )
    return (
        salted.join(min_neighbours.toDF("high", "below_high", "salt"), ["high", "salt"])
        .join(min_neighbours.toDF("low", "below_low", "salt"), ["low", "salt"])
        .selectExpr("if(low = below_high, high, below_high) AS a", "below_low AS b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter("is_high AND n > 1").isEmpty()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over `iterations` steps from uniform scores.

    `edges` has one row per `source` and `target`, with a `weight`. A dangling node (one with no
    outgoing edges) distributes its score evenly over all nodes.
    """
    transitions = spill(_pagerank_transitions(nodes, edges, links_per_part))
    scores = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "share AS score", "parts"
    )
    teleport = F.when(F.isnull("source"), 1 - damping).otherwise(0)
    updated_score = F.sum(F.col("share") * (damping * F.col("score") + teleport)).alias(
        "score"
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        replicated_scores = scores.selectExpr(
            "node", "score", "explode(sequence(0L, parts - 1)) AS copy"
        )
        scores = (
            transitions.join(
                replicated_scores, F.expr("source <=> node AND part = copy")
            )
            .groupBy(F.col("target").alias("node"))
            .agg(updated_score, F.max("parts").alias("parts"))
        )
    return scores.filter("node IS NOT NULL").drop("parts")


def _pagerank_transitions(
    nodes: DataFrame, edges: DataFrame, links_per_part: int
) -> DataFrame:
    """Build the transition probabilities, arranged so that each iteration needs only one join.

    A virtual node with a null id receives a copy of the score sent to dangling nodes and links to
    every node. Its edges also carry the teleport term, so iterations need no separate global sum.
    A high-degree node's edges are split into `parts`, with the number of parts stored on the
    virtual node's edge to that node.
    """
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / links_per_part).alias("parts"),
    )
    nodes = spill(nodes.join(outgoing, "node", "left").fillna({"parts": 1}))
    num_nodes, num_dangling = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(total IS NULL)"
    ).first()
    num_virtual_parts = num_nodes // links_per_part + 1

    direct_edges = lookup(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).selectExpr(
        "source",
        "target",
        "weight / total AS share",
        "pmod(xxhash64(target), parts) AS part",
    )
    edges_to_virtual = (
        lookup(
            direct_edges,
            nodes.filter("total IS NULL").selectExpr("node AS target"),
            ["target"],
        )
        .groupBy("source", "part")
        .agg(F.sum("share").alias("share"))
    )
    virtual_self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(num_dangling / num_nodes).alias("share"),
        F.lit(num_virtual_parts).alias("parts"),
    )
    edges_from_virtual = (
        nodes.select(
            F.col("node").alias("target"), F.lit(1 / num_nodes).alias("share"), "parts"
        )
        .unionByName(virtual_self_loop, allowMissingColumns=True)
        .withColumn("part", F.pmod(F.xxhash64("target"), F.lit(num_virtual_parts)))
    )
    return direct_edges.unionByName(
        edges_to_virtual, allowMissingColumns=True
    ).unionByName(edges_from_virtual, allowMissingColumns=True)


def propagate_labels(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels breadth-first from `seeds` (`node`, `label`) and return the non-seed nodes.

    Edges `(source, target, weight)` are treated as undirected. In each iteration, every unlabelled
    node with labelled neighbours takes their label with the highest total weight, or the smallest
    such label on a tie. `distance` is the iteration in which a node was labelled. `label` and
    `distance` are null for unreachable nodes.
    """
    frontier = materialize(seeds)
    unlabelled = nodes.join(frontier, "node", "left_anti")
    remaining_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (a, b)", "weight"
    )
    frontiers = []
    # Only the current frontier votes, since neighbours of earlier frontiers are already labelled.
    for distance in count(1):
        flagged_edges = lookup(
            remaining_edges,
            frontier.selectExpr("node AS b", "true AS done"),
            ["b"],
            "left",
        )
        remaining_edges = materialize(flagged_edges.filter("done IS NULL").drop("done"))
        votes = (
            lookup(remaining_edges, frontier.selectExpr("node AS a", "label"), ["a"])
            .groupBy(F.col("b").alias("node"), "label")
            .agg(F.negate(F.sum("weight")).alias("shortfall"))
        )
        top_labels = first_per_key(votes, ["node"], ["shortfall", "label"])
        frontier = materialize(
            top_labels.select("node", "label", F.lit(distance).alias("distance"))
        )
        frontiers.append(frontier)
        if frontier.isEmpty():
            break
    return unlabelled.join(reduce(DataFrame.union, frontiers), "node", "left")
