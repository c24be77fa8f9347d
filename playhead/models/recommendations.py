"""Recommend titles with an item-based neighbourhood model.

The model counts transitions: how often viewers watch two titles consecutively, in either order.
A title's score for a viewer is its share of all viewing, plus its largest share of the transitions
from any title that the viewer has played.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.models.training import holdout_start
from playhead.operators.joins import lookup, salted_join
from playhead.operators.ordering import top_n_per_group, with_row_number
from playhead.operators.transitions import select_viewer_plays, with_previous_title
from playhead.runtime import materialize, collect_scalar
from playhead.sources.tables import read_table

RECOMMENDATIONS = 10

# Added to each title's transition total, so that neighbours with low support are not overrated.
SHRINKAGE = 200

RANKS_PER_TASK = 500_000

_RANKS_PER_PAGE = 64
_RANKS_PER_SALT_BUCKET = 1_000


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen titles per viewer, based on the plays before the holdout week."""
    events = read_table(spark, data_dir, "playback_events")
    return recommend(
        select_viewer_plays(events).filter(F.col("event_ts") < holdout_start(events))
    )


def recommend(
    plays: DataFrame,
    top_n: int = RECOMMENDATIONS,
    places_per_task: int = RANKS_PER_TASK,
) -> DataFrame:
    """Return each viewer's exact `top_n` unseen titles without scoring every title.

    Each title has a ranking of its neighbours by score, and a global ranking orders all titles by
    popularity. A viewer's rankings only need to be read to a depth of `top_n` plus the number of
    titles they have seen.

    The candidates far outnumber the plays, so they are counted first and the partition count is
    chosen to give each task about `places_per_task` of them.
    """
    transitions = materialize(with_previous_title(plays).distinct())
    seen = materialize(
        transitions.selectExpr("user_id", "target AS content_id").distinct()
    )
    rankings = materialize(_build_rankings(transitions, seen))
    lengths = rankings.groupBy("ranking").agg(F.max("place").alias("length"))

    viewers = seen.groupBy("user_id").agg(F.count("*").alias("seen"))
    played = lookup(seen, viewers, ["user_id"], "left")
    seed_titles = played.filter("user_id IS NOT NULL").withColumn(
        "ranking", F.array("content_id")
    )
    viewer_rankings = seed_titles.drop("content_id").unionByName(
        viewers.withColumn("ranking", F.array())
    )
    depth = F.least(F.col("seen") + top_n, "length")
    scan_depths = materialize(
        lookup(viewer_rankings, lengths, ["ranking"]).withColumn("depth", depth)
    )
    min_partitions = math.ceil(
        (collect_scalar(scan_depths, F.sum("depth")) or 0) / places_per_task
    )
    num_partitions = max(
        min_partitions, plays.sparkSession.sparkContext.defaultParallelism
    )
    scored = (
        _top_ranked_candidates(scan_depths, rankings, num_partitions, places_per_task)
        .unionByName(played, allowMissingColumns=True)
        .withColumn("part", _viewer_salt(top_n))
        .repartition(num_partitions, "user_id", "part")
        .groupBy("user_id", "part", "content_id")
        .agg(
            F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("played")
        )
        .filter("NOT played")
    )
    top_titles = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "content_id"], top_n
    )
    return top_titles.select("user_id", "rank", "content_id", "score")


def _top_ranked_candidates(
    scan_depths: DataFrame,
    rankings: DataFrame,
    num_partitions: int,
    places_per_task: int,
) -> DataFrame:
    """Return the titles and scores in the top `depth` entries of each viewer's rankings.

    Rankings are batched into pages, which are exploded only after the join.
    """
    entries = F.collect_list(F.struct("place", "content_id", "score")).alias("entries")
    pages = rankings.groupBy("ranking", _rank_page("place").alias("page")).agg(entries)
    page_requests = scan_depths.withColumn(
        "page", F.explode(F.sequence(F.lit(1), _rank_page("depth")))
    )
    pages_per_task = math.ceil(places_per_task / _RANKS_PER_PAGE)
    # Salts are assigned by partition, so requests for a hot page must span many partitions.
    repartitioned = page_requests.repartition(
        num_partitions, "user_id", "ranking", "page"
    )
    return (
        salted_join(
            repartitioned,
            pages,
            ["ranking", "page"],
            "inner",
            pages_per_task,
            num_partitions,
        )
        .select("user_id", "seen", "depth", F.inline("entries"))
        .filter("place <= depth")
        .select("user_id", "seen", "content_id", "score")
    )


def _rank_page(rank_col: str) -> Column:
    return F.ceil(F.col(rank_col) / _RANKS_PER_PAGE)


def _viewer_salt(top_n: int) -> Column:
    """Return a salt that splits heavy viewers' candidates by title. Most viewers get one bucket."""
    num_buckets = F.ceil(
        F.col("seen") * (F.col("seen") + max(top_n, 0)) / _RANKS_PER_SALT_BUCKET
    )
    title_hash = F.xxhash64("content_id")
    return F.when(F.isnull("user_id"), title_hash).otherwise(
        F.pmod(title_hash, num_buckets)
    )


def _build_rankings(transitions: DataFrame, seen: DataFrame) -> DataFrame:
    """Compute `score` and rank (`place`) in each title's neighbour `ranking` and the global one.

    Repeated transitions count once per viewer.
    """
    share = F.count("*") / max(seen.count(), 1)
    titles = seen.groupBy("content_id").agg(share.alias("popularity"))
    pair_counts = (
        transitions.filter("source <> target")
        .selectExpr("stack(2, source, target, target, source) AS (title, content_id)")
        .groupBy("title", "content_id")
        .count()
    )
    totals = pair_counts.groupBy("title").agg(
        (F.sum("count") + SHRINKAGE).alias("total")
    )
    neighbours = lookup(
        lookup(pair_counts, totals, ["title"]), titles, ["content_id"]
    ).selectExpr(
        "array(title) AS ranking", "content_id", "popularity + count / total AS score"
    )
    scores = neighbours.union(titles.selectExpr("array()", "content_id", "popularity"))
    with_sort_key = scores.withColumn("shortfall", -F.col("score"))
    return with_row_number(
        with_sort_key, ["ranking"], ["shortfall", "content_id"], "place"
    )
