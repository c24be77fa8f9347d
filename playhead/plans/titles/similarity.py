"""Title similarity based on audience overlap."""

from pyspark.sql import DataFrame, SparkSession

from playhead.operators.dedup import unique_plays
from playhead.operators.overlap import find_most_similar_sets
from playhead.sources.tables import read_table

MIN_SHARED_VIEWERS = 3
PARTNERS_PER_TITLE = 10


def co_viewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten most similar titles by Jaccard similarity of their audiences.

    The result is exact and includes every user, regardless of play count.
    """
    plays = unique_plays(
        read_table(spark, data_dir, "playback_events"), "content_id", "user_id"
    )
    audiences = plays.selectExpr("content_id AS name", "user_id AS member")
    return find_most_similar_sets(
        audiences, MIN_SHARED_VIEWERS, PARTNERS_PER_TITLE
    ).selectExpr(
        "name AS content_id",
        "other AS other_content_id",
        "rank",
        "shared AS shared_viewers",
        "similarity",
    )
