"""Cluster viewers by the genre distribution of their plays."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.models.training import index_values, map_to_vector
from playhead.operators.catalog import plays_with_genre
from playhead.operators.joins import lookup
from playhead.runtime import materialize
from playhead.sources.tables import read_catalog, read_table

SEGMENTS = 8


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's segment and the distance from their genre shares to its centroid."""
    events = read_table(spark, data_dir, "playback_events")
    plays = plays_with_genre(events, read_catalog(spark, data_dir, "genre"))
    genre_counts = materialize(plays.groupBy("user_id", "genre").count())
    clustered = genre_counts.join(_cluster(genre_counts), "user_id")
    shares = materialize(clustered.withColumn("share", F.col("count") / F.col("plays")))
    # Sparse squared distance: the centroid's squared norm, corrected for each genre played.
    share, mean = F.col("share"), F.col("mean")
    squared_distance = F.max("norm") + F.sum(share * (share - 2 * mean))
    return (
        lookup(shares, _segment_means(shares), ["segment", "genre"])
        .groupBy("user_id", "plays", "segment")
        .agg(F.sqrt(F.greatest(squared_distance, F.lit(0))).alias("distance"))
    )


def _cluster(genre_counts: DataFrame) -> DataFrame:
    """Return each viewer's total `plays` and k-means `segment`."""
    genre_index = index_values(genre_counts, "genre")
    if not (num_genres := genre_index.count()):
        return genre_counts.selectExpr("user_id", "count AS plays", "0 AS segment")
    counts_by_index = F.map_from_entries(F.collect_list(F.struct("axis", "count")))
    profiles = materialize(
        lookup(genre_counts, genre_index, ["genre"])
        .groupBy("user_id")
        .agg(F.sum("count").alias("plays"), counts_by_index.alias("counts"))
        .withColumn(
            "shares", F.transform_values("counts", lambda _, n: n / F.col("plays"))
        )
        .select(
            "user_id", "plays", map_to_vector("shares", num_genres).alias("features")
        )
    )
    model = KMeans(k=SEGMENTS, predictionCol="segment", seed=0, tol=1e-3).fit(profiles)
    return model.transform(profiles).drop("features")


def _segment_means(shares: DataFrame) -> DataFrame:
    """Compute each segment's centroid (`mean` share per genre) and its squared L2 `norm`."""
    genre_totals = shares.groupBy("segment", "genre").agg(F.sum("share").alias("total"))
    # Each viewer's shares sum to 1, so a segment's shares sum to its viewer count.
    segments = genre_totals.groupBy("segment").agg(
        F.sum("total").alias("viewers"), F.sum(F.col("total") ** 2).alias("squares")
    )
    return genre_totals.join(segments, "segment").selectExpr(
        "segment",
        "genre",
        "total / viewers AS mean",
        "squares / pow(viewers, 2) AS norm",
    )
