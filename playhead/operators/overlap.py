"""Exact set similarity and overlap joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playhead.operators.joins import lookup, join_salted_by_column
from playhead.operators.ordering import top_n_per_group
from playhead.runtime import materialize, get_shuffle_partitions

TILE_SIZE = 500
MEMBERSHIPS_PER_TASK = 2_000

# A member of at least this many sets is heavy. The most frequent of those each get a bitmask bit.
HEAVY_MEMBER_THRESHOLD = 200
MASK_BITS = 63


def find_most_similar_sets(
    memberships: DataFrame,
    min_overlap: int,
    top_n: int,
    heavy_threshold: int = HEAVY_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return each set's `top_n` matches by Jaccard similarity with `min_overlap` or more in common.

    Output columns are `name`, `other`, `rank`, `shared` and `similarity`. Ties are broken by the
    smallest name.
    """
    pairs = generate_candidate_pairs(memberships, min_overlap, top_n, heavy_threshold)
    scored = pairs.filter(F.col("shared") >= min_overlap).selectExpr(
        "name", "other", "shared", "shared / (size + other_size - shared) AS similarity"
    )
    return top_n_per_group(scored, ["name"], [F.desc("similarity"), "other"], top_n)


def generate_candidate_pairs(
    memberships: DataFrame,
    min_overlap: int,
    top_n: int,
    heavy_threshold: int = HEAVY_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return candidate pairs with their exact overlap, including every set's `top_n` matches.

    Heavy members do not generate pairs; each set stores them in a bitmask. Matches that have the
    same mask and overlap a set only on heavy members differ only in size and name. So only a
    mask's leaders (its smallest sets) can rank in the `top_n` through heavy members alone.
    """
    members = materialize(memberships.select("name", "member").distinct())
    frequencies = materialize(members.groupBy("member").agg(F.count("*").alias("load")))
    heavy_members = frequencies.filter(F.col("load") >= heavy_threshold).orderBy(
        F.desc("load"), "member"
    )
    bit = F.lit(0).cast("long")
    for bit_index, row in enumerate(heavy_members.take(MASK_BITS)):
        bit = F.when(F.col("member") == row.member, 1 << bit_index).otherwise(bit)
    members_with_freq = lookup(members, frequencies.withColumn("bit", bit), ["member"])
    sets = materialize(
        members_with_freq.groupBy("name")
        .agg(F.count("*").alias("size"), F.bit_or("bit").alias("mask"))
        .filter(F.col("size") >= min_overlap)
        .withColumn("id", F.monotonically_increasing_id())
    )
    unmasked_members = lookup(
        members_with_freq.filter("bit = 0"), sets.select("name", "id"), ["name"]
    )
    cooccurrences = _count_pair_cooccurrences(
        unmasked_members, TILE_SIZE, _estimate_num_tasks(members)
    ).selectExpr("stack(2, id_a, id_b, id_b, id_a) AS (id, other_id)", "shared")
    pairs = (
        cooccurrences.union(_pair_with_mask_leaders(sets, min_overlap, top_n))
        .groupBy("id", "other_id")
        .agg(F.max("shared").alias("shared"))
    )
    other_sets = sets.toDF("other", "other_size", "other_mask", "other_id")
    enriched_pairs = lookup(lookup(pairs, sets, ["id"]), other_sets, ["other_id"])
    return enriched_pairs.withColumn(
        "shared", F.expr("shared + bit_count(mask & other_mask)")
    )


def _pair_with_mask_leaders(sets: DataFrame, min_overlap: int, top_n: int) -> DataFrame:
    """Pair each set with the smallest sets of every mask sharing at least `min_overlap` bits."""
    sets = sets.filter(F.bit_count("mask") >= min_overlap)
    bits = sets.selectExpr(
        "mask AS name", f"explode(sequence(0, {MASK_BITS - 1})) AS member"
    )
    mask_pairs = (
        find_overlapping_sets(bits.filter("getbit(name, member) = 1"), min_overlap)
        .selectExpr("stack(2, name_a, name_b, name_b, name_a) AS (mask, other_mask)")
        .union(sets.select("mask", "mask").distinct())
    )
    # Keep one extra leader, since a set may be a leader itself and self-pairs are dropped.
    leaders = top_n_per_group(sets, ["mask"], ["size", "name"], top_n + 1)
    candidates = mask_pairs.join(
        leaders.selectExpr("mask AS other_mask", "id AS other_id"), "other_mask"
    )
    pairs = join_salted_by_column(sets, candidates, ["mask"], "id")
    return pairs.filter("id <> other_id").selectExpr("id", "other_id", "0L AS shared")


def find_overlapping_sets(
    memberships: DataFrame, min_overlap: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs of sets sharing at least `min_overlap` members, which must be 2 or more.

    `memberships` has a set's `name` and a `member`, and may contain duplicates. Each pair is
    returned once, as `name_a`, `name_b`, `size_a`, `size_b` and `shared`.

    A member of n sets would generate n * n candidate pairs, so prefix filtering excludes each set's
    suffix: its `min_overlap - 1` most frequent members. A qualifying pair shares more members than
    that, so it is still generated; suffix members are then checked for candidate pairs only. A
    member of most sets, such as a shared guest account, is always in the suffix and adds no pairs.
    """
    if min_overlap < 2:
        raise ValueError("minimum must be at least 2")
    members = materialize(memberships.select("name", "member").distinct())
    frequencies = members.groupBy("member").agg(F.count("*").alias("load"))
    members_with_freq = lookup(members, frequencies, ["member"])
    sets = materialize(_summarize_sets(members_with_freq, min_overlap))
    prefix_members = lookup(
        members_with_freq, sets.select("name", "id", "bar"), ["name"]
    ).filter("struct(load, member) < bar")

    pairs = _count_pair_cooccurrences(
        prefix_members, tile_side, _estimate_num_tasks(members)
    )
    for side in "ab":
        aliased_sets = sets.toDF(*(f"{column}_{side}" for column in sets.columns))
        pairs = pairs.join(aliased_sets, f"id_{side}")

    # Shared members below the lower of the two prefix cutoffs (`bar`) are already counted. Any
    # other shared member is in the suffix (`held`) of the set with that cutoff.
    pairs = pairs.selectExpr(
        "name_a",
        "name_b",
        "size_a",
        "size_b",
        "shared",
        "if(bar_a <= bar_b, held_a, held_b) AS held",
        "if(bar_a <= bar_b, name_b, name_a) AS other",
    )
    suffix_memberships = lookup(
        members, sets.selectExpr("explode(held) AS member").distinct(), ["member"]
    )
    for index in range(min_overlap - 1):
        in_other_set = (F.col("name") == F.col("other")) & (
            F.col("member") == F.get("held", index)
        )
        pairs = (
            pairs.join(suffix_memberships, in_other_set, "left")
            .withColumn("shared", F.col("shared") + F.isnotnull("name").cast("int"))
            .drop("name", "member")
        )
    return pairs.filter(F.col("shared") >= min_overlap).drop("held", "other")


def _estimate_num_tasks(members: DataFrame) -> int:
    """Size tasks by row count rather than bytes, as pair generation is costly for small inputs."""
    num_tasks = members.count() // MEMBERSHIPS_PER_TASK + 1
    return min(num_tasks, get_shuffle_partitions(members.sparkSession))


def _summarize_sets(members_with_freq: DataFrame, min_overlap: int) -> DataFrame:
    """Return each large enough set's `size`, `id`, suffix (`held`) and prefix cutoff (`bar`)."""
    sizes = (
        members_with_freq.groupBy("name")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_overlap)
    )
    suffixes = (
        top_n_per_group(
            members_with_freq,
            ["name"],
            [F.desc("load"), F.desc("member")],
            min_overlap - 1,
        )
        .groupBy("name")
        .agg(
            F.collect_list("member").alias("held"),
            F.min(F.struct("load", "member")).alias("bar"),
        )
    )
    return sizes.join(suffixes, "name").withColumn(
        "id", F.monotonically_increasing_id()
    )


def _count_pair_cooccurrences(
    memberships: DataFrame, tile_side: int, num_tasks: int
) -> DataFrame:
    """Count the members that each pair of sets shares in `memberships`.

    A member's sets are hashed into bands of about `tile_side`, and each pair of bands forms a tile.
    This keeps collected lists short and distributes a frequent member's work over many tasks.
    """
    num_bands = F.ceil(F.col("load") / tile_side)
    tile_keys = ("member", "low", "high")
    tiles = (
        memberships.withColumn("band", F.pmod(F.xxhash64("id"), num_bands))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), num_bands - 1)))
        .withColumns(
            {"low": F.least("band", "facing"), "high": F.greatest("band", "facing")}
        )
        .repartition(num_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(id) FILTER (WHERE band = low)").alias("x"),
            F.expr("collect_list(id) FILTER (WHERE band = high)").alias("y"),
        )
    )
    return (
        tiles.withColumn("x", F.explode("x"))
        .withColumn("y", F.explode("y"))
        .filter("low < high OR x < y")
        .groupBy(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"))
        .agg(F.count("*").alias("shared"))
    )
