"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playhead.functions.times import MINUTE, periods_since_epoch
from playhead.runtime import materialize, collect_scalar

BROADCAST_BYTES = 64 << 20
TARGET_ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 100_000
NUM_SALTS = 1024


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join facts to a dimension that has one row per key. `how` is "inner" or "left".

    The dimension's size is measured first. If it fits in `broadcast_bytes` it is broadcast;
    otherwise a shuffle join is used with the hot keys salted.
    """
    dimension = materialize(dimension)
    size_bytes = (
        collect_scalar(dimension, F.sum(F.octet_length(F.to_json(F.struct("*"))))) or 0
    )
    if size_bytes <= broadcast_bytes:
        return facts.join(F.broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = TARGET_ROWS_PER_SALT,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key's facts into groups of about `rows_per_salt` rows.

    Only the `MAX_SALTED_KEYS` most frequent keys are salted, which bounds the broadcast size. Any
    other key holds less than `1 / MAX_SALTED_KEYS` of the facts and is joined unsalted.

    Facts are salted by input partition id, so a group may be as large as an input partition. This
    distributes identical rows, reads no extra columns, and is stable across task retries.

    Spark sizes join tasks by their input. Set `num_partitions` if the output is much larger.
    """
    hot_keys = F.broadcast(
        facts.groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, F.xxhash64(*keys) == F.col("_key"), "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = add_salt(facts, F.pmod(F.spark_partition_id(), num_salts))
    replicated_dim = add_salt(dimension, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    if num_partitions:
        salted_facts, replicated_dim = (
            df.repartition(num_partitions, *keys, "_salt")
            for df in (salted_facts, replicated_dim)
        )
    return salted_facts.join(replicated_dim, [*keys, "_salt"], how).drop("_salt")


def hash_salt(*columns: str) -> Column:
    """Hash `columns` to a uniformly distributed salt in the range [0, `NUM_SALTS`)."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS))


def join_salted_by_column(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting each key over up to `NUM_SALTS` tasks by column `salt_by`.

    Use this when the dimension grows with the facts. A dimension row is replicated only to the
    salts present in its facts, so a rare key needs one copy. `facts` is read twice.
    """
    salted_facts = facts.withColumn("_salt", hash_salt(salt_by))
    salts_per_key = salted_facts.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt")
    )
    return _join_on_salts(
        salted_facts, dimension.join(salts_per_key, list(keys)), keys, how
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task.

    `df` is read twice and salted as in `join_salted_by_column`. Rows with a null key are dropped.
    """
    salted = df.withColumn("_salt", hash_salt(salt_by))
    agg_exprs = (total.alias(name) for name, total in totals.items())
    groups = salted.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    return _join_on_salts(salted, groups, keys, "inner")


def _join_on_salts(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated_groups = groups.withColumn("_salt", F.explode("_salt"))
    return df.join(replicated_groups, [*keys, "_salt"], how).drop("_salt")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, key: str, narrow: bool = True
) -> DataFrame:
    """Return the rows of a deduplicated batch whose key is not in the existing table.

    If the table is bucketed by the key, only the batch is shuffled. With `narrow`, a semi join
    first limits the existing keys to those in the batch, since an anti join alone would sort all
    of them even for a tiny batch. This computes the batch twice and only helps if its keys are
    broadcast, so disable `narrow` for a batch that is known to be too large to broadcast.
    """
    existing_keys = existing.select(key)
    if narrow:
        existing_keys = existing_keys.join(batch.select(key), key, "left_semi")
    return batch.join(existing_keys, key, "left_anti")


def join_minutes_to_periods(
    minutes: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    minute_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range join each minute to overlapping periods with the same key. Period ends are inclusive.

    Joining on the key alone would compare all of a key's minutes with all of its periods. Instead,
    each period is assigned to at most two bins, with a bin size close to its length (16, 256,
    4096... minutes), and each minute probes one bin for every bin size that its key uses.
    """
    start_index = periods_since_epoch(start_col, MINUTE)
    end_index = periods_since_epoch(end_col, MINUTE)
    minute_index = periods_since_epoch(minute_col, MINUTE)

    def to_bin(index: Column) -> Column:
        return F.floor(index / F.pow(16, "_grid"))

    sized_periods = periods.filter(start_index <= end_index).withColumn(
        "_grid", F.length(F.hex(end_index - start_index))
    )
    bin_levels = sized_periods.groupBy(*keys).agg(F.collect_set("_grid").alias("_grid"))
    probes = (
        minutes.join(bin_levels, list(keys))
        .withColumn("_grid", F.explode("_grid"))
        .withColumn("_cell", to_bin(minute_index))
    )
    binned_periods = sized_periods.withColumn(
        "_cell", F.explode(F.sequence(to_bin(start_index), to_bin(end_index)))
    )
    pairs = probes.join(binned_periods, [*keys, "_grid", "_cell"])
    return pairs.filter(minute_index.between(start_index, end_index)).drop(
        "_grid", "_cell"
    )
