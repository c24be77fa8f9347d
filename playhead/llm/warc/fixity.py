"""Merkle trees over WARC archives, used to verify replicas and locate mismatched records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playhead.llm.warc.files import hash_records
from playhead.operators.joins import lookup
from playhead.runtime import resolve_output_dir, collect_scalar, spill, write_parquet

# A node at depth d is keyed by the first d of these columns. Shards group files by name hash,
# sections and blocks are offset ranges, and the leaves are the records that start in a block.
PATH = ("shard", "file", "section", "block", "offset")

SHARDS = 1024
BLOCK_BYTES = 256 << 10
BLOCKS_PER_SECTION = 256


class MerkleTree:
    """A persisted Merkle tree of one replica, reusable for later audits of any replica."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def build(
        cls,
        records: DataFrame,
        folder: str | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> "MerkleTree":
        """Build and persist a tree from the output of `hash_records`.

        A node's digest covers the sorted keys and digests of its children. Only trees with the
        same `block_bytes` can be compared.
        """
        tree = cls(
            records.sparkSession, resolve_output_dir(records.sparkSession, folder)
        )
        key_columns = {
            "shard": F.pmod(F.xxhash64("file"), F.lit(SHARDS)),
            "section": F.floor(F.col("offset") / (block_bytes * BLOCKS_PER_SECTION)),
            "block": F.floor(F.col("offset") / block_bytes),
        }
        write_parquet(records.withColumns(key_columns), tree._path(len(PATH)))
        for depth in reversed(range(len(PATH))):
            children = F.sort_array(F.collect_list(F.struct(PATH[depth], "digest")))
            digest = F.sha2(F.to_json(children), 256).alias("digest")
            nodes = tree.level(depth + 1).groupBy(*PATH[:depth]).agg(digest)
            write_parquet(nodes, tree._path(depth))
        return tree

    def root(self) -> str:
        """Return the root digest, which covers the whole replica."""
        return collect_scalar(self.level(0), F.col("digest"))

    def level(self, depth: int) -> DataFrame:
        """Read the nodes at `depth`, with their key columns and `digest`."""
        return self.spark.read.parquet(self._path(depth))

    def _path(self, depth: int) -> str:
        return f"{self.folder}/depth-{depth}"


def audit_replica(spark: SparkSession, trusted: str, replica: str) -> DataFrame:
    """Compare two folders of WARC files and return the replica's faults. See `locate_faults`."""
    trees = (
        MerkleTree.build(hash_records(spark, folder)) for folder in (trusted, replica)
    )
    return locate_faults(*trees)


def locate_faults(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Classify the records that differ between a replica and the trusted tree.

    Returns `file`, `offset`, `length`, `url`, `fault`, `expected_sha256`, `found_sha256` and
    `moved_to`, with no rows if the roots match. A record is `altered` if a different record starts
    at its offset, `missing` if none does, `moved` if it is intact elsewhere in the same file, and
    `unexpected` if it exists only in the replica. A record with an unreadable header is reported as
    missing, and its bytes count towards the preceding record, which is reported as altered.
    """
    expected, actual = (
        spill(records) for records in find_mismatched_records(trusted, replica)
    )
    location_keys = ["file", "offset"]
    content_keys = ["file", "digest"]
    actual_offsets = actual.groupBy(content_keys).agg(F.min("offset").alias("moved_to"))
    removed = expected.join(actual_offsets, content_keys, "left").alias("lost")
    added = actual.join(
        expected.select(content_keys).distinct(), content_keys, "left_anti"
    ).alias("new")
    digest_exprs = ("digest AS expected_sha256", "digest AS found_sha256")
    moved = removed.filter("moved_to IS NOT NULL").selectExpr(
        *location_keys, "length", "url", "'moved' AS fault", *digest_exprs, "moved_to"
    )
    corrupted = (
        removed.filter("moved_to IS NULL")
        .join(added, location_keys, "full")
        .select(
            *location_keys,
            F.coalesce("lost.length", "new.length"),
            F.coalesce("lost.url", "new.url"),
            F.when(F.isnull("new.digest"), "missing")
            .when(F.isnull("lost.digest"), "unexpected")
            .otherwise("altered"),
            "lost.digest",
            "new.digest",
            "moved_to",
        )
    )
    return moved.union(corrupted)


def find_mismatched_records(
    trusted: MerkleTree, replica: MerkleTree
) -> list[DataFrame]:
    """Return each tree's records that have no match at the same offset in the other tree.

    Traverses the trees top-down, comparing only the children of mismatched nodes.
    """
    trees = (trusted, replica)
    if trusted.root() == replica.root():
        return [tree.level(len(PATH)).filter(F.lit(False)) for tree in trees]

    mismatched_keys = _differing(*(tree.level(1) for tree in trees), 1)
    for depth in range(2, len(PATH) + 1):
        children = [
            lookup(tree.level(depth), mismatched_keys, PATH[: depth - 1])
            for tree in trees
        ]
        mismatched_keys = _differing(*children, depth)
    return [
        records.join(mismatched_keys, list(PATH), "left_semi") for records in children
    ]


def _differing(ours: DataFrame, theirs: DataFrame, depth: int) -> DataFrame:
    """Return the keys of nodes that exist on only one side or whose digests differ."""
    digests_match = (F.count("*") == 2) & (F.min("digest") == F.max("digest"))
    nodes = (
        ours.unionByName(theirs)
        .groupBy(*PATH[:depth])
        .agg(digests_match.alias("agree"))
    )
    return spill(nodes.filter("NOT agree").drop("agree"))
