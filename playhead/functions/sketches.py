"""Bounded-size, mergeable sketches for approximate distinct counts of ids.

Ids are hashed first because Spark's sketches ignore empty strings, which are valid ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^12 buckets, for a standard error of about 1.6%.
HLL_BITS = 12

# 2^14 samples, for a standard error of about 0.8% of the union size.
THETA_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a mergeable HyperLogLog sketch for approximate distinct counts."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_BITS)


def set_sketch(column: str) -> Column:
    """Aggregate a column into a Theta sketch, which supports both union and intersection."""
    return F.theta_sketch_agg(F.xxhash64(column), THETA_BITS)


def union_size(left: str, right: str) -> Column:
    """Estimate the union cardinality of two Theta sketches."""
    return F.theta_sketch_estimate(F.theta_union(left, right, THETA_BITS))


def intersection_size(left: str, right: str) -> Column:
    """Estimate the intersection cardinality of two Theta sketches, capped at the union estimate."""
    estimate = F.theta_sketch_estimate(F.theta_intersection(left, right))
    return F.least(estimate, union_size(left, right))
