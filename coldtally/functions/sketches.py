"""Mergeable sketches for approximate distinct counts.

A theta sketch retains the smallest hashes, so its estimate depends only on the set of values,
not on ordering, duplicates or partitioning. Counts are exact for small sets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Log2 of the number of hashes retained per sketch: at most 64 KB, with a standard error of 1.1%.
LG_CONFIG_K = 13


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into a theta sketch."""
    return F.theta_sketch_agg(value, LG_CONFIG_K)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge the sketches in a group and estimate the distinct count of their union."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, LG_CONFIG_K))
