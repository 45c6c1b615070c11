"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of the non-null values.

    Values are hashed first because ``hll_sketch_agg`` ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), HLL_PRECISION
    )


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate function: return the union of the sketches."""
    return F.hll_union_agg(sketch)


def estimate_distinct(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(sketch)
