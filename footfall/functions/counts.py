"""Sums and counts that return 0 instead of null for empty or null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    return F.zeroifnull(F.sum(value))


def length_or_zero(array: Column | str) -> Column:
    return F.zeroifnull(F.array_size(array))


def sum_array(integers: Column) -> Column:
    """Sum the non-null integers in an array. The result is null only on 64-bit overflow."""
    zero = F.lit(0).cast("bigint")
    non_null_values = F.coalesce(F.array_compact(integers), F.array())
    return F.aggregate(non_null_values, zero, lambda acc, x: F.try_add(acc, x))
