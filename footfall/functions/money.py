"""Exact monetary arithmetic. Input doubles are summed as decimals and cast back at the end.

A money struct represents an amount as the sum of two fields. ``exact`` is a decimal and almost
always holds the full amount. Amounts of 27 digits or more have no cent precision and do not fit a
decimal that can be summed safely, so they are stored as a double in ``excess``. No amount is ever
dropped from a sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten digits below Spark's maximum decimal precision, so that sums do not overflow.
_AMOUNT_TYPE = "decimal(28,2)"
_SUM_TYPE = "decimal(37,2)"


def cents(amount: Column) -> Column:
    """Convert ``amount`` to a money struct rounded to two decimal places.

    Its shortest decimal representation is rounded half away from zero. Null is treated as 0.
    """
    return _split_amount(amount.try_cast(_AMOUNT_TYPE), amount)


def rounded(amount: Column) -> Column:
    """Round ``amount`` like :func:`cents`, but return a double."""
    return F.round(amount, 2)


def line_value(price: Column, quantity: Column) -> Column:
    """Return price (rounded to cents) times quantity as a money struct, or 0 if either is null."""
    exact = F.try_multiply(price.try_cast(_AMOUNT_TYPE), quantity).try_cast(
        _AMOUNT_TYPE
    )
    return _split_amount(exact, rounded(price) * quantity)


def sum_array(values: Column) -> Column:
    """Sum an array of money structs. A null array sums to 0."""

    def add(acc: Column, value: Column) -> Column:
        exact = (acc["exact"] + value["exact"]).cast(_SUM_TYPE)
        return from_parts(exact, acc["excess"] + value["excess"])

    zero = from_parts(F.lit(0).cast(_SUM_TYPE), F.lit(0.0))
    return F.coalesce(F.aggregate(values, zero, add), zero)


def subtotal(value: Column | str) -> Column:
    """Aggregate function: sum a money column into a money struct that can be re-aggregated."""
    value = F.col(value) if isinstance(value, str) else value
    return from_parts(F.sum(value["exact"]), F.sum(value["excess"]))


def total(value: Column | str) -> Column:
    """Aggregate function: sum a money column into a double, returning 0 for empty input."""
    return F.coalesce(as_double(subtotal(value)), F.lit(0.0))


def as_double(value: Column) -> Column:
    return value["exact"].cast("double") + value["excess"]


def from_parts(exact: Column, excess: Column) -> Column:
    return F.struct(exact.alias("exact"), excess.alias("excess"))


def _split_amount(exact: Column, amount: Column) -> Column:
    excess = F.coalesce(F.when(exact.isNull(), amount), F.lit(0.0))
    return from_parts(F.coalesce(exact, F.lit(0).cast(_AMOUNT_TYPE)), excess)
