"""Let bindings (local variables) for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or filters. Aggregating an empty
    array passes the initial value directly to the finish function without duplicating either.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))
