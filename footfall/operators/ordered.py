"""Skew-resistant implementations of order-dependent operators.

A window partitioned only by key sorts all rows of a hot key in a single task, or the whole table
if there is no key. These operators split each key into time or value buckets. One window runs
within each bucket, and a second window over one or two rows per bucket propagates results across
bucket boundaries. Results are exact for any bucket width, and the size of the second window
depends on the time range rather than the data volume.

Keys and timestamps must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.times import micros

BUCKET_WIDTH = timedelta(minutes=15)

# Without a key, rows are partitioned by time alone, so traffic spikes need narrower buckets.
_UNKEYED_BUCKET_WIDTH = timedelta(minutes=1)

# Values are bucketed on a log scale, with each bucket about 0.1% wider than the previous one.
_VALUE_BUCKETS_PER_LOG_UNIT = 1_000

_MAX_TIME_MICROS = 2**63 - 1


class _RunningAggregate(NamedTuple):
    """A running aggregate. ``combine`` merges the prior buckets' result with the current one's."""

    name: str
    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def with_adjacent_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of ``value_cols`` within each key, or null.

    ``order_cols`` must start with a timestamp column and uniquely order the rows of each key.
    """

    def build_lag_lead(window: WindowSpec) -> dict[str, Column]:
        values = F.struct(*value_cols)
        return {
            "previous": F.lag(values).over(window),
            "next": F.lead(values).over(window),
        }

    bucket = _time_bucket(F.unix_micros(order_cols[0]))
    windowed = rows.withColumns(
        build_lag_lead(Window.partitionBy(*keys, bucket).orderBy(*order_cols))
    )
    # A window over just the first and last row of each bucket finds the missing neighbours.
    is_boundary = F.col("previous").isNull() | F.col("next").isNull()
    cross_bucket_cols = build_lag_lead(Window.partitionBy(*keys).orderBy(*order_cols))
    boundary_rows = windowed.filter(is_boundary).withColumns(
        {
            name: F.coalesce(name, neighbour)
            for name, neighbour in cross_bucket_cols.items()
        }
    )
    return windowed.filter(~is_boundary).unionByName(boundary_rows)


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], time: str, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per key, up to and including each row's ``time``."""
    return with_running_aggregates(rows, keys, time, sums={name: value})


def with_running_max(
    rows: DataFrame, keys: Sequence[str], time: str, value: Column, name: str
) -> DataFrame:
    """Add the running max of non-null ``value`` per key, up to and including each row's time."""
    return with_running_aggregates(rows, keys, time, maxima={name: value})


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add several running ``sums`` and ``maxima``, keyed by output name, using shared shuffles."""
    specs = [
        *(
            _RunningAggregate(name, value, F.sum, _combine_sums)
            for name, value in (sums or {}).items()
        ),
        *(
            _RunningAggregate(name, value, F.max, F.greatest)
            for name, value in (maxima or {}).items()
        ),
    ]
    return _compute_running_aggregates(rows, keys, F.unix_micros(time), *specs)


def with_places(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreakers: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add a 0-based row number per key, ordered by ``time`` (nulls last), then ``tiebreakers``."""
    partition_cols = [*keys, "_slice"]
    bucket = F.coalesce(_time_bucket(F.unix_micros(time)), F.lit(_MAX_TIME_MICROS))
    bucketed = rows.withColumn("_slice", bucket)
    prior_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, prior_count.alias("_before"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(time, *tiebreakers)
        )
        - 1
    )
    row_index = (F.col("_before") + index_in_bucket).alias(name)
    return bucketed.join(offsets, partition_cols).select(*rows.columns, row_index)


def with_forward_rolling_sum(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    duration: timedelta,
    name: str,
) -> DataFrame:
    """Add the sum of ``value`` per key over each row's interval ``[time, time + duration)``.

    Rows must be unique by key and time. Spark recomputes a sliding frame for every row, which is
    quadratic during traffic spikes. Instead, each value is added to a running sum at
    ``time - duration`` and subtracted at ``time``, which takes a single sort.
    """
    exit_time = F.unix_micros(time)
    entry_time = exit_time - micros(duration)
    exit_bucket, entry_bucket = (
        _time_bucket(t, max(BUCKET_WIDTH, duration)) for t in (exit_time, entry_time)
    )
    exit_delta = F.struct(exit_bucket, exit_time, F.lit(-1))
    entry_deltas = [
        F.struct(bucket, entry_time, F.lit(1)) for bucket in (exit_bucket, entry_bucket)
    ]
    deltas = F.when(exit_bucket == entry_bucket, F.array(exit_delta, entry_deltas[0]))
    deltas = deltas.otherwise(F.array(exit_delta, *entry_deltas))
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy("_at", "_sign")
    return (
        rows.select("*", F.inline(deltas).alias("_slice", "_at", "_sign"))
        .withColumn(
            name,
            F.sum(F.col("_sign") * F.col(value)).over(bucket_window) + F.col(value),
        )
        .filter(F.col("_sign") < 0)
        .select(*rows.columns, name)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    within: timedelta,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``match`` to each left row: the right row with the same key nearest in time, or null.

    Searches backward, or ``forward``, with a tolerance of ``within``. Equal timestamps match if
    ``inclusive``. ``match`` is a struct of the right row's time and its other non-key columns,
    and ties resolve to the smallest struct. Each left row is paired with at most one right row.
    """
    position = F.unix_micros(time) * (-1 if forward else 1)
    right_struct = F.struct(
        time, *[name for name in right.columns if name not in (*keys, time)]
    )
    # Negating the position sorts the nearest preceding row first, so a running minimum finds it.
    sort_key = F.struct((-position).alias("minus_position"), right_struct.alias("mark"))
    effective_from = position + (0 if inclusive else 1)
    deduped_right = right.groupBy(*keys, effective_from.alias("_at")).agg(
        F.min(sort_key).alias("_mark")
    )
    timeline = left.withColumn("_at", position).unionByName(
        deduped_right, allowMissingColumns=True
    )
    nearest = F.col("_nearest")
    within_tolerance = F.col("_at") + nearest["minus_position"] <= micros(within)
    return (
        _compute_running_aggregates(
            timeline,
            keys,
            F.col("_at"),
            _RunningAggregate("_nearest", F.col("_mark"), F.min, F.least),
        )
        .filter(F.col("_mark").isNull())
        .select(*left.columns, F.when(within_tolerance, nearest["mark"]).alias("match"))
    )


def rank_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank the numeric column ``value``, returning one row per key and distinct non-null value.

    Within each key, ``ties`` counts the rows with that value, ``below`` the rows with a smaller
    value, and ``total`` all rows with a non-null value.
    """
    numeric_value = F.col(value).cast("double")
    signed_log = F.signum(numeric_value) * F.log1p(F.abs(numeric_value))
    counts = (
        rows.filter(numeric_value.isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("ties"))
        .withColumn("_slice", F.floor(signed_log * _VALUE_BUCKETS_PER_LOG_UNIT))
    )
    key_window = Window.partitionBy(*keys)
    offsets = (
        counts.groupBy(*keys, "_slice")
        .agg(F.sum("ties").alias("size"))
        .select(
            *keys,
            "_slice",
            (F.sum("size").over(key_window.orderBy("_slice")) - F.col("size")).alias(
                "_before"
            ),
            F.sum("size").over(key_window).alias("total"),
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    )
    count_below = F.col("_before") + running_count - F.col("ties")
    return counts.join(offsets, [*keys, "_slice"]).select(
        *keys, value, "ties", count_below.alias("below"), "total"
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate the output of :func:`rank_values` to the value at the 0-based ``rank``."""
    contains_rank = (F.col("below") <= rank) & (rank < F.col("below") + F.col("ties"))
    return F.max(F.when(contains_rank, F.col(value)))


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the ``median`` of each key with non-null values, without buffering them in memory."""
    median_rank = (F.col("total") - 1) / 2
    lower = value_at_rank(value, F.floor(median_rank))
    upper = value_at_rank(value, F.ceil(median_rank))
    median = ((lower + upper) / 2).alias("median")
    return rank_values(rows, keys, value).groupBy(*keys).agg(median)


def _compute_running_aggregates(
    rows: DataFrame, keys: Sequence[str], position: Column, *specs: _RunningAggregate
) -> DataFrame:
    partition_cols = [*keys, "_slice"]
    bucketed = rows.withColumn(
        "_slice",
        _time_bucket(position, BUCKET_WIDTH if keys else _UNKEYED_BUCKET_WIDTH),
    )
    # Spark would infer these filters on only one side of the join, preventing shuffle reuse.
    for column in partition_cols:
        bucketed = bucketed.filter(F.col(column).isNotNull())
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_specs = {f"_before_{spec.name}": spec for spec in specs}
    prior_aggregates = (
        bucketed.groupBy(*partition_cols)
        .agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in prior_specs.items()
            ]
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(prior_window)
                for name, spec in prior_specs.items()
            }
        )
        .dropna(how="all", subset=list(prior_specs))
    )
    bucket_window = Window.partitionBy(*partition_cols).orderBy(position)
    result_cols = [
        spec.combine(F.col(name), spec.aggregate(spec.value).over(bucket_window)).alias(
            spec.name
        )
        for name, spec in prior_specs.items()
    ]
    return bucketed.join(prior_aggregates, partition_cols, "left").select(
        *rows.columns, *result_cols
    )


def _combine_sums(before: Column, own: Column) -> Column:
    return F.zeroifnull(before) + own


def _time_bucket(position: Column, width: timedelta = BUCKET_WIDTH) -> Column:
    return position - F.pmod(position, F.lit(micros(width)))
