"""Tests comparing time-bucketed operators with plain Python references near bucket boundaries."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.operators import ordered
from footfall.operators.joins import join_dimension
from tests.builders import at, frame
from tests.compare import assert_rows_equal, rows

SCHEMA = "key string, time timestamp, value bigint"


def make_random_points(seed: int) -> list[tuple]:
    """Generate distinct rows before and after the epoch, with about a third on one hot key."""
    choose = random.Random(seed).choice
    buckets = [-500, -2, -1, 0, 1, 2, 3, 40]
    offsets_us = [-60_000_000, -1, 0, 1, 59_999_999]
    return sorted(
        {
            (
                choose("aabcde"),
                at("1970-01-01")
                + choose(buckets) * ordered.BUCKET_WIDTH
                + timedelta(microseconds=choose(offsets_us)),
                choose([-3, 1, 2]),
            )
            for _ in range(150)
        }
    )


def test_adjacent_rows_are_found_across_buckets(spark):
    data = make_random_points(1)
    actual_df = ordered.with_adjacent_rows(
        frame(spark, data, SCHEMA), ["key"], ["time", "value"], ["value"]
    )
    padded = [(None, None, None), *data, (None, None, None)]
    assert_rows_equal(
        actual_df.select(
            "key",
            "time",
            "value",
            F.col("previous.value").alias("p"),
            F.col("next.value").alias("n"),
        ),
        [
            (
                *row,
                *(
                    other[2] if other[0] == row[0] else None
                    for other in (prev_row, next_row)
                ),
            )
            for prev_row, row, next_row in zip(padded, padded[1:], padded[2:])
        ],
    )


@pytest.mark.parametrize(
    ("running", "fold"),
    [(ordered.with_running_sum, sum), (ordered.with_running_max, max)],
)
def test_running_aggregates_span_buckets_and_include_ties(spark, running, fold):
    data = make_random_points(2)
    assert_rows_equal(
        running(frame(spark, data, SCHEMA), ["key"], "time", F.col("value"), "so_far"),
        [
            (key, time, value, fold(v for k, t, v in data if k == key and t <= time))
            for key, time, value in data
        ],
    )


@pytest.mark.parametrize("span", [timedelta(minutes=1), 2 * ordered.BUCKET_WIDTH])
def test_forward_rolling_sum_excludes_window_end(spark, span):
    data = list({row[:2]: row for row in make_random_points(3)}.values())
    assert_rows_equal(
        ordered.with_forward_rolling_sum(
            frame(spark, data, SCHEMA), ["key"], "time", "value", span, "ahead"
        ),
        [
            (
                key,
                time,
                value,
                sum(v for k, t, v in data if k == key and time <= t < time + span),
            )
            for key, time, value in data
        ],
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_matches_nearest_row_within_tolerance(spark, forward, inclusive):
    left_rows = make_random_points(4) * 2
    right_rows = make_random_points(5)[::2]
    tolerance = 2 * ordered.BUCKET_WIDTH

    def find_nearest_match(key, time) -> tuple:
        gaps = [
            ((t - time) if forward else (time - t), t, v)
            for k, t, v in right_rows
            if k == key
        ]
        min_gap = timedelta(microseconds=0 if inclusive else 1)
        return min(
            (gap for gap in gaps if min_gap <= gap[0] <= tolerance), default=(None,) * 3
        )[1:]

    actual_df = ordered.as_of_join(
        frame(spark, left_rows, SCHEMA),
        frame(spark, right_rows, SCHEMA),
        ["key"],
        "time",
        tolerance,
        forward,
        inclusive,
    )
    assert_rows_equal(
        actual_df.select("key", F.col("time").alias("own"), "match.*"),
        [(key, time, *find_nearest_match(key, time)) for key, time, _ in left_rows],
    )


def test_ranks_and_medians_are_exact(spark):
    choose = random.Random(6).choice
    values = [-(10**12), -2, 0, 0, 1, 10**6, 10**6 + 1, 10**12]
    data = [(choose("aabcde"), choose(values)) for _ in range(101)]
    values_df = frame(
        spark, [*data, ("a", None), ("z", None)], "key string, value bigint"
    )
    groups = {key: sorted(v for k, v in data if k == key) for key, _ in data}
    assert_rows_equal(
        ordered.rank_values(values_df, ["key"], "value"),
        [
            (k, v, groups[k].count(v), groups[k].index(v), len(groups[k]))
            for k, v in set(data)
        ],
    )
    assert_rows_equal(
        ordered.compute_exact_medians(values_df, ["key"], "value"),
        [(key, float(statistics.median(group))) for key, group in groups.items()],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_dimension_join_matches_plain_join(spark, join_strategy, how):
    keys = ["hot"] * 9 + [None] * 5 + ["orphan", "cold", "cold"]
    fact_df = frame(
        spark, [(key, n % 2) for n, key in enumerate(keys)], "key string, n int"
    )
    dim_df = frame(
        spark,
        [("hot", 1), ("cold", None), ("unused", 3), (None, 4)],
        "key string, label int",
    )
    assert rows(join_dimension(fact_df, dim_df, "key", how)) == rows(
        fact_df.join(dim_df, "key", how)
    )
