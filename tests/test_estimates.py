"""Tests that compare approximate aggregations with exact results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from footfall.plans import estimates, sql, streams
from footfall.reports.estimates import (
    audience_overlap,
    daily_user_summaries,
    unique_users,
)
from footfall.sources import datasets as sources
from tests.compare import rows, run_duckdb_query

parametrize_datasets = pytest.mark.parametrize("dataset", ["awkward", "sf0.1", "empty"])

USER_VIEWS_SQL = f"""WITH {sql.UNIQUE_SESSIONS}
FROM dw_pageviews JOIN unique_sessions USING (session_key) WHERE timestamp IS NOT NULL"""


def assert_last_column_is_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.03
    )


@parametrize_datasets
def test_approx_unique_users(spark, datasets, dataset):
    _, expected = run_duckdb_query(
        f"""SELECT grain, strftime(timestamp, pattern), count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
            unnest(['%Y-%m-%d', '%Y-%m', 'all']) AS pattern FROM ({USER_VIEWS_SQL})) GROUP BY ALL""",
        datasets[dataset],
    )
    assert_last_column_is_close(
        rows(estimates.approx_unique_users(spark, datasets[dataset])), expected
    )


def test_daily_summaries_support_arbitrary_date_ranges(spark, datasets):
    summaries_df = daily_user_summaries(sources.star(spark, datasets["sf0.1"]))
    result_df = unique_users(summaries_df, date(2025, 2, 20), date(2025, 3, 10)).filter(
        "grain = 'all'"
    )
    _, expected = run_duckdb_query(
        f"""SELECT 'all', 'all', count(*), count(DISTINCT user_id) FROM ({USER_VIEWS_SQL})
        WHERE timestamp::DATE BETWEEN '2025-02-20' AND '2025-03-10'""",
        datasets["sf0.1"],
    )
    assert_last_column_is_close(rows(result_df), expected)


@parametrize_datasets
def test_stream_approx_active_users(spark, datasets, dataset):
    _, expected = run_duckdb_query(
        f"""WITH {sql.VALIDATED_MESSAGES}
        SELECT window_end, count(*), count(DISTINCT user_id) FROM (
            SELECT user_id, {sql.window_end("publish_time", 300)}
                + to_minutes(unnest(range(0, 30, 5))) AS window_end FROM valid_visits
        ) GROUP BY ALL""",
        datasets[dataset],
    )
    assert_last_column_is_close(
        rows(streams.stream_approx_active_users(spark, datasets[dataset])), expected
    )


@parametrize_datasets
def test_approx_time_on_page(spark, datasets, dataset):
    _, expected = run_duckdb_query(
        f"""WITH {sql.VIEW_SEQUENCE}
        SELECT page_url, list(stay) FROM view_sequence WHERE stay IS NOT NULL GROUP BY ALL""",
        datasets[dataset],
    )
    actual = rows(estimates.approx_time_on_page(spark, datasets[dataset]))
    assert [row[:2] for row in actual] == [
        (url, len(durations)) for url, durations in expected
    ]
    for (_, _, *quantiles), (_, durations) in zip(actual, expected):
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in durations
            assert (
                sum(duration < quantile for duration in durations) / len(durations)
                <= probability + 0.005
            )
            assert (
                sum(duration <= quantile for duration in durations) / len(durations)
                >= probability - 0.005
            )


@parametrize_datasets
def test_audience_overlap_is_exact_within_sketch_capacity(spark, datasets, dataset):
    _, audiences = run_duckdb_query(
        """SELECT page_url, list(DISTINCT session_key) FROM dw_pageviews WHERE page_url IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20""",
        datasets[dataset],
    )
    assert rows(estimates.approx_audience_overlap(spark, datasets[dataset])) == [
        (
            url_a,
            url_b,
            len({*sessions_a, *sessions_b}),
            len({*sessions_a} & {*sessions_b}),
        )
        for url_a, sessions_a in audiences
        for url_b, sessions_b in audiences
        if url_a < url_b
    ]


def test_large_audience_overlap_is_within_sketch_error_bounds(spark):
    def make_pageviews(url: str, start: int, end: int):
        keys_df = spark.range(start, end).select(
            F.col("id").cast("string").alias("session_key")
        )
        return keys_df.withColumn("page_url", F.lit(url))

    [(_, _, union_size, intersection_size)] = rows(
        audience_overlap(
            make_pageviews("a", 0, 600_000).union(make_pageviews("b", 400_000, 10**6))
        )
    )
    assert union_size == pytest.approx(10**6, rel=0.02)
    assert intersection_size == pytest.approx(200_000, abs=10_000)
