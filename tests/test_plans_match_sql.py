"""Compare each built-in query that has a SQL equivalent with that SQL's result in DuckDB."""

import inspect
import json

import pytest

from footfall.cli.reporting import get_builtin_queries
from footfall.plans import routing, traffic
from tests.compare import assert_query_matches_sql, rows, run_duckdb_query

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in get_builtin_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    and query is not routing.invalid_events
}
DATASETS = ["awkward", "sf0.01", "empty"]

# Queries that choose between a broadcast join and a shuffle join based on input size.
SIZE_DEPENDENT_QUERIES = [
    "conversion_funnel",
    "events_with_sessions",
    "page_transitions",
    "products_bought_together",
    "purchase_attribution",
    "slice_events",
    "suspected_bot_sessions",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, datasets, name):
    assert_query_matches_sql(
        spark, *QUERIES_WITH_SQL[name], [datasets[dataset] for dataset in DATASETS]
    )


@pytest.mark.parametrize("join_strategy", ["shuffle"], indirect=True)
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_when_too_large_to_broadcast(
    spark, datasets, name, join_strategy
):
    assert_query_matches_sql(spark, *QUERIES_WITH_SQL[name], [datasets["awkward"]])


@pytest.mark.parametrize("dataset", DATASETS)
def test_rejected_events_match_sql_as_parsed_json(spark, datasets, dataset):
    def parse_json_column(records):
        return [(*row[:-1], json.loads(row[-1])) for row in records]

    columns, expected = run_duckdb_query(routing.INVALID_EVENTS_SQL, datasets[dataset])
    rejected = routing.invalid_events(spark, datasets[dataset])
    assert rejected.columns == columns
    assert parse_json_column(rows(rejected)) == parse_json_column(expected)


def test_visits_by_page_sorts_by_visits_descending(spark, datasets):
    actual = [
        tuple(row)
        for row in traffic.visits_by_page(spark, datasets["sf0.001"]).collect()
    ]
    assert actual == sorted(actual, key=lambda row: (-row[1], row[0] is None, row[0]))
