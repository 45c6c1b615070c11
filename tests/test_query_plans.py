"""Check physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from footfall.jobs import dashboard
from footfall.plans import journeys, lake, quality, routing, sales, star, traffic
from footfall.runtime import settings
from footfall.sources import datasets as sources


@pytest.fixture
def plan_of(spark, datasets, capsys):
    def explain(query) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            query(spark, datasets["sf0.001"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan: str) -> set[str]:
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    return set(re.findall(r"(\w+):(?!struct|array)", read_schemas))


def test_lake_queries_prune_unused_nested_columns(plan_of):
    assert columns_read(plan_of(traffic.visits_by_page)) == {"event_type", "page_url"}
    assert columns_read(plan_of(traffic.peak_concurrent_visits)) == {"timestamp"}
    assert columns_read(plan_of(lake.elt_pageview_events)).isdisjoint(
        {"user_agent", "product_name"}
    )


def test_abandoned_carts_reads_only_product_id_from_items(plan_of):
    assert set(re.findall("items:(.*)>", plan_of(sales.abandoned_carts))) == {
        "array<struct<product_id:string>>"
    }


def test_as_of_join_scans_each_side_once(spark, datasets, capsys):
    result = sales.abandoned_carts(spark, datasets["sf0.001"])
    result.collect()
    result.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 2


def test_slice_events_pushes_down_date_filter_to_every_event_scan(plan_of):
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan_of(star.slice_events))
    assert len(pushed_filters) == 3 and all(
        "GreaterThanOrEqual(timestamp" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [routing.sessions, routing.pageview_events, routing.purchase_events]
)
def test_routing_parses_each_line_once_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [quality.visit_schema_census, journeys.products_bought_together]
)
def test_nested_field_traversal_and_wide_baskets_avoid_python_udfs(plan_of, query):
    assert not re.search("Python|Pandas|Arrow", plan_of(query))


@pytest.mark.parametrize("join_strategy", ["shuffle"], indirect=True)
def test_large_dimension_join_scans_fact_table_once(plan_of, join_strategy):
    assert plan_of(star.events_with_sessions).count("dw_pageviews") == 1


def test_dashboard_scans_page_views_once_for_devices_and_once_for_other_charts(plan_of):
    plan = plan_of(
        lambda spark, data_dir: dashboard.build_charts(sources.star(spark, data_dir))
    )
    assert plan.count("dw_pageviews") == 2
