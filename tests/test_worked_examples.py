"""Query tests on small synthetic datasets, with expected results computed by hand without SQL."""

from datetime import date

import pytest

from footfall.plans import audience, quality, sales, streams
from tests.builders import (
    at,
    to_bytes,
    cart_add,
    item,
    page_view,
    purchase,
    visit,
    write_dataset,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


def session(session_key: str, user_id: str, device_type: str = "desktop") -> dict:
    return {
        "session_key": session_key,
        "session_id": "s",
        "user_id": user_id,
        "device_type": device_type,
    }


def order(
    session_key: str, ts: str | None, amount: float | None = None, items=None
) -> dict:
    return {
        "session_key": session_key,
        "timestamp": ts and at(ts),
        "amount": amount,
        "items": items,
    }


def view(session_key: str, ts: str, referrer: str | None = None) -> tuple:
    return session_key, at(ts), "/", referrer


def test_rfm_scores_customers_by_relative_rank(run):
    orders = [
        order("a", "2025-01-01", 10.005),
        *[order("b", "2025-02-01", 5.0)] * 2,
        order("b", "2025-03-01", 5.01),
        order("c", "2025-03-01"),
        order("c", "2025-04-14", 99.0),
        order("no session", "2025-03-01", 99.0),
    ]
    assert_rows_equal(
        run(
            audience.customer_rfm,
            dw_sessions=[session(k, k) for k in "abc"],
            dw_purchases=orders,
        ),
        [
            ("a", at("2025-01-01"), 1, 10.01, 1, 1, 2),
            ("b", at("2025-03-01"), 2, 10.01, 2, 4, 2),
            ("c", at("2025-03-01"), 1, 0.0, 2, 1, 1),
        ],
    )


def test_attributes_purchase_to_last_external_referrer_across_sessions_within_7_days(
    run,
):
    views = [
        view("phone", "2025-03-01", "https://old.example/"),
        view("phone", "2025-03-02", "https://Z.example/"),
        view("phone", "2025-03-02", "https://Mail.example/"),
        view("desk", "2025-03-03", "https://shop.example/cart"),
    ]
    orders = [
        order("desk", "2025-03-01", 1.0),
        order("desk", "2025-03-09", 2.0),
        order("desk", "2025-03-09T00:00:00.000001", 4.0),
        order("desk", None, 8.0),
    ]
    sessions = [session("phone", "u"), session("desk", "u")]
    tables = {"dw_sessions": sessions, "dw_pageviews": views, "dw_purchases": orders}
    assert_rows_equal(
        run(sales.purchase_attribution, **tables),
        [("old.example", 1, 1.0), ("mail.example", 1, 2.0), ("(direct)", 2, 12.0)],
    )


def test_cohort_weeks_start_on_monday(run):
    active_days = {
        "a": ["03-02", "03-03", "03-04"],
        "b": ["02-24", "03-17"],
        "c": ["03-03"],
    }
    views = [
        view(key, f"2025-{day}") for key, days in active_days.items() for day in days
    ]
    sessions = [session(key, key) for key in active_days]
    week_1 = date(2025, 2, 24)
    week_2 = date(2025, 3, 3)
    assert_rows_equal(
        run(audience.cohort_retention, dw_sessions=sessions, dw_pageviews=views),
        [
            (week_1, 0, 2, 1.0),
            (week_1, 1, 1, 0.5),
            (week_1, 3, 1, 0.5),
            (week_2, 0, 1, 1.0),
        ],
    )


def test_sales_cube_distinguishes_null_device_from_all_devices_total(run):
    orders = [
        order(
            "a",
            "2025-01-05",
            items=[item(price=1.005, quantity=2), item(quantity=None), None],
        ),
        order("no session", "2025-01-06", items=[item(price=3.0, quantity=1)]),
    ]
    cube_df = run(
        sales.sales_cube, dw_sessions=[session("a", "u", "mobile")], dw_purchases=orders
    )
    assert cube_df.count() == 12
    assert_rows_equal(
        cube_df.filter("all_months AND all_categories").drop(
            "all_months", "all_categories"
        ),
        [
            (False, None, "mobile", None, 2, 2.02, 1),
            (False, None, None, None, 1, 3.0, 1),
            (True, None, None, None, 3, 5.02, 2),
        ],
    )


def test_large_amounts_do_not_overflow_aggregation_or_audit(run):
    orders = [order("a", None, 3e26, [item(price=1.5e26, quantity=2)])]
    assert_rows_equal(
        run(sales.sales_by_category, dw_purchases=orders), [("peripherals", 2, 3e26)]
    )
    assert_rows_equal(
        run(quality.purchase_amount_audit, dw_purchases=orders).select("status"),
        [("ok",)],
    )


def test_user_history_uses_prior_completed_visits_in_30_day_lookback(run):
    def make_visit(start: str, end: str, amount: float | None = None) -> dict:
        last_event = purchase(at(end), amount=amount) if amount else page_view(at(end))
        return {"user_id": "u", "events": [page_view(at(start)), last_event]}

    base_ts = "2025-01-01T10:00"
    cutoff_ts = "2025-01-31T10:00"
    past_cutoff_ts = f"{cutoff_ts}:00.000001"
    visits = [
        *[make_visit("2025-01-01", base_ts, 2.675)] * 2,
        *(make_visit(t, t) for t in (base_ts, cutoff_ts, past_cutoff_ts)),
    ]
    assert_rows_equal(
        run(audience.user_history_features, lake_visits=visits).drop("user_id"),
        [
            (at("2025-01-01"), 0, 0, 0, 0.0, None, None),
            (at(base_ts), 0, 0, 0, 0.0, None, None),
            (at(cutoff_ts), 2, 3, 1, 2.68, at(base_ts), at(base_ts)),
            (at(past_cutoff_ts), 1, 2, 0, 0.0, at(cutoff_ts), at(base_ts)),
        ],
    )


def test_schema_census_handles_deep_nesting_and_counts_each_line_once_per_path(run):
    json_strings = [
        '{"a.b": 1, "a": {"b": 2.5}}',
        '{"d":' + "[" * 900 + "true" + "]" * 900 + "}",
        "[{}]",
    ]
    lines = [("f.jsonl", n, text) for n, text in enumerate(json_strings)]
    assert_rows_equal(
        run(quality.visit_schema_census, visit_lines=lines).filter(
            "json_type != 'array'"
        ),
        [
            ("a", "object", 1, 1, "f.jsonl"),
            ("a.b", "number", 2, 1, "f.jsonl"),
            ("d" + "[]" * 900, "boolean", 1, 1, "f.jsonl"),
        ],
    )


def message(sequence_number: int, time_of_day: str, *events) -> tuple:
    return (
        sequence_number,
        at(f"2025-06-01T{time_of_day}"),
        to_bytes(visit(events=list(events))),
    )


def test_cart_recovery_requires_later_purchase_within_two_hours(run):
    def make_purchase(product_id: str) -> dict:
        return purchase(items=[item(product_id)])

    messages = [
        *[
            message(
                1,
                "10:00",
                *(cart_add(product_id=p) for p in "aabcd"),
                make_purchase("d"),
            )
        ]
        * 2,
        message(2, "10:00", make_purchase("a")),
        message(3, "12:00", make_purchase("b")),
        message(4, "12:00:01", make_purchase("c")),
    ]
    recovery_df = run(streams.stream_cart_recovery, topic_messages=messages)
    assert_rows_equal(
        recovery_df.select("product_id", "recovered_at"),
        [("a", None), ("b", at("2025-06-01T12:00")), ("c", None)],
    )


def test_traffic_alert_requires_full_baseline_20_views_and_over_3x_mean(run):
    view_counts = {"10:00": 100, "10:29": 100, "10:30": 20, "10:31": 20, "12:00": 19}
    messages = [
        message(n, t, *[page_view()] * count)
        for n, (t, count) in enumerate(view_counts.items())
    ]
    alerts_df = run(streams.stream_traffic_alerts, topic_messages=messages)
    assert_rows_equal(alerts_df, [(at("2025-06-01T10:32"), 20, 4.0)])
