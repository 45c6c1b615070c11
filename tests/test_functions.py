from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from footfall.functions import keys, money, times, web
from tests.builders import at, frame, compute_session_key
from tests.compare import rows


def assert_maps(spark, column_fn, input_type: str, cases: dict) -> None:
    input_df = frame(spark, list(enumerate(cases)), f"n int, value {input_type}")
    outputs = [
        value for _, value in rows(input_df.select("n", column_fn(F.col("value"))))
    ]
    assert dict(zip(cases, outputs)) == cases


def test_cents_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        699.99 * 6: "4199.94",
        1e-7: "0",
    }
    expected_cents = {
        amount: {"exact": Decimal(text), "excess": 0} for amount, text in cases.items()
    }
    assert_maps(spark, money.cents, "double", expected_cents)
    assert_maps(
        spark, money.rounded, "double", {x: float(text) for x, text in cases.items()}
    )


def test_line_value_preserves_amounts_on_decimal_overflow(spark):
    parts_by_price = {1e200: (0, 1e200 * 2**62), 1e25: (0, 1e25 * 2**62), None: (0, 0)}
    parts_by_price[0.01] = Decimal(2**62) / 100, 0
    cases = {
        price: {"exact": exact, "excess": excess}
        for price, (exact, excess) in parts_by_price.items()
    }
    assert_maps(
        spark, lambda price: money.line_value(price, F.lit(2**62)), "double", cases
    )


def test_extracts_host_from_url(spark):
    cases = {
        "https://Mail.Example:8443/inbox": "mail.example",
        " http://a.example?next=http://b.example": "a.example",
        "x://a#b": "a",
        "file:///tmp?u=http://b.example": None,
        "shop.example/": None,
        "": None,
        None: None,
    }
    assert_maps(spark, web.host, "string", cases)


def test_extracts_browser_and_major_version(spark):
    assert_maps(
        spark, web.browser, "string", {"A b/1/2": "A b", "/9": "", "plain": None}
    )
    assert_maps(
        spark,
        web.major_version,
        "string",
        {"A/052.1": "052", "A/v7 B/8": None, "7": None},
    )


def test_grid_cell_parses_coordinates_without_precision_loss(spark):
    cases = {
        "-0.5,0.5": [-1, 0],
        " 90.00 , -180 ": [90, -180],
        "-0.0,007": [0, 7],
        "89.99999999999999999999,-1.00000000000000000001": [89, -2],
        **dict.fromkeys(
            [
                "90.00000000000000000001,0",
                "0,181",
                "1.,2",
                "+1,2",
                "1e1,2",
                "1,2\n",
                "NaN,NaN",
                None,
            ],
            [None, None],
        ),
    }
    assert_maps(
        spark,
        lambda location: F.array(*web.grid_cell(location).values()),
        "string",
        cases,
    )


def test_periods_use_utc_before_and_after_epoch(spark):
    pre_epoch = at("1969-12-31T23:59:59.999999")
    post_epoch = at("2025-03-01T00:00:00")
    assert_maps(
        spark,
        times.day_of,
        "timestamp",
        {pre_epoch: pre_epoch.date(), post_epoch: post_epoch.date(), None: None},
    )
    assert_maps(spark, times.week_of, "timestamp", {post_epoch: date(2025, 2, 24)})
    assert_maps(
        spark,
        times.month_of,
        "timestamp",
        {pre_epoch: "1969-12", post_epoch: "2025-03"},
    )
    assert_maps(
        spark,
        lambda t: times.period_label(t, "hour"),
        "timestamp",
        {pre_epoch: "1969-12-31T23"},
    )
    window_starts = {pre_epoch: at("1969-12-31T23:55:00"), post_epoch: post_epoch}
    assert_maps(
        spark,
        lambda t: times.window_start(t, timedelta(minutes=5)),
        "timestamp",
        window_starts,
    )


def test_session_key_is_null_when_user_id_is_null(spark):
    valid_session = {"session_id": "é", "user_id": "", "device_type": "a:b"}
    sessions_df = frame(
        spark,
        [valid_session, {**valid_session, "user_id": None}],
        "session_id string, user_id string, device_type string",
    )
    assert rows(sessions_df.select(keys.session_key(), keys.session_key("sha1"))) == [
        (
            compute_session_key(valid_session),
            compute_session_key(valid_session, "sha1"),
        ),
        (None, None),
    ]
