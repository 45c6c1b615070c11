"""Tests for visit and event validation and rejection reasons. All malformed input is synthetic."""

import json

import pytest

from footfall import schemas
from footfall.operators import routing
from footfall.operators.decoding import decode_messages, decode_push_requests
from footfall.operators.parsing import parse_visits
from tests.builders import (
    at,
    cart_add,
    envelope,
    event,
    frame,
    item,
    compute_session_key,
    make_lines_df,
    page_view,
    purchase,
    to_text,
    visit,
    omit_fields,
)
from tests.compare import records, rows

VALID_VISIT_JSON = to_text(visit())

VISIT_CASES = {
    "valid": (VALID_VISIT_JSON, None),
    "padded": (f" \t{VALID_VISIT_JSON} ", None),
    "extra name": (visit(client={"build": 1}), None),
    "empty user": (visit(user_id=""), None),
    "unknown device": (visit(device_type="tv"), None),
    "null location": (visit(geolocation=None), None),
    "no events": (visit(events=[]), None),
    "blank": ("", "malformed_json"),
    "cut": (VALID_VISIT_JSON[:-1], "malformed_json"),
    "null": ("null", "malformed_json"),
    "in a list": (f"[{VALID_VISIT_JSON}]", "malformed_json"),
    "in a string": (json.dumps(VALID_VISIT_JSON), "malformed_json"),
    "trailing text": (f"{VALID_VISIT_JSON} junk", "malformed_json"),
    "glued": (VALID_VISIT_JSON * 2, "malformed_json"),
    "two with a comma": (f"{VALID_VISIT_JSON},{VALID_VISIT_JSON}", "malformed_json"),
    "closes a list": (f"{VALID_VISIT_JSON},0]", "malformed_json"),
    "single quotes": ("{'session_id': 'a'}", "malformed_json"),
    "not a number": (VALID_VISIT_JSON.replace("699.99", "NaN"), "malformed_json"),
    "empty object": ("{}", "missing_field"),
    "no user": (omit_fields(visit(), "user_id"), "missing_field"),
    "no location": (omit_fields(visit(), "geolocation"), "missing_field"),
    "no event list": (omit_fields(visit(), "events"), "missing_field"),
    "name in another case": (
        VALID_VISIT_JSON.replace("user_agent", "User_Agent"),
        "missing_field",
    ),
    "missing before bad key": (
        omit_fields(visit(user_id=None), "events"),
        "missing_field",
    ),
    "null user": (visit(user_id=None), "bad_key_field"),
    "numeric user": (visit(user_id=5678), "bad_key_field"),
    "bad key before bad events": (visit(user_id=None, events=None), "bad_key_field"),
    "null events": (visit(events=None), "bad_events"),
    "text for events": (visit(events="[]"), "bad_events"),
    "object for events": (visit(events={}), "bad_events"),
}

EVENT_CASES = {
    "null time": (page_view(None), None),
    "null values": (cart_add(price=None, quantity=None), None),
    "whole price": (cart_add(price=7), None),
    "largest quantity": (cart_add(quantity=2**63 - 1), None),
    "odd items": (purchase(items=[7, None, {"price": "x"}]), None),
    "foreign field misfits": (
        event("page_view", None, page_url="", referrer_url="", price="x"),
        None,
    ),
    "number": (5, "missing_field"),
    "null": (None, "missing_field"),
    "no wrapper": (page_view()["event"], "missing_field"),
    "no time": (
        {"event": omit_fields(page_view()["event"], "timestamp")},
        "missing_field",
    ),
    "no referrer": (event("page_view", None, page_url="/"), "missing_field"),
    "null details": (
        {"event": {**page_view()["event"], "details": None}},
        "missing_field",
    ),
    "unknown without details": (
        {"event": {"event_type": "x", "timestamp": None}},
        "missing_field",
    ),
    "missing before bad": (event("page_view", "nope", page_url="/"), "missing_field"),
    "unknown": (event("signup", "nope"), "unknown_event_type"),
    "null type": (event(None, None), "unknown_event_type"),
    "type in another case": (event("Page_View", None), "unknown_event_type"),
    "word for time": (page_view("nope"), "bad_value"),
    "bare year": (page_view("2024"), "bad_value"),
    "no such day": (page_view("2023-02-29T00:00:00"), "bad_value"),
    "seven digits": (page_view("2024-01-01T00:00:00.1234567"), "bad_value"),
    "padded time": (page_view("2024-01-01T00:00:00\n"), "bad_value"),
    "epoch": (page_view(1746000000), "bad_value"),
    "quoted price": (cart_add(price="1.5"), "bad_value"),
    "fractional quantity": (cart_add(quantity=2.7), "bad_value"),
    "boolean quantity": (cart_add(quantity=True), "bad_value"),
    "huge quantity": (cart_add(quantity=2**63), "bad_value"),
    "text for items": (purchase(items="none"), "bad_value"),
}


def test_visit_gets_first_applicable_rejection_reason(spark):
    lines = [to_text(raw_visit) for raw_visit, _ in VISIT_CASES.values()]
    actual = rows(
        parse_visits(make_lines_df(spark, *lines)).select(
            "line_no", "reason", "payload"
        )
    )
    assert {case: row[1] for case, row in zip(VISIT_CASES, actual)} == {
        case: reason for case, (_, reason) in VISIT_CASES.items()
    }
    assert all(
        payload == (line if reason else None)
        for line, (_, reason, payload) in zip(lines, actual)
    )


def test_events_are_validated_independently(spark):
    raw_events = [raw_event for raw_event, _ in EVENT_CASES.values()]
    visits_df = parse_visits(make_lines_df(spark, visit(events=raw_events)))
    rejects = {
        row["event_index"]: row for row in records(routing.dead_letters(visits_df))
    }
    assert {
        case: rejects.get(n, {}).get("reason") for n, case in enumerate(EVENT_CASES)
    } == {case: reason for case, (_, reason) in EVENT_CASES.items()}
    assert all(
        json.loads(row["payload"]) == raw_events[n] for n, row in rejects.items()
    )
    session_count, *event_counts = (
        df.count() for df in routing.build_star_rows(visits_df).values()
    )
    assert (session_count, sum(event_counts) + len(rejects)) == (1, len(raw_events))


def test_valid_visit_preserves_input_values(spark):
    star_tables = routing.build_star_rows(parse_visits(make_lines_df(spark, visit())))
    key = compute_session_key(visit())
    assert {name: rows(df) for name, df in star_tables.items()} == {
        "sessions": [(key, "SID-1234", "UID-5678", "agent/1", "48.85,2.35", "desktop")],
        "pageview_events": [
            (key, at("2024-07-31T23:58:50"), "https://shop.example/", None),
            (
                key,
                at("2024-07-31T23:59:20.123456"),
                "https://shop.example/products",
                "",
            ),
        ],
        "addtocart_events": [
            (
                key,
                at("2024-07-31T23:59:50"),
                "P-13",
                '32" Screen',
                "peripherals",
                6,
                699.99,
            )
        ],
        "purchase_events": [
            (
                key,
                at("2024-08-01T00:00:20"),
                "ORD-1",
                "USD",
                4199.9400000000005,
                [item()],
            )
        ],
    }


def test_rejected_visit_yields_one_dead_letter_and_no_star_rows(spark):
    visits_df = parse_visits(
        make_lines_df(spark, visit(user_id=None, events=[page_view(), 5]))
    )
    assert [df.count() for df in routing.build_star_rows(visits_df).values()] == [
        0,
        0,
        0,
        0,
    ]
    assert rows(routing.dead_letters(visits_df).select("level", "session_key")) == [
        ("session", None)
    ]


def test_lake_accepts_any_json_object_and_nulls_only_incompatible_values(spark):
    raw_visit = {
        "session_id": 7,
        "user_id": 97.0,
        "device_type": True,
        "geolocation": {"lat": 1},
        "events": [
            5,
            cart_add("nope", price="1.5", quantity=2),
            purchase(items=[7, item(8, "x", 1.5)]),
        ],
    }
    [lake_row] = records(
        routing.build_lake_rows(
            parse_visits(make_lines_df(spark, raw_visit, "[]", "{"))
        )
    )
    assert [lake_row[name] for name in schemas.SESSION_FIELDS] == [
        "7",
        "97.0",
        "true",
        None,
        None,
    ]
    invalid_event, cart_event, purchase_event = (
        element and element["event"] for element in lake_row["events"]
    )
    assert invalid_event is None
    assert (cart_event["timestamp"], cart_event["details"]["price"]) == (None, None)
    assert cart_event["details"]["quantity"] == 2
    assert purchase_event["details"]["items"] == [None, item("8", None, None)]


def test_undecodable_messages_preserve_raw_bytes(spark):
    messages = [
        (1, at("2024-01-01"), VALID_VISIT_JSON.encode()),
        (2, at("2024-01-01"), b"\xff"),
    ]
    visits_df = parse_visits(decode_messages(frame(spark, messages, schemas.MESSAGE)))
    assert rows(visits_df.select("message_id", "reason", "payload")) == [
        (1, None, None),
        (2, "bad_encoding", "/w=="),
    ]


@pytest.mark.parametrize(
    ("body", "line"),
    [
        (envelope("{}"), "{}"),
        ('{"message": {"data": "e3\\r\\n 0="}}', "{}"),
        ('{"message": {"data": ""}}', ""),
        ('{"message": {"data": "e30"}}', None),
        ('{"message": {"data": "!!!!"}}', None),
        ('{"message": {"data": "/w=="}}', None),
        ('{"message": {"data": 1234}}', None),
        ('{"message": "e30="}', None),
        (envelope("{}") + " junk", None),
    ],
)
def test_envelope_requires_padded_base64_encoded_utf8(spark, body, line):
    requests_df = frame(spark, [(1, at("2024-01-01"), body)], schemas.PUSH_REQUEST)
    decoded_df = decode_push_requests(requests_df).select("line", "undecoded")
    assert rows(decoded_df) == [(line, body if line is None else None)]
