"""Fuzz tests that compare reject reasons for mutated JSON with a pure Python reference."""

import json
import random
import re
from datetime import datetime

import pytest

from footfall import schemas
from footfall.operators.parsing import parse_sessions, parse_visits
from tests.builders import make_lines_df, to_text, visit
from tests.compare import rows

FUZZ_FRAGMENTS = [
    *'{}[]",:\\ \t-+.019eEé\x00\u00a0/',
    "",
    "null",
    "true",
    "[]",
    "{}",
    "-0",
    "2e3",
    '"7"',
]
JSON_VALUE_PATTERN = re.compile(r'(?<=: )("(\\.|[^"])*"|[\w.]+)')
TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"


def make_mutated_texts(count: int) -> list[str]:
    rng, text = random.Random(0), to_text(visit())
    spans = [match.span() for match in JSON_VALUE_PATTERN.finditer(text)] * 20
    spans += [
        (offset, offset + width) for offset in range(len(text)) for width in (0, 1)
    ]
    return [
        text[:a] + rng.choice(FUZZ_FRAGMENTS) + text[b:]
        for a, b in rng.choices(spans, k=count)
    ]


def is_time(value) -> bool:
    try:
        return bool(
            re.fullmatch(TIME, value, re.ASCII) and datetime.fromisoformat(value)
        )
    except (TypeError, ValueError):
        return False


FIELD_VALIDATORS = {
    "timestamp": is_time,
    "price": lambda value: type(value) in (int, float),
    "amount": lambda value: type(value) in (int, float),
    "quantity": lambda value: type(value) is int,
    "items": lambda value: type(value) is list,
}


def holds(value, required_keys) -> bool:
    return isinstance(value, dict) and value.keys() >= set(required_keys)


def visit_reason(text: str) -> str | None:
    try:
        payload = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not holds(payload, schemas.VISIT.names):
        return "missing_field"
    if not all(isinstance(payload[name], str) for name in schemas.KEY_FIELDS):
        return "bad_key_field"
    return None if isinstance(payload["events"], list) else "bad_events"


def event_reason(element) -> str | None:
    event = element["event"] if holds(element, ["event"]) else None
    if not holds(event, schemas.EVENT.names):
        return "missing_field"
    required = schemas.REQUIRED_DETAILS.get(str(event["event_type"]))
    if required is None:
        return "unknown_event_type"
    if not holds(event["details"], required):
        return "missing_field"
    values = {
        "timestamp": event["timestamp"],
        **{name: event["details"][name] for name in required},
    }
    is_valid = all(
        validator(values[name])
        for name, validator in FIELD_VALIDATORS.items()
        if values.get(name) is not None
    )
    return None if is_valid else "bad_value"


@pytest.mark.parametrize("details", [schemas.DETAILS.names, ()])
def test_reject_reasons_match_reference_regardless_of_selected_details(spark, details):
    texts = make_mutated_texts(10_000)
    visits = parse_visits(make_lines_df(spark, *texts), details)
    actual = rows(
        visits.selectExpr("line_no", "reason", "events.reason AS event_reasons")
    )
    for text, (_, reason, event_reasons) in zip(texts, actual, strict=True):
        assert reason == visit_reason(text), text
        if reason is None:
            assert event_reasons == list(
                map(event_reason, json.loads(text)["events"])
            ), text


def test_session_reject_reasons_match_reference_without_parsing_events(spark):
    texts = make_mutated_texts(3_000)
    actual = rows(
        parse_sessions(make_lines_df(spark, *texts)).select("line_no", "reason")
    )
    assert [reason for _, reason in actual] == list(map(visit_reason, texts))
