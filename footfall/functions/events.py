"""Expressions over a visit's nested ``events`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.counts import length_or_zero
from footfall.functions.web import traffic_source
from footfall.schemas import DETAILS, PAGE_VIEW

# Field paths within an ``events`` element. Only parsed visits have ``reason`` and ``payload``.
_FIELD_PATHS = {
    "event_type": "event.event_type",
    "timestamp": "event.timestamp",
    **{name: f"event.details.{name}" for name in DETAILS.names},
    "reason": "reason",
    "payload": "payload",
}


def event_values(name: str) -> Column:
    """Extract one field from every event as an array, preserving order."""
    return F.col(f"events.{_FIELD_PATHS[name]}")


def event_fields(*names: str) -> Column:
    """Project the events to an array of flat structs with the given fields.

    Exploding ``events`` directly makes a Parquet scan read every nested column. Zipping the
    required fields first enables nested column pruning.
    """
    return F.arrays_zip(
        *[event_values(name).alias(name) for name in dict.fromkeys(names)]
    )


def events_of_type(event_type: str, *names: str) -> Column:
    """Return the given fields for events of ``event_type``, preserving order."""
    return F.filter(
        event_fields("event_type", *names), lambda e: e["event_type"] == event_type
    )


def valid_events_of_type(event_type: str, *names: str) -> Column:
    """Like :func:`events_of_type`, but exclude rejected events. Requires a parsed visit."""
    return F.filter(
        events_of_type(event_type, "reason", *names), lambda e: e["reason"].isNull()
    )


def count_events(event_type: str) -> Column:
    """Count events of ``event_type``, returning 0 for a null array."""
    return length_or_zero(
        F.filter(event_values("event_type"), lambda x: x == event_type)
    )


def count_valid_events(event_type: str) -> Column:
    """Like :func:`count_events`, but exclude rejected events. Requires a parsed visit."""
    return length_or_zero(valid_events_of_type(event_type))


def first_time() -> Column:
    """Return the earliest event timestamp. Clients may send events out of order."""
    return F.array_min(event_values("timestamp"))


def last_time() -> Column:
    """Return the latest event timestamp."""
    return F.array_max(event_values("timestamp"))


def visit_source() -> Column:
    """Derive the traffic source from the referrer of the first page view in array order."""
    return traffic_source(
        F.get(events_of_type(PAGE_VIEW, "referrer_url"), 0)["referrer_url"]
    )
