"""Message parsing helpers for the streaming outputs. They also work on batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from footfall.functions import json_values as js
from footfall.functions.counts import length_or_zero
from footfall.functions.encoding import decode_utf8
from footfall.functions.events import count_valid_events
from footfall.operators import routing
from footfall.operators.decoding import decode_messages
from footfall.operators.parsing import is_valid, parse_visits
from footfall.operators.star import COUNT_NAMES
from footfall.schemas import PAGE_VIEW, make_struct

_EVENT_TYPES_SCHEMA = make_struct(
    events=ArrayType(make_struct(event=make_struct(event_type=BinaryType())))
)


def parse_messages(messages: DataFrame, *detail_fields: str) -> DataFrame:
    """Parse each message into a visit, keeping only the event details in ``detail_fields``."""
    return parse_visits(decode_messages(messages), detail_fields)


def valid_events(
    messages: DataFrame, event_type: str, *detail_fields: str
) -> DataFrame:
    """Return one row per valid event of a type, with its message columns and ``detail_fields``."""
    return routing.valid_events(
        parse_messages(messages, *detail_fields), event_type, *detail_fields
    )


def valid_visits(messages: DataFrame, *detail_fields: str) -> DataFrame:
    """Return valid visits with counts of valid ``page_views``, ``cart_adds`` and ``purchases``."""
    counts = {
        name: count_valid_events(event_type) for event_type, name in COUNT_NAMES.items()
    }
    return (
        parse_messages(messages, *detail_fields).filter(is_valid()).withColumns(counts)
    )


def raw_page_view_count() -> Column:
    """Count the events in a message's ``data`` whose declared type is page view.

    Only event types are extracted and nothing is validated, so monitoring still sees the traffic
    when clients send malformed events.
    """
    event_types = js.json_object(decode_utf8(F.col("data")), _EVENT_TYPES_SCHEMA)[
        "events"
    ]["event"]["event_type"]
    return length_or_zero(
        F.filter(event_types, lambda event_type: event_type == PAGE_VIEW.encode())
    )


def explode_raw_page_views(messages: DataFrame) -> DataFrame:
    """Return one row per unvalidated page view, with its message ID and publish time."""
    event_type = F.explode(F.array_repeat(F.lit(PAGE_VIEW), raw_page_view_count()))
    return messages.select("message_id", "publish_time", event_type.alias("event_type"))
