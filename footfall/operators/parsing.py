"""Parse raw visit JSON once and validate every visit and event.

No rows are dropped or shuffled, so batch and streaming jobs share this code. A field counts as
present even if its value is null, and each record gets the first reject reason that applies.
"""

from collections.abc import Collection, Iterable
from functools import lru_cache, partial, reduce
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from footfall.functions import json_values as js
from footfall.functions.binding import let
from footfall.functions.keys import session_key
from footfall.schemas import (
    DETAILS,
    EVENT,
    INTEGER,
    KEY_FIELDS,
    REQUIRED_DETAILS,
    SESSION_FIELDS,
    STRING,
    TIME,
    make_struct,
)

# Reject reasons for visits.
BAD_ENCODING = "bad_encoding"
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_KEY_FIELD = "bad_key_field"
BAD_EVENTS = "bad_events"

# Reject reasons for events, checked after MISSING_FIELD.
UNKNOWN_EVENT_TYPE = "unknown_event_type"
BAD_VALUE = "bad_value"

_RAW_ELEMENT_SCHEMA = js.to_variant_schema(make_struct(event=EVENT))
_RAW_SESSION_FIELDS = dict.fromkeys(SESSION_FIELDS, VariantType())

# Casting to this type checks that a value is an array without inspecting its elements.
_GENERIC_ARRAY_TYPE = ArrayType(make_struct())


def parse_visits(lines: DataFrame, details: Iterable[str] = DETAILS.names) -> DataFrame:
    """Replace the ``line`` column with the parsed visit. Other columns pass through.

    A null line marks input that could not be decoded, and the optional ``undecoded`` column
    holds that input. The new columns are:

    * the lake columns, with null for any value that does not match its declared type;
    * ``reason`` and ``payload`` (the rejected text), both null for a valid visit;
    * the same two fields in every element of ``events``;
    * ``session_key``, null for a rejected visit.

    Spark cannot prune unused fields inside the events, so pass only the ``details`` you need.
    This does not affect the validation results.
    """
    return _parse_lines(lines, frozenset(details))


def parse_sessions(lines: DataFrame) -> DataFrame:
    """Parse like :func:`parse_visits`, but skip ``events``, which account for most of the cost."""
    return _parse_lines(lines, None)


def is_valid() -> Column:
    """Return whether a parsed visit or exploded event passed validation."""
    return F.col("reason").isNull()


def is_json_object() -> Column:
    """Return whether a parsed visit's raw text was a single JSON object, even if rejected."""
    return is_valid() | ~F.col("reason").isin(BAD_ENCODING, MALFORMED_JSON)


def checked_event(element: Column) -> Column:
    """Validate a variant ``events`` element, returning an ``(event, reason, payload)`` struct."""
    return let(
        element.try_cast(_RAW_ELEMENT_SCHEMA),
        lambda raw_element: _validate_event(
            raw_element["event"], element, DETAILS.names
        ),
    )


def _parse_lines(lines: DataFrame, details: frozenset[str] | None) -> DataFrame:
    raw_text = (
        F.coalesce("line", "undecoded")
        if "undecoded" in lines.columns
        else F.col("line")
    )
    visit = _validate_visit(lines.sparkSession.sparkContext, details)
    # A generator blocks predicate pushdown. Each filter pushed through a projection would reparse.
    return (
        lines.select("*", F.inline(F.array(visit)))
        .withColumn("session_key", F.when(is_valid(), session_key()))
        .withColumn("payload", F.when(~is_valid(), raw_text))
        .drop("line", "undecoded")
    )


@lru_cache
def _validate_visit(context: SparkContext, details: frozenset[str] | None) -> Column:
    """Build the validated struct for ``line``. Cached per ``context`` as it is slow to build."""
    line = F.col("line")
    origin = js.Origin(line)
    raw_events_type = (
        _GENERIC_ARRAY_TYPE if details is None else ArrayType(_RAW_ELEMENT_SCHEMA)
    )
    raw_schema = make_struct(**_RAW_SESSION_FIELDS, events=raw_events_type)

    def validate_document(document: Column, raw_visit: Column) -> Column:
        events_not_array = raw_visit["events"].isNull()
        events_missing = (
            events_not_array & js.root(document, js.OBJECT_TYPE)["events"].isNull()
        )
        reason = (
            F.when(line.isNull(), BAD_ENCODING)
            .when(raw_visit.isNull(), MALFORMED_JSON)
            .when(
                events_missing
                | _any(raw_visit[name].isNull() for name in SESSION_FIELDS),
                MISSING_FIELD,
            )
            .when(
                _any(~js.is_string(raw_visit[name]) for name in KEY_FIELDS),
                BAD_KEY_FIELD,
            )
            .when(events_not_array, BAD_EVENTS)
        )

        def validate_element(element: Column, index: Column) -> Column:
            event_origin = origin.member("events").element(index).member("event")
            element_variant = js.element(document, "events", index)
            return _validate_event(
                element["event"], element_variant, details, event_origin
            )

        fields = [
            js.as_text(raw_visit[name], origin.member(name)).alias(name)
            for name in SESSION_FIELDS
        ]
        if details is not None:
            fields.append(
                F.transform(raw_visit["events"], validate_element).alias("events")
            )
        return F.struct(*fields, reason.alias("reason"))

    return let(
        js.parse_document(line),
        lambda document: let(
            js.root(document, raw_schema), partial(validate_document, document)
        ),
    )


def _validate_event(
    raw_event: Column,
    element: Column,
    details: Collection[str],
    origin: js.Origin | None = None,
) -> Column:
    """Cast and validate ``raw_event``'s variant fields. Only rejects read the full ``element``."""
    schema = make_struct(event_type=STRING, timestamp=TIME)
    if details:
        schema.add(
            "details", StructType([field for field in DETAILS if field.name in details])
        )

    def build_result(event: Column, reason: Column) -> Column:
        payload = F.when(reason.isNotNull(), F.to_json(element))
        return F.struct(
            event.alias("event"), reason.alias("reason"), payload.alias("payload")
        )

    return let(
        js.cast_variant(raw_event, schema, origin),
        lambda event: let(
            _event_reject_reason(raw_event, event, element),
            partial(build_result, event),
        ),
    )


def _event_reject_reason(raw_event: Column, event: Column, element: Column) -> Column:
    reason = F.when(
        raw_event["event_type"].isNull() | raw_event["timestamp"].isNull(),
        MISSING_FIELD,
    )
    details = raw_event["details"]
    has_bad_timestamp = event["timestamp"].isNull() & ~F.is_variant_null(
        raw_event["timestamp"]
    )
    for event_type, required in REQUIRED_DETAILS.items():
        has_missing_field = _any(details[name].isNull() for name in required)
        non_string_fields = [
            DETAILS[name] for name in required if DETAILS[name].dataType != STRING
        ]
        has_bad_value = _any(
            [
                has_bad_timestamp,
                *(
                    _is_type_mismatch(details[field.name], field.dataType)
                    for field in non_string_fields
                ),
            ]
        )
        reason = reason.when(
            event["event_type"] == event_type,
            F.when(has_missing_field, MISSING_FIELD).when(has_bad_value, BAD_VALUE),
        )
    details_missing = js.member(element, "event.details").isNull()
    return reason.when(details_missing, MISSING_FIELD).otherwise(UNKNOWN_EVENT_TYPE)


def _is_type_mismatch(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        matches_type = value.try_cast(_GENERIC_ARRAY_TYPE).isNotNull()
    else:
        matches_type = (
            js.is_integer(value) if data_type == INTEGER else js.is_number(value)
        )
    return ~matches_type & ~F.is_variant_null(value)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
