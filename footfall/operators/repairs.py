"""Repair dead letters rejected only for missing a field that clients are known to omit.

1. A missing ``geolocation`` or ``user_agent`` is set to null.
2. A missing ``{"event": ...}`` wrapper is added around the event.
3. A missing ``referrer_url`` on a page view is set to null.

Repairs only edit the JSON. The result must still pass the standard validation to be loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from footfall.functions import json_values as js
from footfall.functions.binding import let
from footfall.operators import routing
from footfall.operators.parsing import MISSING_FIELD, checked_event, parse_visits
from footfall.schemas import EVENT_TABLES, PAGE_VIEW, SESSIONS, make_struct

OPTIONAL_FIELDS = ("geolocation", "user_agent")
ORIGIN_COLUMNS = ("file_name", "line_no", "message_id", "request_id")


def is_repairable() -> Column:
    """Return whether a dead letter is a repair candidate. Only missing fields can be repaired."""
    return F.col("reason") == MISSING_FIELD


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Repair and revalidate the repairable dead letters, returning them as parsed visits.

    An event-level dead letter becomes a single-event visit whose session is already loaded.
    ``first_index`` then holds the event's index in the original visit.
    """
    dead_letters = dead_letters.filter(is_repairable())
    lines = dead_letters.filter(F.col("level") == routing.SESSION_LEVEL).select(
        *ORIGIN_COLUMNS,
        F.col("payload").alias("original"),
        _repair_visit(F.col("payload")).alias("line"),
    )
    repaired_visits = parse_visits(lines).withColumns(
        {
            "payload": F.when(F.col("payload").isNotNull(), F.col("original")),
            "events": F.transform(
                "events",
                lambda e: F.when(
                    e["reason"] == MISSING_FIELD, _revalidate_event(e["payload"])
                ).otherwise(e),
            ),
        }
    )
    repaired_events = dead_letters.filter(F.col("level") == routing.EVENT_LEVEL).select(
        *ORIGIN_COLUMNS,
        "session_key",
        F.col("event_index").alias("first_index"),
        F.array(_revalidate_event(F.col("payload"))).alias("events"),
    )
    return repaired_visits.drop("original").unionByName(
        repaired_events, allowMissingColumns=True
    )


def build_recovered_rows(visits: DataFrame) -> dict[str, DataFrame]:
    """Build star rows from repaired visits, with lineage and ``event_index`` (-1 for sessions)."""
    sessions = routing.build_session_rows(
        visits.filter(F.col("first_index").isNull()), *ORIGIN_COLUMNS
    )
    events = {
        table: routing.build_event_rows(visits, table, *ORIGIN_COLUMNS, "event_index")
        for table in EVENT_TABLES
    }
    return {SESSIONS: sessions.withColumn("event_index", F.lit(-1)), **events}


def _repair_visit(payload: Column) -> Column:
    def render_missing_fields(raw_visit: Column) -> Column:
        null_entries = [
            F.when(raw_visit[name].isNull(), f',"{name}":null')
            for name in OPTIONAL_FIELDS
        ]
        return F.concat_ws("", *null_entries)

    optional_values = js.json_object(
        payload, make_struct(**dict.fromkeys(OPTIONAL_FIELDS, VariantType()))
    )
    without_closing_brace = F.regexp_replace(payload, r"\}\s*\z", "")
    is_empty = payload.rlike(r"\A\s*\{\s*\}")
    return F.when(is_empty, payload).otherwise(
        F.concat(
            without_closing_brace,
            let(optional_values, render_missing_fields),
            F.lit("}"),
        )
    )


def _revalidate_event(payload: Column) -> Column:
    """Repair and revalidate an event, keeping the original payload if it is still invalid."""
    repaired = let(let(F.try_parse_json(payload), _wrap_bare_event), _with_referrer)
    return let(
        let(repaired, checked_event),
        lambda event: event.withField(
            "payload", F.when(event["reason"].isNotNull(), payload)
        ),
    )


def _wrap_bare_event(element: Column) -> Column:
    is_bare = (
        js.member(element, "event_type").isNotNull()
        & js.member(element, "event").isNull()
    )
    return F.when(
        is_bare, F.to_variant_object(F.struct(element.alias("event")))
    ).otherwise(element)


def _with_referrer(element: Column) -> Column:
    event = js.member(element, "event")
    details = js.member(element, "event.details")
    referrer_missing = (
        (js.as_string(js.member(event, "event_type")) == PAGE_VIEW)
        & details.try_cast(js.OBJECT_TYPE).isNotNull()
        & js.member(details, "referrer_url").isNull()
    )
    details = _with_field(details, "referrer_url", F.parse_json(F.lit("null")))
    repaired = _with_field(element, "event", _with_field(event, "details", details))
    return F.when(referrer_missing, repaired).otherwise(element)


def _with_field(parent: Column, name: str, value: Column) -> Column:
    other_fields = F.map_filter(
        parent.try_cast(js.OBJECT_TYPE), lambda key, _: key != name
    )
    return F.to_variant_object(
        F.map_concat(other_fields, F.create_map(F.lit(name), value))
    )
