"""Flatten the nested lake data without validating it. Missing fields stay null."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from footfall.functions.binding import let
from footfall.functions.counts import length_or_zero, sum_array, sum_or_zero
from footfall.functions.events import event_fields, event_values, first_time, last_time
from footfall.functions.keys import session_key
from footfall.operators.star import with_rounded_amounts
from footfall.operators.summaries import build_summary_rows
from footfall.schemas import (
    DETAILS,
    EVENT_TABLES,
    KEY_FIELDS,
    PURCHASES,
    SESSION_FIELDS,
    SESSIONS,
    STAR_SCHEMAS,
)


def unnest_events(visits: DataFrame) -> DataFrame:
    """Explode ``events`` into one wide row per event of any type, replacing items with a count."""
    details = F.col("element.event.details")
    exploded = visits.select(
        *KEY_FIELDS, F.posexplode("events").alias("event_index", "element")
    )
    return exploded.select(
        *KEY_FIELDS,
        "event_index",
        "element.event.event_type",
        "element.event.timestamp",
        *[details[name].alias(name) for name in DETAILS.names if name != "items"],
        F.array_size(details["items"]).alias("item_count"),
    )


def get_events_by_type(visits: DataFrame, event_type: str, *fields: str) -> DataFrame:
    """Return one row per ``event_type`` event, with the visit columns and the event ``fields``."""
    return (
        visits.select("*", F.inline(event_fields("event_type", *fields)))
        .filter(F.col("event_type") == event_type)
        .drop("events")
    )


def build_star_table(
    visits: DataFrame, table: str, key_algorithm: str = "sha1"
) -> DataFrame:
    """Build one of the four star schema tables.

    Events of unknown types are excluded, and amounts are rounded to cents. ``session_id`` and
    ``user_id`` are denormalized onto event rows so that most queries can skip the sessions join.
    """
    keyed_visits = visits.withColumn("session_key", session_key(key_algorithm))
    key, *fields = STAR_SCHEMAS[table].names
    if table == SESSIONS:
        return keyed_visits.select(key, *fields)
    events = get_events_by_type(keyed_visits, EVENT_TABLES[table], *fields)
    if table == PURCHASES:
        events = with_rounded_amounts(events)
    return events.select(key, "session_id", "user_id", *fields)


def summarise_visits(visits: DataFrame) -> DataFrame:
    """Return one flat row per visit, showing how much of its event data the load could parse."""
    quantities = event_values("quantity")
    return visits.select(
        *SESSION_FIELDS,
        F.array_size(event_values("event_type")).alias("event_count"),
        length_or_zero(F.array_compact(event_values("event_type"))).alias(
            "typed_events"
        ),
        first_time().alias("first_time"),
        last_time().alias("last_time"),
        F.when(F.array_max(quantities).isNotNull(), sum_array(quantities)).alias(
            "units"
        ),
    )


def profile_field_usage(visits: DataFrame) -> DataFrame:
    """Return the ``path``, ``data_type`` and non-null count of every scalar field at any depth."""
    counts = _count_non_null_values(F.array(F.struct("*")), visits.schema)
    field_stats = [
        F.struct(
            F.lit(path.removeprefix(".")).alias("path"),
            F.lit(data_type.simpleString()).alias("data_type"),
            sum_or_zero(F.col("counts")[index]).alias("value_count"),
        )
        for index, (path, data_type) in enumerate(_iter_scalar_fields(visits.schema))
    ]
    return build_summary_rows(
        visits.select(F.explode(F.array(counts)).alias("counts")), *field_stats
    )


def _iter_scalar_fields(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_scalar_fields(field.dataType, f"{path}.{field.name}")
    elif isinstance(data_type, ArrayType):
        yield from _iter_scalar_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type


def _count_non_null_values(values: Column, data_type: DataType) -> Column:
    """Count non-nulls per field in a ``data_type`` array, in :func:`_iter_scalar_fields` order."""
    if isinstance(data_type, StructType):
        return let(
            values,
            lambda v: F.concat(
                *[_count_non_null_values(v[f.name], f.dataType) for f in data_type]
            ),
        )
    if isinstance(data_type, ArrayType):
        return _count_non_null_values(
            F.flatten(F.array_compact(values)), data_type.elementType
        )
    return F.array(F.array_size(F.array_compact(values)))
