"""Split parsed visits into lake rows, star-table rows and dead letters.

``visits`` is the output of :func:`footfall.operators.parsing.parse_visits`. Each line produces
one session or one dead letter, and each event of a valid visit produces one event row or one dead
letter. ``extra_cols`` lists additional columns to pass through, such as lineage columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import event_fields
from footfall.operators.parsing import (
    is_json_object,
    is_valid,
    parse_sessions,
    parse_visits,
)
from footfall.schemas import (
    DEAD_LETTER,
    EVENT_TABLES,
    REQUIRED_DETAILS,
    SESSION_FIELDS,
    SESSIONS,
    STAR_SCHEMAS,
)

SESSION_LEVEL = "session"
EVENT_LEVEL = "event"


def build_lake_rows(visits: DataFrame) -> DataFrame:
    """Return every line that is a single JSON object, valid or not, in the nested lake schema."""

    def drop_validation_fields(element: Column) -> Column:
        is_object = element["reason"].isNull() | element["payload"].startswith("{")
        return F.when(is_object, F.struct(element["event"].alias("event")))

    events = F.transform("events", drop_validation_fields)
    return visits.filter(is_json_object()).select(
        *SESSION_FIELDS, events.alias("events")
    )


def build_session_rows(visits: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one session row per valid visit, without deduplicating."""
    return visits.filter(is_valid()).select(*STAR_SCHEMAS[SESSIONS].names, *extra_cols)


def build_event_rows(visits: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Return the valid events for one event table. ``extra_cols`` may include ``event_index``."""
    _, *fields = STAR_SCHEMAS[table].names
    return valid_events(visits, EVENT_TABLES[table], *fields).select(
        *STAR_SCHEMAS[table].names, *extra_cols
    )


def valid_events(visits: DataFrame, event_type: str, *fields: str) -> DataFrame:
    """Return valid events of one type, with ``fields``, ``event_index`` and the visit columns."""
    events = _explode_events(visits, "event_type", *fields)
    return events.filter(is_valid() & (F.col("event_type") == event_type))


def build_star_rows(visits: DataFrame) -> dict[str, DataFrame]:
    """Build the rows for all four star tables, keyed by table name."""
    events = {table: build_event_rows(visits, table) for table in EVENT_TABLES}
    return {SESSIONS: build_session_rows(visits), **events}


def build_star_table(lines: DataFrame, table: str) -> DataFrame:
    """Build one star table from raw ``lines``, parsing only the fields it needs."""
    if table == SESSIONS:
        return build_session_rows(parse_sessions(lines))
    return build_event_rows(
        parse_visits(lines, REQUIRED_DETAILS[EVENT_TABLES[table]]), table
    )


def get_rejected_visits(visits: DataFrame) -> DataFrame:
    """Return one dead letter per invalid line, without inspecting its events."""
    return to_dead_letters(visits.filter(~is_valid()), SESSION_LEVEL)


def rejected_events(visits: DataFrame) -> DataFrame:
    """Return one dead letter per invalid event of a valid visit. The rest of it still loads."""
    return to_dead_letters(
        _explode_events(visits, "payload").filter(~is_valid()), EVENT_LEVEL
    )


def dead_letters(visits: DataFrame) -> DataFrame:
    """Return the union of rejected visits and rejected events."""
    return get_rejected_visits(visits).unionByName(rejected_events(visits))


def to_dead_letters(rejects: DataFrame, level: str) -> DataFrame:
    """Conform rejected records to the dead-letter schema, filling missing columns with null."""
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in DEAD_LETTER
        if field.name not in rejects.columns
    }
    return rejects.withColumns({**missing_cols, "level": F.lit(level)}).select(
        *DEAD_LETTER.names
    )


def _explode_events(visits: DataFrame, *fields: str) -> DataFrame:
    """Explode valid visits into one row per event, with the event's ``reason`` and ``fields``.

    For a visit that holds only some of its events, ``first_index`` is the offset of the first one.
    """
    elements = F.posexplode(event_fields("reason", *fields)).alias(
        "position", "element"
    )
    first_index = (
        F.zeroifnull("first_index") if "first_index" in visits.columns else F.lit(0)
    )
    return (
        visits.filter(is_valid())
        .drop("reason", "payload")
        .select("*", elements)
        .select(
            "*", "element.*", (first_index + F.col("position")).alias("event_index")
        )
        .drop("events", "element", "position")
    )
