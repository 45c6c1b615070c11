"""Tests for the raw file ingestion jobs. All malformed input is synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from footfall import schemas
from footfall.errors import EmptySourceError, TableMismatch
from footfall.jobs import lake_loads
from footfall.jobs.elt import run_elt
from footfall.jobs.incremental import run_incremental_load
from footfall.operators.lake import profile_field_usage
from footfall.reports.inventory import full_listing
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.tables import Layout, Table
from tests.builders import (
    SimulatedCrash,
    at,
    cart_add,
    crash_after,
    event,
    frame,
    item,
    compute_session_key,
    page_view,
    purchase,
    to_text,
    visit,
)
from tests.compare import assert_rows_equal, records, rows


def test_batch_load_accounts_for_every_line_and_event(site):
    site.add_file(
        "a.jsonl",
        visit(),
        "{",
        visit(events=[page_view(), 5]),
        b"\xff",
        visit(user_id=7),
    )
    run_id = site.batch_load()
    assert site.counts() == [2, 3, 1, 1]
    assert site.visits.read().count() == 3
    assert_rows_equal(
        site.dead_letters.read(run_id).select(
            "file_name", "line_no", "event_index", "reason"
        ),
        [
            ("a.jsonl", 2, None, "malformed_json"),
            ("a.jsonl", 3, 1, "missing_field"),
            ("a.jsonl", 4, None, "bad_encoding"),
            ("a.jsonl", 5, None, "bad_key_field"),
        ],
    )
    assert site.warehouse.table(schemas.PAGEVIEWS).periods() == ["2024-07"]
    assert site.warehouse.table(schemas.PURCHASES).periods() == ["2024-08"]


def test_batch_load_is_idempotent_and_writes_dead_letters_per_run(site):
    site.add_file("a.jsonl", visit(), visit(), "")
    first_run_id = site.batch_load()
    rows_before = rows(full_listing(site.warehouse.read()))
    second_run_id = site.batch_load()
    assert rows(full_listing(site.warehouse.read())) == rows_before
    assert site.dead_letters.runs() == sorted([first_run_id, second_run_id])


def test_empty_source_loads_empty_tables(site):
    site.batch_load()
    assert site.counts() == [0, 0, 0, 0]


def test_empty_source_does_not_truncate_tables_unless_forced(spark, site):
    site.add_file("a.jsonl", visit())
    site.batch_load()
    site.raw = site.feed
    site.add_file("a.JSONL", visit())
    for load in (lake_loads.load_declared, lake_loads.load_inferred):
        with pytest.raises(EmptySourceError):
            load(spark, site.raw, site.lake)
    with pytest.raises(EmptySourceError):
        site.batch_load()
    assert (site.counts(), site.visits.read().count()) == ([1, 2, 1, 1], 1)
    site.batch_load(force_recreate=True)
    assert site.counts() == [0, 0, 0, 0]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark, site):
    literals = [
        "1.50",
        "1.5",
        "100.00",
        "1e3",
        "-0",
        "12345678901234567890123",
        "true",
        "7",
    ]
    purchase_event = purchase(items=[item(f"<{n}>") for n in range(len(literals))])
    line = to_text(
        visit(
            user_agent='a \\" 2.0',
            geolocation="<3>",
            events=[page_view(), purchase_event],
        )
    )
    for n, literal in enumerate(literals):
        line = line.replace(f'"<{n}>"', literal)
    site.add_file("a.jsonl", line)
    site.batch_load()
    for visits_df in (
        site.visits.read(),
        lake_loads.load_declared(spark, site.raw, site.lake).read(),
    ):
        actual_df = visits_df.selectExpr(
            "geolocation", "events[1].event.details.items.product_id"
        )
        assert_rows_equal(actual_df, [("1e3", literals)])


def test_layout_mismatch_blocks_all_table_writes_unless_forced(spark, site):
    minute_count = ("page_view", 1, at("2024-01-01"))
    site.warehouse.realtime_events.append(
        frame(spark, [minute_count], schemas.MINUTE_COUNT), "stream"
    )
    site.add_file("a.jsonl", visit())
    site.batch_load(event_layout=Layout("day"))
    site.add_file("b.jsonl", visit())
    with pytest.raises(TableMismatch, match="day"):
        site.batch_load()
    assert (site.counts(), site.visits.read().count()) == ([1, 2, 1, 1], 1)
    site.batch_load(force_recreate=True)
    assert site.counts() == [2, 4, 2, 2]
    assert site.warehouse.table(schemas.PAGEVIEWS).periods() == ["2024-07"]
    assert_rows_equal(site.warehouse.realtime_events.read(), [minute_count])


def test_batch_and_declared_schema_loads_write_identical_lake_rows(spark, site):
    site.add_file(
        "a.jsonl",
        visit(),
        {},
        "[{}]",
        visit(user_id=7, events=[{}, 5, cart_add(price="1")]),
    )
    site.batch_load()
    batch_rows = rows(site.visits.read())
    assert (
        rows(lake_loads.load_declared(spark, site.raw, site.lake).read()) == batch_rows
    )


def elt(site, **options) -> None:
    run_elt(site.spark, site.raw, site.lake, site.warehouse.root, **options)


def test_elt_infers_timestamps_rounds_amounts_and_skips_validation(site):
    invalid_visit = visit(
        user_id=None, events=[event("page_view", None), event("signup", None)]
    )
    site.add_file("a.jsonl", visit(sent_at="2024-08-01 00:00:21.5"), invalid_visit)
    for _ in range(2):
        elt(site)
    assert site.counts() == [2, 3, 1, 1]
    dtypes = site.visits.read().select("events.event.timestamp", "sent_at").dtypes
    assert dtypes == [("timestamp", "array<timestamp>"), ("sent_at", "timestamp")]
    [order] = records(site.warehouse.read().purchases)
    assert (order["session_key"], order["user_id"]) == (
        compute_session_key(visit(), "sha1"),
        "UID-5678",
    )
    assert (order["timestamp"], order["amount"]) == (at("2024-08-01T00:00:20"), 4199.94)
    assert order["items"] == [item()]


def test_elt_handles_fields_missing_from_all_files(site):
    site.add_file(
        "a.jsonl",
        {"session_id": "2024", "events": [{"event": {"event_type": "purchase"}}]},
    )
    elt(site)
    assert site.counts() == [1, 0, 0, 1]
    assert_rows_equal(
        site.warehouse.read().purchases.select("session_id", "items"), [("2024", None)]
    )


def test_elt_loads_valid_records_despite_malformed_records(site):
    site.add_file(
        "a.jsonl", visit(), visit(events="none", serial=10**30), "{", [visit()]
    )
    elt(site)
    assert site.counts() == [2, 2, 1, 1]
    dtypes = site.visits.read().select("events.event.timestamp", "serial").dtypes
    assert dtypes == [("timestamp", "array<timestamp>"), ("serial", "double")]


@pytest.mark.parametrize(
    "ids", [("2025-01-01T10:00:00+02:00", ""), (7, 7.5)], ids=["times", "numbers"]
)
def test_elt_keeps_ids_as_strings_and_handles_column_name_collisions(site, ids):
    collisions = [{"User_ID": "other"}, {"load_id": 1}]
    site.add_file(
        "a.jsonl",
        *(visit(session_id=i, user_id=i, **c) for i, c in zip(ids, collisions)),
    )
    elt(site)
    assert_rows_equal(
        site.warehouse.read().sessions.select("user_id", "session_key"),
        [
            (text, compute_session_key(visit(session_id=text, user_id=text), "sha1"))
            for text in map(str, ids)
        ],
    )


def test_elt_stops_at_first_failed_step(site, monkeypatch):
    site.add_file("a.jsonl", visit())
    crash_after(
        monkeypatch, Table, "replace", lambda table, *_: table.path.endswith("sessions")
    )
    with pytest.raises(SimulatedCrash):
        elt(site)
    assert site.counts() == [1, 0, 0, 0]


def test_elt_does_not_overwrite_validated_warehouse_unless_forced(site):
    site.add_file("a.jsonl", visit())
    site.batch_load()
    with pytest.raises(TableMismatch):
        elt(site)
    elt(site, force_recreate=True, key_algorithm="sha256")
    assert_rows_equal(
        site.warehouse.read().sessions.select("session_key"),
        [(compute_session_key(visit()),)],
    )


def test_lake_schema_evolves_as_clients_add_fields(spark, site):
    site.add_file("a.jsonl", visit())
    lake_loads.load_declared(spark, site.raw, site.lake)
    site.add_file(
        "a.jsonl",
        visit(
            client={"build": 41, "a.b": 1, "seen": "2025-01-01T00:00:00Z"},
            blank=None,
            hollow={},
        ),
        visit(
            client={"build": "43b", "a.b": 1.5},
            User_ID="clash",
            load_id="clash",
            tags=[["x"]],
        ),
        visit(client="odd", events=[purchase(items=[{**item(), "gift": True}])]),
        visit(events="none"),
    )
    for _ in range(2):
        table = lake_loads.append_with_schema_evolution(
            spark, site.raw, site.lake, "second"
        )
    usage = {
        path: (dtype, count)
        for path, dtype, count in rows(profile_field_usage(table.read()))
    }
    assert usage["user_id"] == ("string", 5)
    assert usage["events[].event.timestamp"] == ("timestamp", 13)
    assert usage["events[].event.details.items[].gift"] == ("boolean", 1)
    assert {
        path: stats
        for path, stats in usage.items()
        if not path.startswith(tuple(schemas.VISIT.names))
    } == {
        "client.a.b": ("double", 2),
        "client.build": ("string", 2),
        "client.seen": ("timestamp", 1),
        "other_fields[].name": ("string", 4),
        "other_fields[].json": ("string", 4),
        "tags[][]": ("string", 1),
    }


def test_high_cardinality_keys_are_preserved_without_becoming_columns(spark, site):
    dynamic_fields = {f"P-{n}": [n] for n in range(5_000)}
    deep_value = "bottom"
    for _ in range(30):
        deep_value = {"down": deep_value}
    site.add_file("a.jsonl", visit(scores=dynamic_fields, deep=deep_value))
    lake_loads.append_with_schema_evolution(spark, site.raw, site.lake, "nested")
    site.add_file("a.jsonl", visit(user_id="wide", scores={"P-1": 2}, **dynamic_fields))
    table = lake_loads.append_with_schema_evolution(
        spark, site.raw, site.lake, "on top"
    )

    def parse_other_fields(struct: dict) -> dict:
        return {
            entry["name"]: json.loads(entry["json"]) for entry in struct["other_fields"]
        }

    nested, wide = records(table.read())
    assert table.schema.names == [
        *schemas.VISIT.names,
        "deep",
        "scores",
        "other_fields",
    ]
    assert (
        parse_other_fields(nested["scores"]),
        parse_other_fields(wide),
        parse_other_fields(wide["scores"]),
    ) == (
        dynamic_fields,
        dynamic_fields,
        {"P-1": 2},
    )
    assert "bottom" in str(nested["deep"])


def load_new_files(site):
    paths = site.raw, site.dead_letters.root, site.warehouse.root, site.checkpoint
    return run_incremental_load(site.spark, *paths).read()


def test_each_file_is_loaded_once_and_recorded_in_ledger(site):
    site.add_file("b.jsonl", visit(), "", visit(events=[5]))
    load_new_files(site)
    site.add_file("a.jsonl", visit(), visit(user_id=None, events=[5]))
    load_new_files(site)
    assert_rows_equal(
        load_new_files(site),
        [("b.jsonl", 1, 3, 2, 2, 1, 1, 1, 1), ("a.jsonl", 2, 2, 1, 2, 1, 1, 1, 0)],
    )
    assert site.counts() == [3, 4, 2, 2]
    assert len(site.dead_letters.runs()) == 2


def test_hidden_files_are_loaded_exactly_once(site):
    file_names = ["_b 1%.jsonl", ".c.jsonl", "d [1] %20.jsonl"]
    for name in file_names:
        site.add_file(name, f"\ufeff{to_text(visit())}", visit())
        ledger_df = load_new_files(site)
    assert_rows_equal(
        ledger_df.select("file_name", "run", "sessions", "rejected_lines"),
        [(name, run, 1, 1) for run, name in enumerate(file_names, 1)],
    )
    run_id = site.batch_load()
    assert site.counts() == [3, 6, 3, 3]
    assert_rows_equal(
        site.dead_letters.read(run_id).select("file_name", "line_no", "reason"),
        [(name, 1, "malformed_json") for name in file_names],
    )


def test_incremental_load_recovers_from_crash_without_duplicates(site, monkeypatch):
    site.add_file("a.jsonl", visit(), "")
    crash_after(monkeypatch, DeadLetterStore, "write")
    with pytest.raises(StreamingQueryException):
        load_new_files(site)
    site.add_file("b.jsonl", visit())
    assert_rows_equal(
        load_new_files(site).select("file_name", "run"),
        [("a.jsonl", 1), ("b.jsonl", 2)],
    )
    assert (site.counts(), site.dead_letters.read().count()) == ([2, 4, 2, 2], 1)
