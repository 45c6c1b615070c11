"""Tests for the jobs that modify stored tables. All malformed input is synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest

from footfall import schemas
from footfall.errors import BadArgument, TableMismatch
from footfall.jobs import maintenance, merges, nesting, retention
from footfall.jobs.redrive import redrive_run, redrive_run_id
from footfall.operators.lake import build_star_table
from footfall.operators.ordered import with_places
from footfall.operators.star import Star
from footfall.sinks.tables import Layout, Table
from footfall.sinks.warehouse import Warehouse
from footfall.sources.files import read_visit_files
from tests.builders import (
    SimulatedCrash,
    at,
    cart_add,
    crash_after,
    list_data_files,
    event,
    frame,
    make_lines_df,
    list_active_files,
    page_view,
    purchase,
    to_text,
    visit,
    omit_fields,
)
from tests.compare import assert_rows_equal, rows

JULY, AUGUST, SEPTEMBER = (f"2024-{month}-01T00:00:00" for month in ("07", "08", "09"))


def test_upsert_replaces_session_row_with_last_visit_per_key(spark, site):
    site.add_file(
        "a.jsonl", *(visit(user_id=name) for name in ("kept", "same", "changed"))
    )
    site.batch_load()
    site.add_file(
        "a.jsonl",
        visit(user_id="same"),
        "",
        "",
        visit(user_id="changed", user_agent="early"),
    )
    site.add_file(
        "b.jsonl", visit(user_id="changed"), visit(user_id="changed", user_agent=None)
    )
    site.add_file("c.jsonl", visit(user_id="new"))
    table = site.warehouse.table(schemas.SESSIONS)

    def upsert():
        sessions_df = merges.upsert_sessions(
            read_visit_files(spark, site.raw), table, site.dead_letters
        )
        return rows(sessions_df.select("user_id", "user_agent", "action"))

    assert upsert() == [
        ("changed", None, "updated"),
        ("kept", "agent/1", "kept"),
        ("new", "agent/1", "inserted"),
        ("same", "agent/1", "unchanged"),
    ]
    assert site.dead_letters.read().count() == 2
    files_before = list_data_files(table.path)
    assert {action for *_, action in upsert()} == {"kept", "unchanged"}
    assert list_data_files(table.path) == files_before


def test_upsert_deduplicates_keys_and_rewrites_only_affected_files(spark, site):
    duplicates = [
        visit(user_id=name, user_agent=agent) for name in ("a", "b") for agent in "yxy"
    ]
    site.add_file("a.jsonl", *duplicates, visit(user_id="neighbour"))
    site.batch_load()
    table = site.warehouse.table(schemas.SESSIONS)
    initial_files = list_active_files(table)
    table.append(
        frame(spark, [("key", "s", "apart", None, None, "d")], table.schema), "later"
    )
    unaffected_files = list_active_files(table) - initial_files
    lines_df = make_lines_df(spark, *[visit(user_id="a", user_agent="new")] * 3)
    actual_df = merges.upsert_sessions(lines_df, table, site.dead_letters)
    assert rows(actual_df.select("user_id", "user_agent", "action")) == [
        ("a", "new", "updated"),
        ("apart", None, "kept"),
        ("b", "x", "kept"),
        ("neighbour", "agent/1", "kept"),
    ]
    assert table.read().count() == 4
    assert (
        list_active_files(table) & (initial_files | unaffected_files)
        == unaffected_files
    )


@pytest.mark.parametrize("stops_after", ["append", "replace", "replace_periods"])
def test_retention_recovers_from_crash_without_double_counting(
    site, monkeypatch, stops_after
):
    expired_events = [
        page_view(JULY),
        purchase(JULY, amount=2.675),
        purchase(AUGUST, amount=None),
    ]
    site.add_file(
        "a.jsonl",
        *[visit(user_id="gone", events=expired_events)] * 2,
        visit(user_id="back", events=[page_view(JULY), page_view(SEPTEMBER)]),
        visit(
            user_id="on the day", events=[purchase("2024-08-02T00:00:00", amount=1.0)]
        ),
        visit(user_id="untimed", events=[page_view(JULY), cart_add(None)]),
        visit(user_id="idle", events=[]),
    )
    site.batch_load()
    pageviews = site.warehouse.table(schemas.PAGEVIEWS)
    september_files = list_active_files(pageviews, "2024-09")
    crash_after(monkeypatch, Table, stops_after)
    with pytest.raises(SimulatedCrash):
        retention.apply_retention(site.warehouse, date(2024, 8, 2))
    retention.apply_retention(site.warehouse, date(2024, 8, 2))
    assert site.counts() == [4, 1, 1, 1]
    retention.apply_retention(site.warehouse, date(2024, 8, 3))
    assert_rows_equal(
        retention.expired_totals(site.warehouse),
        [
            ("sessions", None, 3, 0.0),
            ("pageview_events", date(2024, 7, 1), 4, 0.0),
            ("purchase_events", date(2024, 7, 1), 2, 5.36),
            ("purchase_events", date(2024, 8, 1), 2, 0.0),
            ("purchase_events", date(2024, 8, 2), 1, 1.0),
        ],
    )
    assert list_active_files(pageviews, "2024-09") == september_files


def test_nested_sessions_round_trip_to_source_rows(spark, site):
    tied_events = [
        purchase(JULY),
        page_view(None),
        cart_add(JULY),
        page_view(JULY, None),
        page_view(JULY),
    ]
    site.add_file(
        "a.jsonl", visit(events=tied_events), visit(user_id="idle", events=[])
    )
    site.batch_load()
    nested_df = nesting.rebuild_nested(
        spark, site.warehouse.root, site.output, 2
    ).read()
    home_url = "https://shop.example/"
    assert_rows_equal(
        nested_df.select(
            "part", "events.event.event_type", "events.event.details.page_url"
        ),
        [
            (0, [], []),
            (0, ["page_view", "page_view"], [home_url, None]),
            (1, ["add_item_to_cart", "purchase"], [None, None]),
            (2, ["page_view"], [home_url]),
        ],
    )
    for name, stored_df in site.warehouse.read().event_tables.items():
        unnested_df = build_star_table(
            nested_df.drop("session_key"), name, "sha256"
        ).drop("amount")
        columns = [column for column in stored_df.columns if column != "amount"]
        assert rows(unnested_df.select(columns)) == rows(stored_df.select(columns))


def make_star(spark, **tables) -> Star:
    return Star(
        lambda name: frame(spark, tables.get(name, []), schemas.STAR_SCHEMAS[name])
    )


def test_nesting_numbers_events_only_for_keys_exceeding_events_per_row(
    spark, monkeypatch
):
    numbered_keys = []

    def spy_with_places(events_df, *args):
        numbered_keys.extend(rows(events_df.select("session_key")))
        return with_places(events_df, *args)

    monkeypatch.setattr(nesting, "with_places", spy_with_places)
    pageviews = [
        {"session_key": key} for key in ["short", *["full"] * 2, *["busy"] * 3]
    ]
    nested_df = nesting.build_nested_sessions(
        make_star(spark, pageview_events=pageviews), 2
    )
    assert_rows_equal(
        nested_df.selectExpr("session_key", "part", "size(events)"),
        [("short", 0, 1), ("full", 0, 2), ("busy", 0, 2), ("busy", 1, 1)],
    )
    assert numbered_keys == [("busy",)] * 3


@pytest.mark.parametrize("events_per_row", [4, 8])
def test_nested_event_order_is_independent_of_row_splitting(
    spark, events_per_row, join_strategy
):
    early, late = at(JULY), at(AUGUST)
    ordered_events = [
        ("purchase", early, None, None, "o"),
        ("page_view", late, "/a", None, None),
        ("page_view", late, "/b", None, None),
        ("page_view", late, "/b", None, None),
        ("page_view", late, None, None, None),
        ("add_item_to_cart", late, None, "p", None),
        ("purchase", late, None, None, None),
        ("page_view", None, "/a", None, None),
    ]
    fields = ["timestamp", "page_url", "product_id", "order_id"]
    tables = {
        name: [
            {"session_key": key, **dict(zip(fields, values))}
            for key in ("known", "orphan")
            for event_type, *values in reversed(ordered_events)
            if event_type == table_event_type
        ]
        for name, table_event_type in schemas.EVENT_TABLES.items()
    }
    users = [("known", "second"), ("known", "first"), ("idle", "third")]
    sessions = [{"session_key": key, "user_id": user} for key, user in users]
    nested_df = nesting.build_nested_sessions(
        make_star(spark, sessions=sessions, **tables), events_per_row
    )
    unnested_df = nested_df.selectExpr(
        "*", "posexplode_outer(events.event) AS (place, event)"
    )
    event_columns = [
        "event.event_type",
        "event.timestamp",
        *[f"event.details.{f}" for f in fields[1:]],
    ]
    expected = [
        (key, user, *divmod(position, events_per_row), *event_values)
        for key, user in [("known", "first"), ("orphan", None)]
        for position, event_values in enumerate(ordered_events)
    ]
    assert_rows_equal(
        unnested_df.select("session_key", "user_id", "part", "place", *event_columns),
        [*expected, ("idle", "third", 0, *[None] * 6)],
    )


def test_merge_moves_order_between_partitions_without_duplicates(spark, site):
    existing_orders = [
        purchase(JULY, "moves"),
        purchase(SEPTEMBER, "ties", 1.0),
        purchase(JULY, None),
    ]
    site.add_file("a.jsonl", visit(events=existing_orders))
    site.batch_load()
    table = site.warehouse.table(schemas.PURCHASES)
    quarantine = replace(table, path=site.output, layout=Layout())
    september_files = list_active_files(table, "2024-09")
    incoming_orders = [
        purchase(AUGUST, "moves", 2.675),
        purchase(SEPTEMBER, "ties", 9.0),
        purchase(None, "new", 1.0),
        purchase(None, "new", 2.0),
        purchase(AUGUST, None),
    ]
    lines_df = make_lines_df(spark, visit(events=incoming_orders))
    assert_rows_equal(
        merges.merge_orders(lines_df, table, quarantine, "load").drop("session_key"),
        [
            ("moves", at(AUGUST), 2.68, 2, "updated"),
            ("ties", at(SEPTEMBER), 1.0, 2, "kept"),
            ("new", None, 2.0, 2, "inserted"),
        ],
    )
    files_before = list_data_files(table.path)
    merges.merge_orders(lines_df, table, quarantine, "load")
    assert list_data_files(table.path) == files_before
    assert list_active_files(table, "2024-09") == september_files
    assert_rows_equal(
        table.scan().select("order_id", "month"),
        [("moves", "2024-08"), ("ties", "2024-09"), ("new", "undated")],
    )
    assert quarantine.read().count() == 2


def test_backfill_overwrites_only_target_month_even_with_no_new_rows(spark, site):
    site.add_file(
        "a.jsonl", visit(events=[page_view(JULY), page_view(AUGUST), purchase(AUGUST)])
    )
    site.batch_load()
    pageviews = site.warehouse.table(schemas.PAGEVIEWS)
    pageviews.append(
        frame(spark, [("streamed", at(AUGUST), "/", None)], pageviews.schema), "stream"
    )
    july_files = list_active_files(pageviews, "2024-07")
    new_events = [
        page_view(time, "/new") for time in (JULY, AUGUST, AUGUST, SEPTEMBER, None)
    ]
    for _ in range(2):
        maintenance.backfill_month(
            make_lines_df(spark, visit(events=new_events)), site.warehouse, "2024-08"
        )
    assert_rows_equal(
        pageviews.read().select("timestamp", "page_url"),
        [
            (at(JULY), "https://shop.example/"),
            (at(AUGUST), "/new"),
            (at(AUGUST), "/new"),
        ],
    )
    assert site.counts() == [1, 3, 0, 0]
    assert list_active_files(pageviews, "2024-07") == july_files


def test_backfill_requires_valid_month_and_monthly_partitions(spark, site):
    site.batch_load(event_layout=Layout("day"))
    with pytest.raises(BadArgument):
        maintenance.backfill_month(make_lines_df(spark), site.warehouse, "2024-08/..")
    with pytest.raises(TableMismatch):
        maintenance.backfill_month(make_lines_df(spark), site.warehouse, "2024-08")


@pytest.mark.parametrize("in_place", [True, False])
def test_compaction_deduplicates_and_writes_one_file_per_day(spark, site, in_place):
    distinct_rows = [
        ("a", at(JULY), "/", None),
        ("a", at(JULY), "/", ""),
        ("b", None, None, None),
    ]
    source = f"{site.root}/fragments"
    frame(
        spark, distinct_rows * 4, schemas.STAR_SCHEMAS[schemas.PAGEVIEWS]
    ).repartition(6).write.parquet(source)
    source_files = list_data_files(source)
    for _ in range(2):
        table = maintenance.compact(
            spark,
            source,
            Layout("day", "session_key"),
            f"file:{source}" if in_place else site.output,
        )
    assert_rows_equal(table.read(), distinct_rows)
    assert (table.periods(), len(list_active_files(table))) == (
        ["2024-07-01", "undated"],
        2,
    )
    assert in_place or list_data_files(source) == source_files


def test_purge_completes_on_retry_after_crash(site, monkeypatch, join_strategy):
    retained_visit = visit(
        user_id="stays", events=[page_view(JULY), page_view(SEPTEMBER)]
    )
    site.add_file(
        "a.jsonl",
        visit(),
        visit(session_id="other"),
        retained_visit,
        visit(user_id=None),
    )
    site.batch_load()
    pageviews = site.warehouse.table(schemas.PAGEVIEWS)
    unaffected_files = list_active_files(pageviews, "2024-09")
    crash_after(
        monkeypatch, Table, "draft", lambda table, _: table.path == pageviews.path
    )
    with pytest.raises(SimulatedCrash):
        maintenance.purge_users(site.visits, site.warehouse, ["UID-5678"])
    maintenance.purge_users(site.visits, site.warehouse, ["UID-5678"])
    assert site.counts() == [1, 2, 0, 0]
    assert_rows_equal(site.visits.read().select("user_id"), [("stays",), (None,)])
    assert (
        unaffected_files and list_active_files(pageviews, "2024-09") == unaffected_files
    )
    files_before = list_data_files(site.root)
    maintenance.purge_users(site.visits, site.warehouse, ["UID-5678"])
    assert list_data_files(site.root) == files_before


def test_redrive_recovers_repairable_records_exactly_once(site, monkeypatch):
    no_referrer = event("page_view", JULY, page_url="/")
    invalid_unwrapped_event = cart_add(quantity="six")["event"]
    unrepairable_visit = omit_fields(visit(user_id=None), "user_agent")
    site.add_file(
        "a.jsonl",
        visit(
            events=[
                page_view(),
                no_referrer,
                cart_add(AUGUST)["event"],
                invalid_unwrapped_event,
                5,
            ]
        ),
        omit_fields(
            visit(events=[purchase(JULY), no_referrer["event"], None]),
            "geolocation",
            "user_agent",
        ),
        unrepairable_visit,
        "{}",
        "{",
    )
    run_id = site.batch_load()
    assert site.counts() == [1, 1, 0, 0]
    crash_after(monkeypatch, Warehouse, "append")
    with pytest.raises(SimulatedCrash):
        redrive_run(site.dead_letters, run_id, site.warehouse)
    for _ in range(2):
        recovered_df = redrive_run(site.dead_letters, run_id, site.warehouse)
        assert site.counts() == [2, 3, 1, 1]
    assert rows(
        recovered_df.select("line_no", "event_index", "table_name", "timestamp")
    ) == [
        (1, 1, "pageview_events", at(JULY)),
        (1, 2, "addtocart_events", at(AUGUST)),
        (2, -1, "sessions", None),
        (2, 0, "purchase_events", at(JULY)),
        (2, 1, "pageview_events", at(JULY)),
    ]
    remaining_df = site.dead_letters.read(redrive_run_id(run_id))
    remaining_rows = rows(
        remaining_df.select("line_no", "event_index", "reason", "payload")
    )
    assert json.loads(remaining_rows[0][-1]) == invalid_unwrapped_event
    assert [remaining_rows[0][:-1], *remaining_rows[1:]] == [
        (1, 3, "bad_value"),
        (1, 4, "missing_field", "5"),
        (2, 2, "missing_field", "null"),
        (3, None, "bad_key_field", to_text(unrepairable_visit)),
        (4, None, "missing_field", "{}"),
        (5, None, "malformed_json", "{"),
    ]
    assert redrive_run(
        site.dead_letters, redrive_run_id(run_id), site.warehouse
    ).isEmpty()
