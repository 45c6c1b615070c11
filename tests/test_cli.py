"""End-to-end CLI tests that run commands in sequence on shared paths, as an operator would."""

from pathlib import Path

import pytest

from footfall import schemas
from footfall.cli import main
from footfall.jobs.dashboard import read_dashboard
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.tables import Table
from tests.builders import at, envelope, visit, omit_fields
from tests.compare import assert_rows_equal


@pytest.fixture
def run(site):
    """Return a CLI runner that expands ``@name`` to ``<site.root>/name`` and checks the exit code."""

    def run_command(command: str, status: int = 0) -> None:
        assert (
            main([arg.replace("@", f"{site.root}/") for arg in command.split()])
            == status
        )

    return run_command


STORAGE_ARGS = "--warehouse @warehouse --dead-letters @dead_letters"
BATCH_LOAD_COMMAND = f"batch-load --source @raw --lake @lake {STORAGE_ARGS}"
JULY_ARGS = "--first-day 2024-07-01 --last-day 2024-07-31"


def test_load_redrive_backfill_compact_and_purge(site, run, capsys):
    site.add_file(
        "a.jsonl", visit(), visit(), omit_fields(visit(user_id="other"), "user_agent")
    )
    run(BATCH_LOAD_COMMAND)
    run(f"redrive {STORAGE_ARGS} {site.dead_letters.runs()[0]}")
    assert site.counts() == [3, 6, 3, 3]
    run("backfill --source @raw --warehouse @warehouse --month 2024-08")
    run("compact --table @warehouse/pageview_events --grain day")
    assert site.counts() == [3, 4, 3, 2]
    run("purge --lake @lake --warehouse @mistyped UID-5678", status=1)
    run("purge --lake @lake --warehouse @warehouse UID-5678")
    assert site.counts() == [1, 2, 1, 0]
    run(BATCH_LOAD_COMMAND, status=1)
    assert "pageview_events" in capsys.readouterr().err
    run(f"{BATCH_LOAD_COMMAND} --force-recreate")
    assert site.counts() == [2, 4, 2, 2]


def test_lake_elt_incremental_and_upsert_commands(spark, site, run):
    site.add_file("a.jsonl", visit(), visit())
    run("lake-load --source @raw --lake @lake")
    run("lake-append --source @raw --lake @lake --load-id again")
    assert site.visits.read().count() == 4
    run("elt --source @raw --lake @inferred --warehouse @unchecked")
    run(f"incremental-load --source @raw --checkpoint @checkpoint {STORAGE_ARGS}")
    run("upsert-sessions --source @raw --table @unique --dead-letters @dead_letters")
    run(
        "merge-orders --source @raw --table @orders --quarantine @quarantine --load-id first"
    )
    tables = ["unchecked/sessions", "warehouse/sessions", "unique", "orders"]
    counts = [
        Table.open(spark, f"{site.root}/{name}").read().count() for name in tables
    ]
    assert counts == [2, 2, 1, 1]


def test_streaming_commands(spark, site, run):
    site.publish(1, "2024-08-01T10:00", visit())
    stream_args = "--source @feed --until drained"
    run(
        f"stream {stream_args} --checkpoint @one --raw @raw --metrics @metrics {STORAGE_ARGS} --lateness 0"
    )
    run(f"pull-subscriber {stream_args} --checkpoint @two {STORAGE_ARGS}")
    run(
        f"archive {stream_args} --checkpoint @three --raw @raw --dead-letters @dead_letters"
    )
    monitor_command = f"monitor user-totals new-vs-returning {stream_args} --checkpoint @four --output @output"
    run(monitor_command, status=1)
    run(f"{monitor_command} --warehouse @warehouse")
    assert KeyedTable.open(spark, f"{site.output}/user_totals").read().count() == 1
    assert_rows_equal(
        Table.open(spark, f"{site.output}/new_vs_returning").read().select("status"),
        [("buyer",)],
    )
    assert (site.counts(), site.warehouse.realtime_events.read().count()) == (
        [2, 4, 2, 2],
        1,
    )


def test_correction_reassigns_order_window_when_earliest_event_arrives_late(
    spark, site, run
):
    for stop_condition, publish_times in (
        ("caught-up", ["12:00", "15:00"]),
        ("drained", ["10:00"]),
    ):
        for publish_time in publish_times:
            site.publish(int(publish_time[:2]), f"2024-08-01T{publish_time}", visit())
        run(
            f"monitor sales --source @feed --checkpoint @one --until {stop_condition} --output @output"
        )
    run("corrected sales --monitored @output --save @corrected")
    live_df = Table.open(spark, f"{site.output}/sales").read()
    for sales_df, window_end in (
        (live_df, "12:15"),
        (spark.read.parquet(f"{site.root}/corrected"), "10:15"),
    ):
        assert_rows_equal(
            sales_df.select("window_end", "order_count"),
            [(at(f"2024-08-01T{window_end}"), 1)],
        )
    for unmonitored_metric in ("reject-rates", "traffic-alerts"):
        run(f"corrected {unmonitored_metric} --monitored @output")


def test_push_subscriber_is_idempotent(site, run):
    site.deliver([(1, at("2024-08-01"), envelope(visit()))], schemas.PUSH_REQUEST)
    for _ in range(2):
        run(
            f"push-subscriber --source @feed --checkpoint @checkpoint --until caught-up {STORAGE_ARGS}"
        )
    assert site.counts() == [1, 2, 1, 1]


def test_reports_and_exports(spark, site, run, capsys):
    site.add_file("a.jsonl", visit())
    run(BATCH_LOAD_COMMAND)
    run(f"dashboard --warehouse @warehouse --output @output {JULY_ARGS}")
    assert_rows_equal(
        read_dashboard(spark, site.output).filter("chart = 'total'"),
        [("total", None, 2.0)],
    )
    run(
        f"events --warehouse @warehouse --session-id SID-1234 --save @events {JULY_ARGS}"
    )
    run(
        "export-sessions --warehouse @warehouse --salt-file @salt --output @shared",
        status=1,
    )
    Path(site.root, "salt").write_text("made up for this test\n")
    run("export-sessions --warehouse @warehouse --salt-file @salt --output @shared")
    run("export-sample --lake @lake --output @sample --rate 1")
    row_counts = [
        spark.read.parquet(f"{site.root}/{name}").count()
        for name in ("events", "shared", "sample")
    ]
    assert row_counts == [3, 1, 1]
    run("query customer_rfm --data @ --set before=2024-09-01")
    assert "4199.94" in capsys.readouterr().out
    run("query customer_rfm --data @ --set before=yesterday", status=1)
    run("query customer_rfm --data @ --set after=2024-09-01", status=1)


def test_custom_sql_queries_lake_and_warehouse(spark, site, run):
    site.add_file("a.jsonl", visit())
    run(BATCH_LOAD_COMMAND)
    statement = """SELECT size(events) AS events, order_id
        FROM visits JOIN sessions USING (user_id) JOIN purchase_events USING (session_key)
        WHERE month = '2024-08'"""
    storage_args = ["--lake", site.lake, "--warehouse", site.warehouse.root]
    assert main(["sql", statement, *storage_args, "--save", site.output]) == 0
    assert_rows_equal(spark.read.parquet(site.output), [(4, "ORD-1")])


def test_amounts_are_rounded_only_on_request(site, run):
    site.add_file("a.jsonl", visit())
    for option, amount in (("", 4199.9400000000005), ("--round-amounts", 4199.94)):
        run(f"{BATCH_LOAD_COMMAND} {option}")
        assert_rows_equal(
            site.warehouse.read().purchases.select("amount"), [(amount,)], tolerance=0
        )


def test_census_reports_schema_drift(spark, site, run):
    # The invalid UTF-8 line is synthetic test data.
    site.add_file("a.jsonl", visit(), visit(), b"\xff")
    site.add_file("b.jsonl", visit(user_id=7))
    run("census --source @raw --save @output")
    assert_rows_equal(
        spark.read.parquet(site.output).filter("path = 'user_id'"),
        [
            ("user_id", "string", 2, 2, "a.jsonl"),
            ("user_id", "number", 1, 1, "b.jsonl"),
        ],
    )


def test_routine_compaction_preserves_table_layouts(site, run):
    site.add_file("a.jsonl", visit(), visit())
    run(BATCH_LOAD_COMMAND)
    for name, table in site.warehouse.tables.items():
        run(f"compact --table @warehouse/{name} --keep-copies")
        assert table.as_stored().layout == table.layout
    assert site.counts() == [2, 4, 2, 2]
