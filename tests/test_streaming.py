"""Tests for windowing, late data, restarts and replays. Malformed payloads are synthetic."""

import json
import os
import random
import threading
import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from footfall import schemas
from footfall.errors import JobDrainedError
from footfall.plans import streams
from footfall.reports import inventory
from footfall.sinks.tables import Table
from footfall.sources import datasets as sources
from footfall.sources import feeds
from footfall.sources.files import read_archive
from footfall.streaming import corrections, ingest, quality, sales, traffic, users
from footfall.streaming.runner import DEFAULT_LATENESS, StreamJob, late_deliveries_table
from tests.builders import (
    at,
    to_bytes,
    crash_after,
    list_data_files,
    envelope,
    frame,
    item,
    purchase,
    read_table,
    visit,
)
from tests.compare import assert_matches_sql, assert_rows_equal, rows

LIVE_TABLES = {
    "clicks": (traffic.keep_clicks_per_page, streams.LIVE_CLICKS_PER_PAGE_SQL),
    "event time": (traffic.count_by_event_time, streams.STREAM_EVENT_TIME_COUNTS_SQL),
    "alerts": (traffic.raise_traffic_alerts, streams.STREAM_TRAFFIC_ALERTS_SQL),
    "reject rates": (quality.report_reject_rates, streams.STREAM_REJECT_RATES_SQL),
    "sales": (sales.report_sales, streams.STREAM_DEDUPLICATED_SALES_SQL),
    "trending": (sales.rank_trending_products, streams.STREAM_TRENDING_PRODUCTS_SQL),
    "cart recovery": (sales.track_cart_recovery, streams.STREAM_CART_RECOVERY_SQL),
    "spells": (users.record_activity_spells, streams.STREAM_USER_ACTIVITY_SPELLS_SQL),
    "user totals": (users.keep_user_totals, streams.STREAM_USER_TOTALS_UPSERT_SQL),
    "new or returning": (
        users.split_new_and_returning,
        streams.STREAM_NEW_VS_RETURNING_SQL,
    ),
}


def new_job(site, lateness: timedelta = timedelta(0)) -> StreamJob:
    return StreamJob(site.spark, site.checkpoint, lateness, state_partitions=2)


def main_job(
    site, lateness: timedelta = timedelta(0), files_per_batch: int | None = None
) -> StreamJob:
    job = new_job(site, lateness)
    messages = site.messages(files_per_batch)
    ingest.add_main_outputs(
        job, messages, site.raw, site.warehouse, site.dead_letters, site.output
    )
    return job


def make_out_of_order_batches(data_dir: str, num_batches: int) -> list[list[dict]]:
    """Batch a dataset's messages in arrival order, with random delays of under an hour."""
    rng = random.Random(1)
    messages = sorted(
        read_table(data_dir, "topic_messages"),
        key=lambda message: message["publish_time"]
        + timedelta(minutes=rng.uniform(0, 59)),
    )
    batch_size = -(-len(messages) // num_batches)
    return [
        messages[start : start + batch_size]
        for start in range(0, len(messages), batch_size)
    ]


def test_minute_windows_emit_once_and_late_messages_are_still_stored(
    spark, site, caplog
):
    caplog.set_level("INFO", "footfall")
    for message_id, publish_time in enumerate(
        ["10:00:05", "10:00:59", "10:01:00", "10:06:00", "10:00:30"]
    ):
        site.publish(message_id, f"2024-08-01T{publish_time}", visit())
        job = main_job(site)
        job.catch_up()
    assert job.late_rows == 1
    closed_windows = [
        ("page_view", 4, at("2024-08-01T10:01")),
        ("page_view", 2, at("2024-08-01T10:02")),
    ]
    assert_rows_equal(site.warehouse.realtime_events.read(), closed_windows)
    assert site.counts() == [5, 10, 5, 5]
    assert_rows_equal(
        read_archive(spark, site.raw).groupBy("window_start").count(),
        [(at("2024-08-01T10:00"), 4), (at("2024-08-01T10:05"), 1)],
    )
    main_job(site).drain()
    assert_rows_equal(
        site.warehouse.realtime_events.read(),
        [*closed_windows, ("page_view", 2, at("2024-08-01T10:07"))],
    )
    lines = [line for (line,) in rows(traffic.read_metric_lines(spark, site.output))]
    counts = [
        json.loads(line.removeprefix("stats:pageviews:"))["count"] for line in lines
    ]
    assert counts == [2, 2, 4]
    assert (
        sorted(text for text in caplog.messages if text.startswith("stats:")) == lines
    )
    with pytest.raises(JobDrainedError):
        main_job(site).catch_up()


def test_message_behind_watermark_is_stored_and_included_in_corrected_counts(
    spark, site
):
    payload = visit()
    first_batch = {0: "10:00", 1: "15:00"}
    second_batch = {2: "10:00", 3: "14:55"}
    for run, publish_times in (
        (StreamJob.catch_up, first_batch),
        (StreamJob.drain, second_batch),
    ):
        for message_id, publish_time in publish_times.items():
            site.publish(message_id, f"2024-08-01T{publish_time}", payload)
        job = main_job(site, DEFAULT_LATENESS)
        activity_table = users.record_activity_spells(
            job, site.messages(), site.warehouse.root
        )
        run(job)
    assert_rows_equal(
        late_deliveries_table(spark, site.warehouse.root)
        .read()
        .select("output", "message_id", "data"),
        [
            (output, 2, to_bytes(payload))
            for output in ("activity_spells", "minute_counts")
        ],
    )
    assert_rows_equal(activity_table.read().select("visits"), [(1,), (2,)])
    assert_rows_equal(
        traffic.corrected_page_views(site.warehouse).select("timestamp", "count"),
        [
            (at(f"2024-08-01T{window_end}"), n)
            for window_end, n in (("10:01", 4), ("14:56", 2), ("15:01", 2))
        ],
    )


def test_corrected_tables_match_sql_despite_late_data(spark, datasets, site):
    correction_funcs = {
        "alerts": traffic.corrected_traffic_alerts,
        "reject rates": quality.corrected_reject_rates,
        "sales": sales.corrected_sales,
    }
    data_dir = datasets["awkward"]
    messages = read_table(data_dir, "topic_messages")
    for run, batch in (
        (StreamJob.catch_up, messages[::2]),
        (StreamJob.drain, messages[1::2]),
    ):
        site.deliver(batch)
        job = new_job(site)
        for name in correction_funcs:
            LIVE_TABLES[name][0](job, site.messages(), site.output)
        run(job)
    assert (
        late_deliveries_table(spark, site.output)
        .read()
        .select("output")
        .distinct()
        .count()
        == 3
    )
    for name, read_corrected in correction_funcs.items():
        assert_matches_sql(
            read_corrected(spark, site.output), LIVE_TABLES[name][1], data_dir
        )


def test_replay_in_bounded_batches_matches_sql(spark, datasets, site, monkeypatch):
    site.feed = f"{site.root}/topic_messages.parquet"
    os.mkdir(site.feed)
    for messages in reversed(make_out_of_order_batches(datasets["awkward"], 3)):
        site.deliver(messages)
    monkeypatch.setattr("footfall.sources.feeds.BATCH_BYTES_PER_CORE", 1)
    batches = []
    original_closed_by = StreamJob.closed_by
    monkeypatch.setattr(
        StreamJob,
        "closed_by",
        lambda job, batch: batches.append(batch) or original_closed_by(job, batch),
    )
    counts = streams.stream_event_time_counts(spark, site.root)
    assert_matches_sql(
        counts, streams.STREAM_EVENT_TIME_COUNTS_SQL, datasets["awkward"]
    )
    assert len(batches) > 3


def test_out_of_order_earlier_request_retracts_late_count(spark, site):
    def make_push_request(
        request_id: int,
        receive_time: str,
        message_id: str,
        publish_time: str = "10:00:10",
    ):
        body = envelope(
            visit(), messageId=message_id, publishTime=f"2024-08-01T{publish_time}Z"
        )
        return request_id, at(f"2024-08-01T{receive_time}"), body

    def process_requests(*requests) -> corrections.MinuteCounts:
        site.deliver(requests, schemas.PUSH_REQUEST)
        job = new_job(site, timedelta(seconds=60))
        feed = feeds.stream_push_request_files(spark, site.feed)
        counts = corrections.count_pushed_views(job, feed, site.output)
        job.catch_up()
        return counts

    window_end = at("2024-08-01T10:01")
    noon = at("2024-08-01T12:00")
    counts = process_requests(
        make_push_request(1, "10:02:00", "a"),
        make_push_request(2, "13:00", "b"),
        make_push_request(3, "12:00", "c"),
    )
    assert_rows_equal(counts.read(), [(window_end, 2, 6, at("2024-08-01T13:00"))])
    counts = process_requests(
        make_push_request(4, "10:00:11", "b"),
        make_push_request(5, "14:00", "a"),
        make_push_request(6, "10:00", "d", "bad"),
    )
    counts.correct()
    assert_rows_equal(counts.read(), [(window_end, 4, 6, noon)])
    invalid_requests = Table.open(spark, f"{site.output}/unusable_requests").read()
    assert_rows_equal(
        invalid_requests.select("request_id", "reason"), [(6, "bad_header")]
    )


def test_rate_limited_main_job_recovers_from_crash(spark, datasets, site, monkeypatch):
    for batch in make_out_of_order_batches(datasets["awkward"], 3):
        site.deliver(batch)
    make_job = partial(main_job, site, timedelta(hours=1), files_per_batch=1)
    crash_after(
        monkeypatch, Table, "append", lambda _, __, load_id: load_id.endswith("1")
    )
    with pytest.raises(StreamingQueryException):
        make_job().drain()
    assert not spark.streams.active
    make_job().drain()
    totals = inventory.stream_totals(
        read_archive(spark, site.raw),
        site.warehouse.read(),
        site.warehouse.realtime_events.read(),
        site.dead_letters.read(),
    )
    assert_matches_sql(totals, streams.STREAM_JOB_SQL, datasets["awkward"])


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_matches_sql_after_out_of_order_batches_and_crash(
    spark, datasets, site, monkeypatch, name
):
    data_dir = datasets["awkward"]
    add_output, reference_sql = LIVE_TABLES[name]
    if add_output is users.split_new_and_returning:
        add_output = partial(add_output, star=sources.star(spark, data_dir))

    def run_job(run_method):
        job = new_job(site, timedelta(hours=1))
        table = add_output(job, site.messages(files_per_batch=1), site.output)
        run_method(job)
        return table

    *initial_batches, last_batch = make_out_of_order_batches(data_dir, 5)
    for batch in initial_batches:
        site.deliver(batch)
    crash_after(monkeypatch, Table, "append")
    with pytest.raises(StreamingQueryException):
        run_job(StreamJob.catch_up)
    site.deliver(last_batch)
    result = run_job(StreamJob.drain).read()
    assert not result.isEmpty()
    assert_matches_sql(result, reference_sql, data_dir)


def test_batch_load_from_archive_reproduces_streaming_output(site):
    site.publish(1, "2024-08-01T10:00", json.dumps(visit(), indent=1))
    site.publish(2, "2024-08-01T11:00", visit(user_id="other"))
    site.publish(3, "2024-08-01T11:00", "")
    site.publish(4, "2024-08-01T12:00", f"\ufeff{json.dumps(visit())}")
    main_job(site).catch_up()
    streamed_rows = rows(inventory.full_listing(site.warehouse.read()))
    site.batch_load()
    assert rows(inventory.full_listing(site.warehouse.read())) == streamed_rows
    site.add_file("backlog.jsonl", visit())
    site.batch_load()
    assert site.counts() == [3, 6, 3, 3]


def test_archive_writes_one_file_per_window_and_dead_letters_invalid_utf8(spark, site):
    payloads = [b"a\r\nb", b"", b"\xff"]
    site.deliver(
        [(n, at(f"2024-08-01T10:0{n % 2}"), payloads[n % 3]) for n in range(60)]
    )
    job = new_job(site)
    messages = site.messages().repartition(8)
    ingest.archive_messages(
        job, messages, site.raw, timedelta(seconds=60), site.dead_letters
    )
    job.catch_up()
    assert len(list_data_files(site.raw)) == 2
    assert_rows_equal(
        read_archive(spark, site.raw).groupBy("line").count(), [("a  b", 20), ("", 20)]
    )
    assert_rows_equal(
        site.dead_letters.read().groupBy("reason", "payload").count(),
        [("bad_encoding", "/w==", 20)],
    )


def test_closed_windows_from_all_state_partitions_are_written_to_one_file(spark, site):
    site.deliver(
        [(n, at(f"2024-08-01T10:{n:02d}"), to_bytes(visit())) for n in range(30)]
    )
    job = StreamJob(spark, site.checkpoint, state_partitions=8)
    table = traffic.count_page_views(job, site.messages(), site.warehouse, site.output)
    job.drain(in_one_batch=True)
    assert table.read().count() == 30
    assert (len(list_data_files(table.path)), len(list_data_files(site.output))) == (
        1,
        1,
    )


def test_drain_interrupted_before_closing_windows_can_be_retried(site, monkeypatch):
    site.publish(1, "2024-08-01T10:00", visit())
    with monkeypatch.context() as patch:
        no_closing_batch_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false"
        }
        patch.setattr(
            "footfall.streaming.runner._REQUIRED_SETTINGS", no_closing_batch_conf
        )
        main_job(site).drain()
    assert site.warehouse.realtime_events.read().isEmpty()
    for _ in range(2):
        main_job(site).drain()
    assert_rows_equal(
        site.warehouse.realtime_events.read(),
        [("page_view", 2, at("2024-08-01T10:01"))],
    )


def test_sales_stream_tolerates_numeric_overflow(site):
    max_quantity_items = [item(quantity=2**63 - 1)]
    orders = [
        purchase(order_id=str(amount), amount=amount, items=max_quantity_items)
        for amount in (1e300, 2.5)
    ]
    site.publish(1, "2024-08-01T10:00", visit(events=orders))
    job = new_job(site)
    table = sales.report_sales(job, site.messages(), site.output)
    job.drain(in_one_batch=True)
    assert_rows_equal(table.read(), [(at("2024-08-01T10:15"), 2, 1e300, None)])


def test_job_with_new_checkpoint_appends_to_existing_output(spark, site):
    site.publish(1, "2024-08-01T10:00", visit())
    main_job(site).drain()
    site.checkpoint += "-second"
    main_job(site).drain()
    assert (site.counts(), read_archive(spark, site.raw).count()) == ([2, 4, 2, 2], 2)


def test_job_with_new_checkpoint_overwrites_existing_totals(site):
    for run_index, files_per_batch in enumerate([1, None]):
        site.publish(2 * run_index, "2024-08-01T10:00", visit())
        site.publish(2 * run_index + 1, "2024-08-01T10:00", visit())
        site.checkpoint += "-new"
        job = new_job(site)
        clicks = traffic.keep_clicks_per_page(
            job, site.messages(files_per_batch), site.output
        )
        job.catch_up()
    assert [visits for _, visits in rows(clicks.read())] == [4, 4]


def test_schema_mismatch_fails_ingestion_before_any_append(spark, site):
    mismatched_df = frame(spark, [("x",)], "session_key string")
    purchases = site.warehouse.table(schemas.PURCHASES)
    Table(spark, purchases.path, mismatched_df.schema).replace(mismatched_df)
    site.publish(1, "2024-08-01T10:00", visit())

    def run_ingestion():
        job = new_job(site)
        ingest.ingest_messages(job, site.messages(), site.warehouse, site.dead_letters)
        job.catch_up()

    with pytest.raises(StreamingQueryException, match="TableMismatch"):
        run_ingestion()
    assert site.counts() == [0, 0, 0, 1]
    purchases.replace(frame(spark, [], purchases.schema), force=True)
    run_ingestion()
    assert site.counts() == [1, 2, 1, 1]


def test_follow_updates_all_outputs_until_stopped(spark, site):
    job = new_job(site)
    messages = site.messages(files_per_batch=1)
    clicks = traffic.keep_clicks_per_page(job, messages, site.output)
    ingest.archive_messages(job, messages, site.raw)
    follow = partial(job.follow, timedelta(milliseconds=200), rate_limited=True)
    stream_thread = threading.Thread(target=follow)
    stream_thread.start()

    def get_output_counts() -> list[int]:
        return [
            read_archive(spark, site.raw).count(),
            *(n for _, n in rows(clicks.read())),
        ]

    try:
        for message_number in (1, 2):
            site.publish(message_number, "2024-08-01T10:00", visit())
            deadline = time.monotonic() + 60
            while get_output_counts() != [message_number] * 3:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join(60)
    assert not stream_thread.is_alive()
