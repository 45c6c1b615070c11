from footfall import runtime
from footfall.plans import traffic
from footfall.sources import feeds, files
from tests.builders import at, frame, visit
from tests.compare import assert_rows_equal


def test_reads_only_jsonl_files_and_numbers_blank_lines(spark, site):
    site.add_file("a b+c%20.jsonl", "one", "", "three")
    for ignored_file in ("b.JSONL", "b.json", "b.jsonl.tmp"):
        site.add_file(ignored_file, "stray")
    lines = files.add_line_numbers(files.read_visit_files(spark, site.raw)).select(
        "file_name", "line_no", "line"
    )
    assert_rows_equal(
        lines,
        [("a b+c%20.jsonl", n, line) for n, line in enumerate(["one", "", "three"], 1)],
    )


def test_line_numbers_continue_across_file_splits(spark, site):
    for name in ("a.jsonl", "b.jsonl"):
        site.add_file(name, *map(str, range(1, 501)))
    with runtime.settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = runtime.checkpointed(files.read_visit_files(spark, site.raw))
    assert lines.rdd.getNumPartitions() > 10
    assert_rows_equal(
        files.add_line_numbers(lines).select("line_no", "line"),
        [(n, str(n)) for n in range(1, 501)] * 2,
    )


def test_byte_order_mark_is_preserved_on_any_line(spark, site):
    lines = [f"\ufeff{n}" for n in range(100)]
    contents = {"a b.jsonl": lines, "_b.jsonl": lines, "c.jsonl": ["plain", *lines]}
    for name, content in contents.items():
        site.add_file(name, *content)
    with runtime.settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = runtime.checkpointed(files.read_visit_files(spark, site.raw))
    assert_rows_equal(
        files.add_line_numbers(actual).select("file_name", "line_no", "line"),
        [
            (name, *line)
            for name, content in contents.items()
            for line in enumerate(content, 1)
        ],
    )


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    timestamp = at("2025-01-01")
    records = frame(
        spark,
        [(0, 7, timestamp, b"{}"), (1, 7, timestamp, None)],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert_rows_equal(
        feeds.from_kafka_records(records),
        [(7, timestamp, b"{}"), (2**48 + 7, timestamp, b"")],
    )


def test_builtin_queries_run_on_batch_load_output(spark, site):
    site.add_file("a.jsonl", visit(), visit(device_type="mobile"))
    site.batch_load()
    assert_rows_equal(
        traffic.visits_by_device(spark, site.root), [("desktop", 2), ("mobile", 2)]
    )
    assert [
        row.visits for row in traffic.visits_by_page(spark, site.root).collect()
    ] == [2, 2]
