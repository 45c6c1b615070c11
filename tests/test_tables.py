import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall import runtime, schemas
from footfall.errors import BadArgument, TableMismatch
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.tables import Layout, Table, overwrite_tables
from tests.builders import at, list_data_files, frame, list_active_files
from tests.compare import assert_rows_equal

SCHEMA = schemas.STAR_SCHEMAS[schemas.PAGEVIEWS]
JANUARY_ROW = ("b", at("2025-01-31T23:59:59.999999"), "/", None)
FEBRUARY_ROW = ("a", at("2025-02-01T00:00:00"), "/", "")
UNDATED_ROW = ("c", None, None, None)
ALL_ROWS = [JANUARY_ROW, FEBRUARY_ROW, UNDATED_ROW]


@pytest.fixture
def views(spark):
    return lambda *rows: frame(spark, rows, SCHEMA)


@pytest.fixture
def table(site, views) -> Table:
    pageviews_table = site.warehouse.table(schemas.PAGEVIEWS)
    pageviews_table.replace(views(*ALL_ROWS))
    return pageviews_table


def test_missing_or_empty_table_returns_no_rows(site, table, views):
    table.replace(views())
    assert table.read().schema == SCHEMA
    assert site.counts() == [0, 0, 0, 0]


@pytest.mark.parametrize(
    ("grain", "periods"),
    [
        ("hour", ["2025-01-31T23", "2025-02-01T00", "undated"]),
        ("day", ["2025-01-31", "2025-02-01", "undated"]),
        ("month", ["2025-01", "2025-02", "undated"]),
        ("year", ["2025", "undated"]),
        (None, []),
    ],
)
def test_partitions_rows_by_utc_period(table, views, grain, periods):
    table = replace(table, layout=Layout(grain))
    table.replace(views(*ALL_ROWS), force=True)
    assert table.periods() == periods
    assert_rows_equal(table.read(), ALL_ROWS)


def test_rejects_unknown_partition_grain():
    with pytest.raises(BadArgument):
        Layout("week")


def test_guards_against_unsafe_partition_and_path_names(site, table, views):
    with pytest.raises(BadArgument):
        replace(table, schema=views().withColumn("Month", F.lit("May")).schema)
    table.replace_periods(views(), ["2025-01/.."])
    assert_rows_equal(table.read(), ALL_ROWS)
    with pytest.raises(BadArgument):
        site.dead_letters.write(site.dead_letters.read(), "..")


def test_replace_drops_stale_partitions_in_dynamic_overwrite_mode(spark, table, views):
    with runtime.settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(views(FEBRUARY_ROW))
    assert table.periods() == ["2025-02"]


def test_date_range_read_prunes_partitions(table):
    february_df = table.read(date(2025, 2, 1), date(2025, 2, 10))
    assert_rows_equal(february_df, [FEBRUARY_ROW])
    assert all("month=2025-02" in path for path in february_df.inputFiles())
    assert_rows_equal(table.read(last_day=date(2025, 1, 1)), [JANUARY_ROW])
    assert_rows_equal(table.read(first_day=date(2026, 1, 1)), [])


def test_rejects_schema_or_layout_mismatch_without_force(table, views):
    extra_column_df = views(JANUARY_ROW).withColumn("extra", F.lit(1))
    invalid_writes = [
        lambda: replace(table, layout=Layout("day", "session_key")).replace(views()),
        lambda: replace(table, schema=extra_column_df.schema).replace(extra_column_df),
        lambda: table.append(extra_column_df, "load"),
        lambda: table.append(
            views(JANUARY_ROW).withColumn("page_url", F.lit(1)), "load"
        ),
    ]
    for write in invalid_writes:
        with pytest.raises(TableMismatch):
            write()
    assert_rows_equal(table.read(), ALL_ROWS)


def test_replace_rejects_externally_written_directory(site, views):
    target_table = site.warehouse.table(schemas.PAGEVIEWS)
    views(JANUARY_ROW).write.parquet(target_table.path)
    with pytest.raises(TableMismatch):
        target_table.replace(views())


def test_append_is_idempotent_per_load_id(table, views):
    for load_id in ("one", "one", "two"):
        table.append(views(JANUARY_ROW).select(*reversed(SCHEMA.names)), load_id)
    assert_rows_equal(table.read(), [*ALL_ROWS, JANUARY_ROW, JANUARY_ROW])


def test_append_uses_stored_layout(table, views):
    replace(table, layout=Layout("day")).replace(views(JANUARY_ROW), force=True)
    table.append(views(FEBRUARY_ROW), "load")
    assert table.as_stored().periods() == ["2025-01-31", "2025-02-01"]


def test_clustered_write_sorts_files_and_splits_skewed_key(spark, site):
    key = F.when(F.col("id") % 3 == 0, "m").otherwise(
        F.sha1((F.col("id") % 999).cast("string"))
    )
    df = spark.range(0, 24_000, 1, 16).select(
        key.alias("key"), F.sha2(F.hex("id"), 512)
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
        "spark.sql.shuffle.partitions": "32",
    }
    with runtime.settings(spark, shuffle_conf):
        df = df.toDF("key", "filler")
        Table(spark, site.output, df.schema, Layout(cluster_by="key")).replace(df)
    paths = sorted(Path(site.output).rglob("part-*"))
    keys_per_file = [pq.ParquetFile(path).read()["key"].to_pylist() for path in paths]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert max(map(len, keys_per_file)) < 24_000 / 4
    unskewed_key_sets = [set(keys) for keys in keys_per_file if "m" not in keys]
    assert (
        sum(map(len, unskewed_key_sets)) == len(set().union(*unskewed_key_sets)) > 500
    )


def test_clustered_write_evaluates_input_once(spark, table):
    row_counter = spark.sparkContext.accumulator(0)
    counted_df = (
        table.read().rdd.map(lambda row: row_counter.add(1) or row).toDF(SCHEMA)
    )
    table.replace(counted_df)
    assert row_counter.value == len(ALL_ROWS)


def test_replace_can_read_from_target_and_preserves_reader_snapshot(table):
    snapshot_df, [old_dir] = table.read(), table.folders()
    table.replace(table.read().filter("session_key != 'a'"))
    assert_rows_equal(table.read(), [JANUARY_ROW, UNDATED_ROW])
    assert_rows_equal(snapshot_df, ALL_ROWS)
    assert table.superseded() == [old_dir]
    assert len(list_data_files(table.path)) == len(list_data_files(old_dir)) + 2


def test_replace_periods_leaves_other_partitions_unchanged(table, views):
    january_files, [old_dir] = list_active_files(table, "2025-01"), table.folders()
    table.replace_periods(table.read().limit(0), ["2025-02", "undated"])
    assert_rows_equal(table.read(), [JANUARY_ROW])
    assert january_files and list_active_files(table, "2025-01") == january_files
    assert table.superseded() == [
        f"{old_dir}/month=2025-02",
        f"{old_dir}/month=undated",
    ]
    table.append(views(FEBRUARY_ROW), "later")
    assert_rows_equal(table.read(first_day=date(2025, 2, 1)), [FEBRUARY_ROW])


def test_table_remains_usable_after_deleting_superseded_paths(table, views):
    table.replace(table.read())
    table.replace_periods(views(UNDATED_ROW), ["undated"])
    table.replace_files(
        views(), [file for file in list_active_files(table) if "2025-02" in file]
    )
    for path in map(Path, table.superseded()):
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()
    assert_rows_equal(table.read(), [JANUARY_ROW, UNDATED_ROW])
    assert table.superseded() == []
    table.replace_files(views(FEBRUARY_ROW), [])
    assert_rows_equal(table.read(), ALL_ROWS)


def test_failed_write_leaves_tables_unchanged_and_needs_no_cleanup(site, table, views):
    failing_df = table.read().withColumn(
        "page_url", F.raise_error("no good").cast("string")
    )
    new_table = replace(table, path=site.output, layout=Layout())
    failing_writes = [
        lambda: replace(table, layout=Layout()).replace(failing_df, force=True),
        lambda: table.replace_periods(failing_df, ["2025-01"]),
        lambda: overwrite_tables([(table, views()), (new_table, failing_df)]),
    ]
    for write in failing_writes:
        with pytest.raises(Exception, match="no good"):
            write()
    assert_rows_equal(table.read(), ALL_ROWS)
    assert (table.as_stored().layout, new_table.exists()) == (table.layout, False)
    new_table.replace(views(JANUARY_ROW))
    assert_rows_equal(new_table.read(), [JANUARY_ROW])


def test_replace_supports_non_local_filesystem(spark, site, views):
    mount_key = "fs.viewfs.mounttable.remote.link./site"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{site.root}")
    remote_table = Table(spark, "viewfs://remote/site/views", SCHEMA, Layout("month"))
    for rows in (ALL_ROWS, [JANUARY_ROW]):
        remote_table.replace(views(*rows))
        assert_rows_equal(remote_table.read(), rows)


def test_keyed_table_returns_latest_rows_and_compacts_old_versions(
    spark, site, monkeypatch
):
    monkeypatch.setattr("footfall.sinks.keyed.MAX_UNFOLDED_UPSERTS", 2)
    batches = [[("a", 1), (None, 1)], [("a", 2), ("b", 1)], [(None, 5)]]
    batch_dfs = [frame(spark, batch, "url string, visits bigint") for batch in batches]
    keyed_table = KeyedTable.declare(spark, site.output, batch_dfs[0].schema, "url")
    for version, batch_df in enumerate(batch_dfs):
        keyed_table.upsert(batch_df, version)
    assert keyed_table.versions.read().count() == 3
    keyed_table.upsert(batch_dfs[-1], 2)
    assert_rows_equal(
        KeyedTable.open(spark, site.output).read(), [("a", 2), ("b", 1), (None, 5)]
    )
