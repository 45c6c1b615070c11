"""Builders for synthetic test visits, files and feeds."""

import base64
import hashlib
import json
import os
import time
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.jobs.batch_load import run_batch_load
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.tables import STORED_IN_COLUMN, Table
from footfall.sinks.warehouse import Warehouse, lake_table
from footfall.sources import feeds
from footfall.sources.datasets import STAR_TABLE_NAMES

DATASET_SCHEMAS = {
    "visit_lines": schemas.VISIT_LINE,
    "topic_messages": schemas.MESSAGE,
    "push_requests": schemas.PUSH_REQUEST,
    "lake_visits": schemas.VISIT,
    **{name: schemas.STAR_SCHEMAS[table] for table, name in STAR_TABLE_NAMES.items()},
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(event_type, timestamp, **details) -> dict:
    return {
        "event": {"event_type": event_type, "timestamp": timestamp, "details": details}
    }


def page_view(
    timestamp="2024-07-31T12:00:00", url="https://shop.example/", referrer=None
) -> dict:
    return event("page_view", timestamp, page_url=url, referrer_url=referrer)


def item(product_id="P-13", price=699.99, quantity=6) -> dict:
    return {
        "product_id": product_id,
        "product_name": '32" Screen',
        "category": "peripherals",
        "price": price,
        "quantity": quantity,
    }


def cart_add(timestamp="2024-07-31T12:00:00", **overrides) -> dict:
    return event("add_item_to_cart", timestamp, **item(**overrides))


def purchase(
    timestamp="2024-07-31T12:00:00", order_id="ORD-1", amount=699.99 * 6, items=None
) -> dict:
    items = [item()] if items is None else items
    return event(
        "purchase",
        timestamp,
        order_id=order_id,
        amount=amount,
        currency="USD",
        items=items,
    )


def visit(**overrides) -> dict:
    """Build a valid visit: two page views and a cart addition in July, and a purchase in August."""
    return {
        "session_id": "SID-1234",
        "user_id": "UID-5678",
        "device_type": "desktop",
        "geolocation": "48.85,2.35",
        "user_agent": "agent/1",
        "events": [
            page_view("2024-07-31T23:58:50"),
            page_view(
                "2024-07-31 23:59:20.123456", "https://shop.example/products", ""
            ),
            cart_add("2024-07-31T23:59:50Z"),
            purchase("2024-08-01T02:00:20+02:00"),
        ],
        **overrides,
    }


def omit_fields(record: dict, *names: str) -> dict:
    return {name: value for name, value in record.items() if name not in names}


def compute_session_key(record: dict, algorithm: str = "sha256") -> str:
    natural_key = ":".join(record[name] for name in schemas.KEY_FIELDS)
    return hashlib.new(algorithm, natural_key.encode()).hexdigest()


def to_text(record) -> str:
    return record if isinstance(record, str) else json.dumps(record)


def to_bytes(record) -> bytes:
    return record if isinstance(record, bytes) else to_text(record).encode()


def envelope(record, **message) -> str:
    data = base64.b64encode(to_bytes(record)).decode()
    return json.dumps({"message": {"data": data, **message}})


def frame(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_lines_df(
    spark: SparkSession, *records, file_name: str = "a.jsonl"
) -> DataFrame:
    rows = [(file_name, n, to_text(record)) for n, record in enumerate(records, 1)]
    return frame(spark, rows, schemas.VISIT_LINE)


def write_dataset(data_dir: Path, **tables) -> str:
    """Write a dataset directory of Parquet files. Omitted tables are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def flatten_events(visit: dict) -> list[dict]:
    """Return a lake visit's events with their details flattened. Missing fields default to None."""
    events = [(element or {}).get("event") or {} for element in visit["events"] or []]
    return [
        defaultdict(lambda: None, {**e, **(e.get("details") or {})}) for e in events
    ]


def list_active_files(table: Table, *periods: str) -> set[str]:
    """Return a table's active data files, optionally limited to the given periods."""
    if periods:
        return set(table.scan(periods).inputFiles())
    return {
        file
        for (file,) in table.read_with_files()
        .select(STORED_IN_COLUMN)
        .distinct()
        .collect()
    }


def list_data_files(directory: str) -> set[str]:
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_after(monkeypatch, target, method: str, when=lambda *args: True) -> None:
    """Patch ``target.method`` to raise once, after completing the first call matching ``when``."""
    original, crashed = getattr(target, method), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if not crashed and when(*args):
            crashed.append(True)
            raise SimulatedCrash(method)
        return result

    monkeypatch.setattr(target, method, wrapper)


class JobWorkspace:
    """Initially empty input and output locations for a job under test."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = str(root)
        self.raw = f"{root}/raw"
        self.feed = f"{root}/feed"
        self.lake = f"{root}/lake"
        self.output = f"{root}/output"
        self.checkpoint = f"{root}/checkpoint"
        self.visits = lake_table(spark, self.lake)
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.dead_letters = DeadLetterStore(spark, f"{root}/dead_letters")
        os.makedirs(self.raw)
        os.makedirs(self.feed)

    def add_file(self, name: str, *records) -> None:
        Path(self.raw, name).write_bytes(
            b"".join(to_bytes(record) + b"\n" for record in records)
        )

    def deliver(self, rows, schema: StructType = schemas.MESSAGE) -> None:
        """Add one file to the feed, setting its mtime so that it is read after earlier files."""
        file_index = len(os.listdir(self.feed))
        staging_path = f"{self.root}/draft.parquet"
        pq.write_table(_to_arrow_table(rows, schema), staging_path)
        os.utime(staging_path, (time.time() + file_index, time.time() + file_index))
        os.rename(staging_path, f"{self.feed}/{file_index:04d}.parquet")

    def publish(self, message_id: int, publish_time: str, record) -> None:
        self.deliver([(message_id, at(publish_time), to_bytes(record))])

    def messages(self, files_per_batch: int | None = None) -> DataFrame:
        return feeds.stream_message_files(self.spark, self.feed, files_per_batch)

    def batch_load(self, **options) -> str:
        locations = self.raw, self.dead_letters.root, self.lake, self.warehouse.root
        return run_batch_load(self.spark, *locations, **options)

    def counts(self) -> list[int]:
        """Return the row counts of sessions, page views, cart additions and purchases."""
        return [df.count() for df in self.warehouse.read().tables.values()]


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
