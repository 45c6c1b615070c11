"""Streaming sales metrics: orders and revenue, trending products, and abandoned cart recovery."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.functions.counts import sum_array
from footfall.functions.events import valid_events_of_type
from footfall.operators.ordered import as_of_join
from footfall.runtime import run_concurrently
from footfall.schemas import (
    CART_ADD,
    INTEGER,
    DOUBLE,
    PURCHASE,
    STRING,
    TIME,
    make_struct,
)
from footfall.sinks.tables import Layout, Table
from footfall.streaming.runner import (
    MicroBatch,
    LateDeliveries,
    StreamJob,
    read_late_messages,
    window_end,
    time_window,
)
from footfall.streaming.visits import valid_events, valid_visits

QUARTER_HOUR = timedelta(minutes=15)
TREND_WINDOW = timedelta(hours=1)
TRENDING_TOP_N = 5
RECOVERY_TIMEOUT = timedelta(hours=2)

_SALES_OUTPUT = "sales"
# Purchase event columns, ordered so that the minimum struct is an order's earliest event.
_ORDER_EVENT_COLUMNS = ["publish_time", "message_id", "event_index", "amount", "units"]
_ORDER_KEY = ["session_key", "order_id"]
_ORDER_SCHEMA = make_struct(
    session_key=STRING,
    order_id=STRING,
    window_end=TIME,
    publish_time=TIME,
    amount=DOUBLE,
    units=INTEGER,
)
_SALES_SCHEMA = make_struct(
    window_end=TIME, order_count=INTEGER, revenue=DOUBLE, units=INTEGER
)
_PRODUCT_SCHEMA = make_struct(
    message_id=INTEGER, user_id=STRING, publish_time=TIME, product_id=STRING
)
_CART_OUTCOME_SCHEMA = make_struct(
    message_id=INTEGER,
    product_id=STRING,
    user_id=STRING,
    abandoned_at=TIME,
    recovered_at=TIME,
)


def report_sales(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Append orders, revenue and units per quarter hour, counting each order at its first event.

    Each order is written once to the ``orders`` table. Its key stays in the state store, so
    duplicates submitted weeks later are detected without any batch reading historical data.
    """
    orders = _orders_table(job.spark, folder)
    sales = Table(
        job.spark,
        f"{folder}/sales",
        _SALES_SCHEMA,
        Layout("day", time_column="window_end"),
    )
    first_events_per_window = (
        job.watermarked(_extract_order_events(messages))
        .groupBy(time_window(QUARTER_HOUR), *_ORDER_KEY)
        .agg(F.min(F.struct(*_ORDER_EVENT_COLUMNS)).alias("first"))
        .select(*_ORDER_KEY, F.col("window.end").alias("window_end"), "first")
    )
    # Add a null-window marker per finalized row. Deduplication keeps only an order's first marker.
    window_or_marker = F.explode(F.array("window_end", F.lit(None)))
    marked_orders = first_events_per_window.withColumn(
        "window_end", window_or_marker
    ).dropDuplicates([*_ORDER_KEY, "window_end"])

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_orders = _select_new_orders(batch_df)
        writes = [
            partial(orders.append, new_orders, batch.load_id),
            partial(sales.append, _aggregate_sales(new_orders), batch.load_id),
        ]
        run_concurrently(job.spark, writes)

    late_deliveries = LateDeliveries(messages, folder, window_end(QUARTER_HOUR))
    job.on_closed(_SALES_OUTPUT, marked_orders, write_batch, late_deliveries)
    return sales


def corrected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute sales for closed 15-minute windows, including late-arriving orders.

    Each order still counts once. If a late event was published before the one already counted,
    the order moves to the late event's window. On a tie, the already counted event is kept.
    """
    late_events = _extract_order_events(
        read_late_messages(spark, folder, _SALES_OUTPUT)
    )
    events = (
        _orders_table(spark, folder)
        .read()
        .unionByName(late_events, allowMissingColumns=True)
    )
    first_events = events.groupBy(*_ORDER_KEY).agg(
        F.min(F.struct(*_ORDER_EVENT_COLUMNS)).alias("first")
    )
    return _aggregate_sales(
        first_events.select("first.*").withColumn(
            "window_end", window_end(QUARTER_HOUR)
        )
    )


def rank_trending_products(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Append the last hour's top products by cart adds every 15 minutes, deduplicating messages."""
    cart_product_ids = F.array_compact(
        valid_events_of_type(CART_ADD, "product_id")["product_id"]
    )
    summaries = (
        valid_visits(messages, "product_id")
        .select("message_id", "publish_time", cart_product_ids.alias("carted"))
        .filter(F.size("carted") > 0)
    )
    counts = (
        job.settled(summaries)
        .select("publish_time", F.explode("carted").alias("product_id"))
        .groupBy(time_window(TREND_WINDOW, every=QUARTER_HOUR), "product_id")
        .agg(F.count("*").alias("cart_adds"))
        .select(F.col("window.end").alias("window_end"), "product_id", "cart_adds")
    )
    late_deliveries = LateDeliveries(messages, folder)
    return job.append_to(
        "trending_products", counts, "window_end", late_deliveries, _top_products
    )


def track_cart_recovery(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Append each abandoned cart product with its user's purchase time within two hours, if any.

    A stream-stream join would pair every cart of a very active user with each of their purchases.
    Instead, both sides are stored once the watermark passes their messages. When it passes a cart's
    recovery timeout, the cart is read back and matched to the next purchase with an as-of join.
    """
    daily_layout = Layout("day", time_column="publish_time")
    product_tables = {
        status: Table(
            job.spark, f"{folder}/{status}_products", _PRODUCT_SCHEMA, daily_layout
        )
        for status in ("bought", "abandoned")
    }
    outcomes = Table(
        job.spark,
        f"{folder}/cart_outcomes",
        _CART_OUTCOME_SCHEMA,
        Layout("day", time_column="abandoned_at"),
    )
    purchased_product_ids = F.flatten(
        F.array_compact(valid_events_of_type(PURCHASE, "items")["items"])
    )["product_id"]
    cart_product_ids = valid_events_of_type(CART_ADD, "product_id")["product_id"]
    message_columns = ["message_id", "user_id", "publish_time"]
    publish_time = F.col("publish_time")
    summaries = (
        valid_visits(messages, "product_id", "items")
        .select(
            *message_columns,
            F.array_compact(F.array_distinct(purchased_product_ids)).alias("bought"),
            F.array_compact(
                F.array_except(cart_product_ids, purchased_product_ids)
            ).alias("abandoned"),
        )
        .filter(F.size("bought") + F.size("abandoned") > 0)
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch_df.isEmpty():
            for status, table in product_tables.items():
                products = batch_df.select(
                    *message_columns, F.explode(status).alias("product_id")
                )
                table.append(products, batch.load_id)
        previous_watermark, watermark = job.closed_by(batch)
        if previous_watermark == watermark:
            return
        lookback_start = previous_watermark - RECOVERY_TIMEOUT
        purchases, carts = (
            table.read(lookback_start.date(), watermark.date()).filter(
                publish_time > lookback_start
            )
            for table in product_tables.values()
        )
        matched = as_of_join(
            carts.filter(publish_time <= watermark - RECOVERY_TIMEOUT),
            purchases.drop("message_id"),
            ["user_id", "product_id"],
            "publish_time",
            within=RECOVERY_TIMEOUT,
            forward=True,
            inclusive=False,
        )
        time_columns = {
            "abandoned_at": publish_time,
            "recovered_at": F.col("match.publish_time"),
        }
        outcomes.append(
            matched.withColumns(time_columns).select(*_CART_OUTCOME_SCHEMA.names),
            batch.load_id,
        )

    late_deliveries = LateDeliveries(messages, folder)
    job.on_closed(
        "cart_recovery",
        job.settled(summaries),
        write_batch,
        late_deliveries,
        even_if_empty=True,
    )
    return outcomes


def _orders_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/orders",
        _ORDER_SCHEMA,
        Layout("day", _ORDER_KEY, "window_end"),
    )


def _extract_order_events(messages: DataFrame) -> DataFrame:
    return (
        valid_events(messages, PURCHASE, "order_id", "amount", "items")
        .filter(F.col("order_id").isNotNull())
        .withColumn("units", sum_array(F.col("items.quantity")))
        .select(*_ORDER_KEY, *_ORDER_EVENT_COLUMNS)
    )


def _aggregate_sales(orders: DataFrame) -> DataFrame:
    return orders.groupBy("window_end").agg(
        F.count("*").alias("order_count"),
        money.total(money.cents(F.col("amount"))).alias("revenue"),
        F.try_sum("units").alias("units"),
    )


def _select_new_orders(batch_df: DataFrame) -> DataFrame:
    """Return the first event of each new order, identified by its null-window marker row."""
    return (
        batch_df.groupBy(*_ORDER_KEY)
        .agg(
            F.bool_or(F.isnull("window_end")).alias("is_new"),
            F.min("window_end").alias("window_end"),
            F.min("first").alias("first"),
        )
        .filter("is_new")
        .select(*_ORDER_KEY, "window_end", "first.*")
        .select(*_ORDER_SCHEMA.names)
    )


def _top_products(counts: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("window_end").orderBy(
        F.desc("cart_adds"), "product_id"
    )
    return (
        counts.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= TRENDING_TOP_N)
        .select("window_end", "rank", "product_id", "cart_adds")
    )
