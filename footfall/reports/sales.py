"""Reports on sales, cart activity, price history and purchase attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.functions.counts import length_or_zero, sum_or_zero
from footfall.functions.times import month_of
from footfall.functions.web import DIRECT, host
from footfall.operators.lake import get_events_by_type
from footfall.operators.ordered import as_of_join, with_adjacent_rows, with_running_max
from footfall.operators.star import (
    Star,
    sold_items,
    get_sold_products,
    unique_sessions,
    with_sessions,
)
from footfall.runtime import checkpointed
from footfall.schemas import CART_ADD

OTHERS_LABEL = "Others"


def sales_by_category(purchases: DataFrame) -> DataFrame:
    """Aggregate units and revenue per category, using line items rather than order amounts."""
    return (
        sold_items(purchases)
        .groupBy("category")
        .agg(
            sum_or_zero("quantity").alias("units"),
            money.total(_line_value()).alias("revenue"),
        )
    )


def sales_cube(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build a sales cube over month, device and category. ``all_*`` flags rolled-up dimensions."""
    grouping_flags = {
        "month": "all_months",
        "device_type": "all_devices",
        "category": "all_categories",
    }
    return (
        sold_items(purchases)
        .groupBy("session_key", month_of("timestamp").alias("month"), "category")
        .agg(
            sum_or_zero("quantity").alias("units"),
            money.subtotal(_line_value()).alias("revenue"),
        )
        .join(unique_sessions(sessions, "device_type"), "session_key", "left")
        .cube(*grouping_flags)
        .agg(
            *[
                (F.grouping(dimension) == 1).alias(flag)
                for dimension, flag in grouping_flags.items()
            ],
            F.sum("units").alias("units"),
            money.total("revenue").alias("revenue"),
            F.count_distinct("session_key").alias("buying_sessions"),
        )
        .select(
            *grouping_flags.values(),
            *grouping_flags,
            "units",
            "revenue",
            "buying_sessions",
        )
    )


def popular_items(
    cart_adds: DataFrame, purchases: DataFrame, top_n: int = 14
) -> DataFrame:
    """Rank the ``top_n`` product names by cart additions, units added to carts and units sold.

    For each measure, any remaining products are aggregated into an ``Others`` row.
    """
    cart_metrics = (
        cart_adds.groupBy("product_name")
        .agg(
            F.count("*").alias("cart_events"),
            sum_or_zero("quantity").alias("cart_units"),
        )
        .unpivot("product_name", ["cart_events", "cart_units"], "measure", "value")
    )
    sales_metrics = (
        sold_items(purchases)
        .groupBy("product_name")
        .agg(
            F.lit("sold_units").alias("measure"), sum_or_zero("quantity").alias("value")
        )
    )
    metrics = cart_metrics.unionByName(sales_metrics)
    # The rank filter lets Spark limit each input partition to its top N before the shuffle.
    rank_window = Window.partitionBy("measure").orderBy(
        F.desc("value"), F.asc_nulls_last("product_name")
    )
    top_products = metrics.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    others = (
        metrics.groupBy("measure")
        .agg(F.sum("value").alias("overall"), F.count("*").alias("names"))
        .filter(F.col("names") > top_n)
        .join(
            top_products.groupBy("measure").agg(F.sum("value").alias("leading")),
            "measure",
        )
        .select(
            "measure",
            F.lit(top_n + 1).alias("rank"),
            F.lit(OTHERS_LABEL).alias("product_name"),
            (F.col("overall") - F.col("leading")).alias("value"),
        )
    )
    return top_products.select(*others.columns).unionByName(others)


def cart_preview(visits: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` cart additions from the lake, sorted for deterministic output."""
    cart_adds = get_events_by_type(visits, CART_ADD, "product_name", "items").select(
        "session_id",
        F.col("product_name").alias("product"),
        length_or_zero("items").alias("item_count"),
    )
    return cart_adds.orderBy(*map(F.asc_nulls_last, cart_adds.columns)).limit(limit)


def product_price_history(cart_adds: DataFrame) -> DataFrame:
    """Build each product's price history as contiguous, non-overlapping intervals (SCD Type 2).

    If a product has multiple prices at the same timestamp, the lowest is used.
    """
    observations = (
        cart_adds.withColumn("price", money.rounded(F.col("price")))
        .dropna(subset=["product_id", "timestamp", "price"])
        .groupBy("product_id", "timestamp")
        .agg(F.min("price").alias("price"))
    )
    price = F.col("price")
    adjacent_prices = with_adjacent_rows(
        observations, ["product_id"], ["timestamp"], ["timestamp", "price"]
    )
    interval_start = F.when(
        ~price.eqNullSafe(F.col("previous.price")), F.col("timestamp")
    )
    interval_end = F.when(price != F.col("next.price"), F.col("next.timestamp"))
    changes = checkpointed(
        adjacent_prices.select(
            *observations.columns,
            interval_start.alias("starts"),
            interval_end.alias("ends"),
        )
    )
    return (
        with_running_max(
            changes, ["product_id"], "timestamp", F.col("starts"), "valid_from"
        )
        .groupBy("product_id", "valid_from")
        .agg(
            F.max("ends").alias("valid_to"),
            F.min("price").alias("price"),
            F.count("*").alias("observations"),
        )
    )


def abandoned_carts(
    cart_adds: DataFrame,
    purchases: DataFrame,
    conversion_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute cart abandonment metrics per product.

    A cart addition is abandoned if the same session does not purchase the product within
    ``conversion_window``.
    """
    join_keys = ["session_key", "product_id"]
    distinct_adds = cart_adds.dropna(subset=["product_id", "timestamp"]).distinct()
    purchased_items = (
        get_sold_products(purchases).select(*join_keys, "timestamp").dropna()
    )
    cart_items = distinct_adds.select(
        *join_keys, "timestamp", _line_value().alias("value")
    )
    is_abandoned = F.col("match").isNull()
    return (
        as_of_join(
            cart_items,
            purchased_items,
            join_keys,
            "timestamp",
            conversion_window,
            forward=True,
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("cart_adds"),
            F.count_if(is_abandoned).alias("abandoned"),
            (F.count_if(is_abandoned) / F.count("*")).alias("abandoned_share"),
            money.total(F.when(is_abandoned, F.col("value"))).alias("abandoned_value"),
        )
    )


def purchase_attribution(
    star: Star, site_host: str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to the user's last external referrer across sessions (last touch)."""
    # Most referrers are internal, and a prefix check filters them out cheaply.
    is_internal = F.col("referrer_url").startswith(f"https://{site_host}/")
    external_referrals = (
        star.pageviews.filter(F.col("timestamp").isNotNull() & ~is_internal)
        .select("session_key", "timestamp", host(F.col("referrer_url")).alias("source"))
        .filter(F.col("source") != site_host.lower())
    )
    distinct_orders = star.purchases.distinct().select(
        "session_key", "timestamp", "amount"
    )
    # Union touchpoints and orders so that a single join looks up user_id for both.
    events = checkpointed(
        external_referrals.unionByName(distinct_orders, allowMissingColumns=True)
    )
    events = checkpointed(
        with_sessions(events, star.sessions, "user_id").drop("session_key")
    )
    touchpoints = events.drop("amount").dropna()
    orders = events.filter(F.col("source").isNull()).drop("source")
    is_attributable = F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    return (
        as_of_join(
            orders.filter(is_attributable),
            touchpoints,
            ["user_id"],
            "timestamp",
            lookback,
        )
        .unionByName(orders.filter(~is_attributable), allowMissingColumns=True)
        .groupBy(F.coalesce("match.source", F.lit(DIRECT)).alias("source"))
        .agg(
            F.count("*").alias("purchases"),
            money.total(money.cents(F.col("amount"))).alias("revenue"),
        )
    )


def _line_value() -> Column:
    return money.line_value(F.col("price"), F.col("quantity"))
