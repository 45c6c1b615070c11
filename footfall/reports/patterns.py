"""Market basket analysis of purchases and sequential pattern mining of page views."""

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import events_of_type
from footfall.operators.joins import join_dimension
from footfall.operators.star import get_sold_products
from footfall.runtime import checkpointed
from footfall.schemas import PAGE_VIEW

# Maximum number of products in a basket that is exploded into pairs before the shuffle.
NARROW_BASKET = 32


def baskets(purchases: DataFrame) -> DataFrame:
    """Return the sorted, distinct ``products`` of each order, merging duplicate submissions.

    A basket is a set, so its size is bounded by the size of the catalogue.
    """
    return (
        get_sold_products(purchases)
        .dropna(subset="order_id")
        .groupBy("session_key", "order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .select("products")
    )


def products_bought_together(
    purchases: DataFrame, top: int = 5, min_baskets: int = 2
) -> DataFrame:
    """For each product, return the ``top`` products that co-occur with it in the most baskets.

    Identical baskets are merged first. Narrow baskets yield a bounded number of pairs per product,
    which are aggregated map-side. Wide baskets are not exploded into pairs before the shuffle, but
    are still fully counted by :func:`_add_wide_basket_counts`.
    """
    distinct_baskets = checkpointed(
        baskets(purchases).groupBy("products").agg(F.count("*").alias("copies"))
    )
    total_baskets = distinct_baskets.agg(F.sum("copies")).first()[0]
    is_narrow = F.array_size("products") <= NARROW_BASKET
    basket_items = distinct_baskets.withColumn("product_id", F.explode("products"))
    pair_counts = (
        basket_items.filter(is_narrow)
        .withColumn(
            "other_id", F.explode(F.array_remove("products", F.col("product_id")))
        )
        .groupBy("product_id", "other_id")
        .agg(F.sum("copies").alias("baskets"))
    )
    pair_counts = _add_wide_basket_counts(
        pair_counts, distinct_baskets.filter(~is_narrow)
    )
    rank_window = Window.partitionBy("shard", "product_id").orderBy(
        F.desc("baskets"), "other_id"
    )
    product_counts = basket_items.groupBy("product_id").agg(
        F.sum("copies").alias("own")
    )
    top_pairs = (
        pair_counts.filter(F.col("baskets") >= min_baskets)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .join(product_counts, "product_id")
    )
    confidence = F.col("baskets") / F.col("own")
    return join_dimension(
        top_pairs, product_counts.toDF("other_id", "others"), "other_id"
    ).select(
        "product_id",
        "rank",
        "other_id",
        "baskets",
        confidence.alias("confidence"),
        (confidence * F.lit(total_baskets) / F.col("others")).alias("lift"),
    )


def frequent_baskets(
    purchases: DataFrame, min_baskets: int = 3, support_denominator: int = 500
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets with support >= 1 / ``support_denominator``."""
    orders = checkpointed(baskets(purchases))
    total_baskets = orders.count()
    fp_growth = FPGrowth(
        itemsCol="products",
        minSupport=_min_support(total_baskets, min_baskets, support_denominator),
    )
    return (
        fp_growth.fit(orders)
        .freqItemsets.filter(F.col("freq") >= min_baskets)
        .select(
            F.array_join(F.sort_array("items"), ",").alias("products"),
            F.array_size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / total_baskets).alias("support"),
        )
    )


def frequent_page_sequences(
    visits: DataFrame,
    min_visits: int = 5,
    support_denominator: int = 200,
    max_pages: int = 5,
) -> DataFrame:
    """Find frequent sequences of two or more pages in lake visits, with gaps allowed."""
    pages = F.array_compact(events_of_type(PAGE_VIEW, "page_url")["page_url"])
    paths = visits.select(
        F.transform(pages, lambda page: F.array(page)).alias("sequence")
    )
    paths = checkpointed(paths.filter(F.array_size("sequence") > 0))
    total_paths = paths.count()
    min_support = _min_support(total_paths, min_visits, support_denominator)
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=max_pages)
    return (
        prefix_span.findFrequentSequentialPatterns(paths)
        .filter((F.array_size("sequence") > 1) & (F.col("freq") >= min_visits))
        .select(
            F.array_join(F.flatten("sequence"), " > ").alias("pages"),
            F.array_size("sequence").alias("page_count"),
            F.col("freq").alias("visits"),
            (F.col("freq") / total_paths).alias("support"),
        )
    )


def _add_wide_basket_counts(
    pair_counts: DataFrame, wide_baskets: DataFrame
) -> DataFrame:
    """Add the pairs in ``wide_baskets`` to ``pair_counts``, partitioning the result by ``shard``.

    Products are hash-partitioned into shards. Each wide basket is replicated once to every shard
    holding one of its products, so its pairs are generated, summed and ranked without a shuffle.
    """
    num_shards = int(pair_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_shard(product: Column) -> Column:
        return F.pmod(F.xxhash64(product), F.lit(num_shards))

    basket_shards = F.array_distinct(F.transform("products", get_shard))
    sharded_baskets = wide_baskets.withColumn("shard", F.explode(basket_shards)).select(
        "shard",
        F.filter(
            "products", lambda product: get_shard(product) == F.col("shard")
        ).alias("owners"),
        F.col("products").alias("partners"),
        "copies",
    )
    sharded_pairs = pair_counts.select(
        get_shard(F.col("product_id")),
        F.array("product_id"),
        F.array("other_id"),
        "baskets",
    )
    return (
        sharded_baskets.union(sharded_pairs)
        .repartition(num_shards, "shard")
        .withColumn("product_id", F.explode("owners"))
        .withColumn("other_id", F.explode("partners"))
        .filter("product_id != other_id")
        .groupBy("shard", "product_id", "other_id")
        .agg(F.sum("copies").alias("baskets"))
    )


def _min_support(total: int, min_count: int, support_denominator: int) -> float:
    """Return a ``minSupport`` that MLlib rounds up to the exact target count despite float error."""
    target_count = max(min_count, math.ceil(total / support_denominator))
    return min(1.0, (target_count - 0.5) / max(total, 1))
