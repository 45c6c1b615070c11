"""Recommend products a user has not yet added to a cart, using item-based collaborative filtering.

The model is a table of each product's nearest neighbours, built from co-occurrence counts that are
partially aggregated before the shuffle. Candidates are scored by summing their neighbour weights
over the user's products, with popular products as a fallback. The cost scales with the number of
cart additions, and the result is deterministic for a given input.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import start_of_day
from footfall.models.quality import report_metrics
from footfall.operators.joins import join_dimension
from footfall.operators.star import Star, unique_sessions
from footfall.runtime import checkpointed
from footfall.sinks.results import publish

NUM_RECOMMENDATIONS = 10
NUM_NEIGHBOURS = 20

# Two products co-occur if they are at most this far apart in a user's deduplicated cart history.
REACH = 3

# Score bonus for the most popular product, small enough to act mainly as a tiebreaker.
_BEST_SELLER_BONUS = 1e-4


def recommend_products(star: Star, holdout_from: date, output_dir: str) -> DataFrame:
    """Train on cart additions before ``holdout_from`` and write ten recommendations per user.

    The hit rate is evaluated on the holdout additions.
    """
    first_added_at = F.min("timestamp").alias("timestamp")
    interactions = checkpointed(
        star.cart_adds.dropna(subset=["product_id", "timestamp"])
        .groupBy("session_key", "product_id")
        .agg(first_added_at)
        .join(unique_sessions(star.sessions, "user_id"), "session_key")
        .groupBy("user_id", "product_id")
        .agg(first_added_at)
        .withColumn("is_early", F.col("timestamp") < start_of_day(holdout_from))
    )
    training_df = interactions.filter("is_early")
    model = publish(train(training_df), f"{output_dir}/model")
    recommendations = publish(
        recommend(model, training_df), f"{output_dir}/recommendations"
    )
    report_metrics(
        interactions.sparkSession, output_dir, evaluate(recommendations, interactions)
    )
    return recommendations


def train(interactions: DataFrame, num_neighbours: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return each product's nearest neighbours (``other_id``) and their weights (``vote``).

    ``interactions`` has one row per ``user_id`` and ``product_id``, with the earliest
    ``timestamp``, so the list collected for each user is bounded by the catalogue size.
    """
    sorted_products = F.sort_array(F.collect_list(F.struct("timestamp", "product_id")))[
        "product_id"
    ]
    start = F.greatest(F.col("place") - REACH, F.lit(0))
    nearby_products = F.slice("products", start + 1, F.col("place") + REACH + 1 - start)
    product_window = Window.partitionBy("product_id")
    weight = F.col("count") / (F.sum("count").over(product_window) + 1)
    return (
        interactions.groupBy("user_id")
        .agg(sorted_products.alias("products"))
        .select("products", F.posexplode("products").alias("place", "product_id"))
        .select("product_id", F.explode(nearby_products).alias("other_id"))
        .filter("product_id != other_id")
        .groupBy("product_id", "other_id")
        .count()
        # Use decimals so that scores do not depend on summation order.
        .withColumn("vote", weight.cast("decimal(8, 7)"))
        .withColumn(
            "rank",
            F.row_number().over(product_window.orderBy(F.desc("count"), "other_id")),
        )
        .filter(F.col("rank") <= num_neighbours)
        .select("product_id", "other_id", "vote")
    )


def recommend(
    model: DataFrame, interactions: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return up to ``top_k`` new products for each user, with their ``rank`` and ``score``."""
    # A single-partition window is acceptable because the catalogue does not grow with traffic.
    popularity_rank = F.row_number().over(Window.orderBy(F.desc("count"), "product_id"))
    product_ranks = checkpointed(
        interactions.groupBy("product_id").count().withColumn("place", popularity_rank)
    )
    product_ranks = product_ranks.select("product_id", "place")
    neighbour_lists = (
        model.join(product_ranks.toDF("other_id", "place"), "other_id")
        .unionByName(
            product_ranks.withColumn("is_own", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("place", "vote", "is_own")).alias("ballot"))
    )
    candidates = join_dimension(
        interactions, neighbour_lists, "product_id", "inner"
    ).select("user_id", F.inline("ballot"))
    # Take enough popular products that top_k remain after excluding the user's own.
    fallback_ranks = F.explode(
        F.sequence(F.lit(1), F.col("count").cast("int") + top_k)
    ).alias("place")
    fallbacks = (
        interactions.groupBy("user_id").count().select("user_id", fallback_ranks)
    )
    score = F.zeroifnull(F.sum("vote")).cast("double") + _BEST_SELLER_BONUS / F.col(
        "place"
    )
    user_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    top_candidates = (
        candidates.unionByName(fallbacks, allowMissingColumns=True)
        .groupBy("user_id", "place")
        .agg(score.alias("score"), F.count("is_own").alias("owned"))
        .filter("owned = 0")
        .withColumn("rank", F.row_number().over(user_window))
        .filter(F.col("rank") <= top_k)
    )
    return join_dimension(top_candidates, product_ranks, "place", "inner").select(
        "user_id", "rank", "product_id", "score"
    )


def evaluate(recommendations: DataFrame, interactions: DataFrame) -> dict:
    """Compute the hit rate over training users who add a new product in the holdout period."""
    num_test_users = F.count_if("is_tested")
    num_hits = F.count_if("is_hit")
    return (
        interactions.join(recommendations, ["user_id", "product_id"], "left")
        .groupBy("user_id")
        .agg(
            (F.bool_or("is_early") & ~F.bool_and("is_early")).alias("is_tested"),
            (F.count("rank") > 0).alias("is_hit"),
        )
        .agg(
            num_test_users.alias("tested_users"),
            num_hits.alias("hits"),
            F.try_divide(num_hits, num_test_users).alias("hit_rate"),
        )
        .first()
        .asDict()
    )
