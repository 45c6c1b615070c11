"""Reports that use bounded-size sketches where exact aggregation would need a full shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.sketches import (
    estimate_distinct,
    distinct_sketch,
    merge_sketches,
)
from footfall.functions.times import LABEL_LENGTHS, day_of
from footfall.operators.star import Star
from footfall.reports.audience import count_user_views
from footfall.reports.journeys import view_sequence

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A theta sketch of 2**15 hashes has a standard error of 0.55%.
_THETA_PRECISION = 15

# Each input partition yields one sketch per page. Tree aggregation avoids merging all in one task.
_MERGE_BRANCHES = 512

# Hash buckets per potential heavy hitter. More buckets mean fewer false-positive candidates.
_BUCKETS_PER_HEAVY_HITTER = 128


def daily_user_summaries(star: Star) -> DataFrame:
    """Return ``page_views`` and a 16 KB user ``sketch`` per ``day``, to be stored for reuse."""
    return (
        count_user_views(star, day_of("timestamp"))
        .groupBy(F.col("period").alias("day"))
        .agg(
            F.sum("page_views").alias("page_views"),
            distinct_sketch("user_id").alias("sketch"),
        )
    )


def unique_users(
    summaries: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Roll up daily summaries into page views and estimated users by day, month and overall."""
    day = F.col("day").cast("string")
    month = F.substring(day, 1, LABEL_LENGTHS["month"])
    periods = {"day": day, "month": month, "all": F.lit("all")}
    return (
        summaries.filter(
            F.col("day").between(first_day.isoformat(), last_day.isoformat())
        )
        .withColumns(periods)
        .unpivot(["page_views", "sketch"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("page_views").alias("page_views"),
            estimate_distinct(merge_sketches("sketch")).alias("users"),
        )
    )


def time_on_page(pageviews: DataFrame) -> DataFrame:
    """Return the sample count and approximate dwell time percentiles, in seconds, per URL."""
    seconds = F.col("stay") / 1e6
    quantiles = F.percentile_approx(
        seconds, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        view_sequence(pageviews)
        .filter(F.col("stay").isNotNull())
        .groupBy("page_url")
        .agg(
            F.count("*").alias("stays"),
            *[quantiles[i].alias(q) for i, q in enumerate(QUANTILES)],
        )
    )


def heavy_referrers(pageviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the referrer URLs that account for at least ``min_share`` of referred page views.

    The first pass counts views in a fixed number of hash buckets. A URL's count cannot exceed its
    bucket's, so the second pass only counts URLs in buckets that meet the threshold. The long tail
    is never shuffled, and the resulting counts are exact.
    """
    referred_views = pageviews.filter(F.col("referrer_url") != "")
    bucket = F.pmod(
        F.xxhash64("referrer_url"), F.lit(round(_BUCKETS_PER_HEAVY_HITTER / min_share))
    )
    bucket_counts = referred_views.groupBy(bucket.alias("counter")).agg(
        F.count("*").alias("views")
    )
    total_views = bucket_counts.select(F.sum("views")).scalar()
    # At most 1 / min_share buckets can meet the threshold.
    heavy_buckets = bucket_counts.withColumn("total_views", total_views).filter(
        _meets_min_share(min_share)
    )
    return (
        referred_views.join(
            F.broadcast(heavy_buckets.drop("views")), bucket == F.col("counter")
        )
        .groupBy("referrer_url", "total_views")
        .agg(F.count("*").alias("views"))
        .filter(_meets_min_share(min_share))
        .select("referrer_url", "views", "total_views")
    )


def audience_overlap(pageviews: DataFrame, num_pages: int = 20) -> DataFrame:
    """Estimate the session union and intersection for each pair of the top ``num_pages`` pages.

    Pages are ranked by views. One sketch is built per page, and only those sketches are combined.
    """
    top_pages = (
        pageviews.filter(F.col("page_url").isNotNull())
        .groupBy("page_url")
        .count()
        .orderBy(F.desc("count"), "page_url")
        .limit(num_pages)
    )
    page_sketches = (
        pageviews.join(F.broadcast(top_pages), "page_url", "left_semi")
        .withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("page_url", "branch")
        .agg(
            F.theta_sketch_agg(F.xxhash64("session_key"), _THETA_PRECISION).alias(
                "sketch"
            )
        )
        .groupBy("page_url")
        .agg(F.theta_union_agg("sketch", _THETA_PRECISION).alias("sketch"))
        .agg(
            F.sort_array(F.collect_list(F.struct("page_url", "sketch"))).alias("pages")
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", _THETA_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return (
        page_sketches.select("pages", F.posexplode("pages").alias("place", "a"))
        .select(
            "a", F.explode(F.slice("pages", F.col("place") + 2, num_pages)).alias("b")
        )
        .select(
            F.col("a.page_url").alias("page_a"),
            F.col("b.page_url").alias("page_b"),
            union_size.alias("either_sessions"),
            F.least(intersection_size, union_size).alias("both_sessions"),
        )
    )


def _meets_min_share(min_share: float) -> Column:
    return F.col("views") / F.col("total_views") >= min_share
