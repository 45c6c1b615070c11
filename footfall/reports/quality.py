"""Data quality checks on keys, amounts and completeness for the lake and star schema tables."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions import money
from footfall.functions.binding import let
from footfall.functions.counts import length_or_zero, sum_or_zero
from footfall.functions.events import (
    count_events,
    event_fields,
    event_values,
    events_of_type,
)
from footfall.functions.keys import key_text, session_key
from footfall.functions.web import is_valid_location
from footfall.operators.joins import join_dimension
from footfall.operators.ordered import with_forward_rolling_sum
from footfall.operators.star import Star, count_events_per_session
from footfall.operators.summaries import build_summary_rows
from footfall.runtime import checkpointed
from footfall.schemas import CART_ADD, KEY_FIELDS, PAGE_VIEW, PURCHASE


def session_id_collisions(sessions: DataFrame) -> DataFrame:
    """Find session ids shared by multiple users or devices.

    These collisions are why joins use ``session_key`` instead of ``session_id``.
    """
    return (
        sessions.groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_key").alias("session_keys"),
        )
        .filter(F.col("session_keys") > 1)
    )


def session_key_crosswalk(visits: DataFrame) -> DataFrame:
    """Map each session's SHA-1 key to its SHA-256 key, for joins across the two warehouse types.

    Colons in ids are not escaped, so a key is flagged ``ambiguous`` when different ids
    concatenate to the same string.
    """
    return (
        visits.dropna(subset=KEY_FIELDS)
        .groupBy(*KEY_FIELDS)
        .agg(F.count("*").alias("visits"))
        .select(
            *KEY_FIELDS,
            session_key("sha1").alias("sha1_key"),
            session_key("sha256").alias("sha256_key"),
            "visits",
            (F.count("*").over(Window.partitionBy(key_text())) > 1).alias("ambiguous"),
        )
    )


def purchase_amount_audit(purchases: DataFrame) -> DataFrame:
    """Compare order amounts to item totals and label each ``ok``, ``float_noise`` or ``mismatch``."""
    line_totals = F.transform(
        "items", lambda item: money.line_value(item["price"], item["quantity"])
    )
    amount = F.col("amount")
    items_total = F.col("items_total")
    status = (
        F.when(amount == items_total, "ok")
        .when(money.rounded(amount) == items_total, "float_noise")
        .otherwise("mismatch")
    )
    return purchases.withColumn(
        "items_total", let(money.sum_array(line_totals), money.as_double)
    ).select("session_key", "order_id", "amount", "items_total", status.alias("status"))


def reconcile_visit_totals(visits: DataFrame) -> DataFrame:
    """Check whether joining page views to sessions preserves the row count, per candidate join key.

    The join can be enormous, so it is never materialized. Its size is computed as the sum of
    views times sessions over all key values. A size that overflows 64 bits is returned as null.
    """
    keyed_visits = visits.select(
        count_events(PAGE_VIEW).alias("views"),
        "session_id",
        key_text().alias("session_key"),
    ).unpivot("views", ["session_id", "session_key"], "join_key", "key")
    key_counts = keyed_visits.groupBy("join_key", "key").agg(
        F.sum("views").alias("views"), F.count("key").alias("sessions")
    )

    def build_join_totals(label: str, join_key: str, match_count: Column) -> Column:
        views = F.when(F.col("join_key") == join_key, F.col("views"))
        fanout = F.greatest(match_count, F.lit(1)).cast("decimal(18,0)")
        return F.struct(
            F.lit(label).alias("join_key"),
            sum_or_zero(views).alias("page_total"),
            sum_or_zero(views * fanout).alias("joined_total"),
        )

    session_count = F.col("sessions")
    return build_summary_rows(
        key_counts,
        build_join_totals("session_id", "session_id", session_count),
        build_join_totals("session_key", "session_key", session_count),
        build_join_totals(
            "unique_session_key", "session_key", F.least(session_count, F.lit(1))
        ),
    ).select(
        "join_key",
        "page_total",
        F.col("joined_total").try_cast("bigint"),
        (F.col("page_total") == F.col("joined_total")).alias("matches"),
    )


def lake_null_profile(visits: DataFrame) -> DataFrame:
    """Count null, empty and distinct values per event type and field."""
    detail_fields = [name for name in schemas.DETAILS.names if name != "items"]
    string_columns = {"timestamp": F.unix_micros("timestamp").cast("string")}
    for name in detail_fields:
        is_string = schemas.DETAILS[name].dataType == schemas.STRING
        # Adding zero normalizes -0.0 to 0.0 before the cast.
        string_columns[name] = (
            F.col(name) if is_string else (F.col(name) + 0).cast("string")
        )
    value = F.col("value")
    event_count = F.col("count")
    return (
        visits.select(F.inline(event_fields("event_type", *string_columns)))
        .withColumns(string_columns)
        .unpivot("event_type", list(string_columns), "field", "value")
        .groupBy("event_type", "field", "value")
        .count()
        .groupBy("event_type", "field")
        .agg(
            F.sum(event_count).alias("event_count"),
            sum_or_zero(F.when(value.isNull(), event_count)).alias("null_count"),
            sum_or_zero(F.when(value == "", event_count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
        )
    )


def api_rule_violations(visits: DataFrame) -> DataFrame:
    """Count the lake records that violate each rule of the published visit schema, in one scan."""

    def check_allowed_values(values: Column, allowed) -> Column:
        return F.transform(values, lambda value: value.isin(*allowed))

    def check_not_null(event_type: str, *field_names: str) -> Column:
        return F.transform(
            events_of_type(event_type, *field_names),
            lambda event: reduce(
                and_, (event[name].isNotNull() for name in field_names)
            ),
        )

    items = F.flatten(F.array_compact(events_of_type(PURCHASE, "items")["items"]))
    # Each rule yields an array per visit, with one boolean per applicable record.
    # Both false and null elements count as violations.
    rule_checks = {
        "device_type": check_allowed_values(
            F.array("device_type"), schemas.DEVICE_TYPES
        ),
        "geolocation": F.array(is_valid_location(F.col("geolocation"))),
        "event_type": check_allowed_values(
            event_values("event_type"), schemas.REQUIRED_DETAILS
        ),
        "timestamp": F.transform(event_values("timestamp"), F.isnotnull),
        "page_url": check_not_null(PAGE_VIEW, "page_url"),
        "cart_category": check_allowed_values(
            events_of_type(CART_ADD, "category")["category"], schemas.CATEGORIES
        ),
        "cart_fields": check_not_null(
            CART_ADD, "product_id", "product_name", "price", "quantity"
        ),
        "purchase_fields": check_not_null(
            PURCHASE, *schemas.REQUIRED_DETAILS[PURCHASE]
        ),
        "item_category": check_allowed_values(items["category"], schemas.CATEGORIES),
    }
    rule_metrics = [
        F.struct(
            F.lit(rule).alias("rule"),
            sum_or_zero(length_or_zero(rule)).alias("checked"),
            sum_or_zero(length_or_zero(F.array_remove(rule, True))).alias("violations"),
        )
        for rule in rule_checks
    ]
    return build_summary_rows(visits.withColumns(rule_checks), *rule_metrics)


def star_integrity(star: Star) -> DataFrame:
    """Report duplicate rows, duplicate keys, orphans and null timestamps, one row per star table.

    ``unmatched_rows`` counts events without a session, or sessions without any events.
    """
    table_counts = []
    for name, df in star.tables.items():
        is_null_timestamp = (
            F.col("timestamp").isNull() if "timestamp" in df.columns else F.lit(False)
        )
        table_counts.append(
            df.groupBy(*df.columns)
            .count()
            .select(
                F.lit(name).alias("table"),
                "session_key",
                "count",
                is_null_timestamp.alias("no_time"),
            )
        )

    def build_key_metrics(table_name: str) -> Column:
        occurrences = F.when(F.col("table") == table_name, F.col("count"))
        return F.struct(
            F.sum(occurrences).alias("rows"),
            F.sum(occurrences - 1).alias("repeats"),
            F.sum(F.when(F.col("no_time"), occurrences)).alias("null_times"),
        ).alias(table_name)

    def build_table_metrics(table_name: str) -> Column:
        row_count = F.col(f"{table_name}.rows")
        related_tables = (
            schemas.EVENT_TABLES
            if table_name == schemas.SESSIONS
            else [schemas.SESSIONS]
        )
        is_unmatched = F.coalesce(
            *[f"{table}.rows" for table in related_tables]
        ).isNull()
        return F.struct(
            F.lit(table_name).alias("table_name"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(f"{table_name}.repeats").alias("repeated_rows"),
            F.count(row_count).alias("session_keys"),
            F.zeroifnull(F.max(row_count)).alias("largest_key_rows"),
            sum_or_zero(F.when(is_unmatched, row_count)).alias("unmatched_rows"),
            sum_or_zero(f"{table_name}.null_times").alias("null_times"),
        )

    key_metrics = (
        reduce(DataFrame.unionByName, table_counts)
        .groupBy("session_key")
        .agg(*map(build_key_metrics, star.tables))
    )
    return build_summary_rows(key_metrics, *map(build_table_metrics, star.tables))


def suspected_bot_sessions(
    pageviews: DataFrame, min_views: int = 20, window: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find sessions with at least ``min_views`` distinct page views in any rolling ``window``."""
    timestamped_views = pageviews.filter(F.col("timestamp").isNotNull())
    # Most sessions have too few views in total, so filter them out before shuffling page views.
    candidate_sessions = count_events_per_session(timestamped_views, "views").filter(
        F.col("views") >= min_views
    )
    views = checkpointed(
        join_dimension(
            timestamped_views, candidate_sessions, "session_key", "left_semi"
        ).distinct()
    )
    views_per_timestamp = views.groupBy("session_key", "timestamp").agg(
        F.count("*").alias("views")
    )
    peaks = (
        with_forward_rolling_sum(
            views_per_timestamp, ["session_key"], "timestamp", "views", window, "burst"
        )
        .filter(F.col("burst") >= min_views)
        .groupBy("session_key")
        .agg(
            F.max("burst").alias("peak_views"),
            F.min_by("timestamp", F.struct(-F.col("burst"), "timestamp")).alias(
                "peak_start"
            ),
        )
    )
    totals = views.groupBy("session_key").agg(
        F.count("*").alias("views"),
        F.count_distinct("page_url").alias("distinct_pages"),
    )
    return peaks.join(totals, "session_key")
