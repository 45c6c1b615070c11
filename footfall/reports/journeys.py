"""Reports on the sequence and timing of events within a visit or session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.functions.binding import let
from footfall.functions.counts import length_or_zero
from footfall.functions.events import (
    count_events,
    events_of_type,
    first_time,
    last_time,
)
from footfall.functions.times import (
    micros,
    micros_between,
    seconds_between,
    window_start,
)
from footfall.operators.joins import join_dimension
from footfall.operators.ordered import compute_exact_medians, with_adjacent_rows
from footfall.operators.star import (
    COUNT_NAMES,
    Star,
    count_events_per_session,
    unique_sessions,
)
from footfall.runtime import checkpointed
from footfall.schemas import CART_ADD, KEY_FIELDS, PAGE_VIEW

# Session timeout: a user inactive for longer than this is considered to have left.
INACTIVITY_GAP = timedelta(minutes=30)


def visit_features(visits: DataFrame) -> DataFrame:
    """Compute one flat row of features per lake visit, without a shuffle."""

    def get_earliest_view(views: Column) -> Column:
        position = F.array_position(views["timestamp"], F.array_min(views["timestamp"]))
        return F.get(views, F.coalesce(position, F.lit(1)).cast("int") - 1)

    pages = F.array_compact(events_of_type(PAGE_VIEW, "page_url")["page_url"])
    cart_line_values = F.transform(
        events_of_type(CART_ADD, "price", "quantity"),
        lambda cart_add: money.line_value(cart_add["price"], cart_add["quantity"]),
    )
    landing_view = let(
        events_of_type(PAGE_VIEW, "timestamp", "page_url", "referrer_url"),
        get_earliest_view,
    )
    return visits.withColumn("landing", landing_view).select(
        *KEY_FIELDS,
        *[
            count_events(event_type).alias(name)
            for event_type, name in COUNT_NAMES.items()
        ],
        length_or_zero(F.array_distinct(pages)).alias("distinct_pages"),
        let(money.sum_array(cart_line_values), money.as_double).alias("cart_value"),
        first_time().alias("started_at"),
        seconds_between(first_time(), last_time()).alias("duration_seconds"),
        F.col("landing.page_url").alias("landing_url"),
        F.col("landing.referrer_url").alias("entry_referrer"),
    )


def view_sequence(pageviews: DataFrame) -> DataFrame:
    """Return distinct views that have a timestamp and URL, with session navigation columns.

    ``is_entry`` is true if no view precedes within ``INACTIVITY_GAP``. ``next_url`` and ``stay``
    (dwell time in microseconds) are null unless another view follows within that gap.
    """
    sort_columns = ["timestamp", "page_url"]
    views = pageviews.select("session_key", *sort_columns).dropna().distinct()
    previous_within_gap = micros_between("previous.timestamp", "timestamp") <= micros(
        INACTIVITY_GAP
    )
    dwell_micros = micros_between("timestamp", "next.timestamp")
    next_within_gap = dwell_micros <= micros(INACTIVITY_GAP)
    return with_adjacent_rows(
        views, ["session_key"], sort_columns, sort_columns
    ).select(
        *views.columns,
        F.coalesce(~previous_within_gap, F.lit(True)).alias("is_entry"),
        F.when(next_within_gap, F.col("next.page_url")).alias("next_url"),
        F.when(next_within_gap, dwell_micros).alias("stay"),
    )


def page_transitions(pageviews: DataFrame) -> DataFrame:
    """Count in-session page transitions, with each one's share of its source page's total."""
    transitions = checkpointed(
        view_sequence(pageviews)
        .filter(F.col("next_url").isNotNull())
        .groupBy(F.col("page_url").alias("from_url"), F.col("next_url").alias("to_url"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("session_key").alias("session_keys"),
        )
    )
    outgoing_totals = transitions.groupBy("from_url").agg(
        F.sum("moves").alias("leaving")
    )
    return join_dimension(transitions, outgoing_totals, "from_url").select(
        *transitions.columns, (F.col("moves") / F.col("leaving")).alias("share")
    )


def page_engagement(pageviews: DataFrame) -> DataFrame:
    """Return views, entries, exits, bounces and mean time on page per URL."""
    is_exit = F.col("stay").isNull()
    return (
        view_sequence(pageviews)
        .groupBy("page_url")
        .agg(
            F.count("*").alias("views"),
            F.count_if("is_entry").alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(F.col("is_entry") & is_exit).alias("bounces"),
            (F.avg("stay") / 1e6).alias("mean_seconds"),
        )
    )


def conversion_funnel(star: Star) -> DataFrame:
    """Return sessions per funnel step (view, cart, purchase) and median time to convert by device."""
    first_views = star.pageviews.groupBy("session_key").agg(
        F.min("timestamp").alias("viewed_at")
    )
    sessions = checkpointed(
        unique_sessions(star.sessions, "device_type")
        .join(first_views, "session_key", "left")
        .join(
            count_events_per_session(star.cart_adds, "cart_adds"), "session_key", "left"
        )
    )
    cart_sessions = sessions.filter(F.col("cart_adds") > 0).select(
        "session_key", "viewed_at"
    )
    cart_step = checkpointed(
        _find_next_funnel_step(star.cart_adds, cart_sessions, "viewed_at", "carted_at")
    )
    purchase_step = _find_next_funnel_step(
        star.purchases, cart_step, "carted_at", "purchased_at"
    )
    funnel = checkpointed(
        sessions.join(cart_step, "session_key", "left")
        .join(purchase_step, "session_key", "left")
        .drop("session_key")
    )
    durations = funnel.withColumn("micros", micros_between("viewed_at", "purchased_at"))
    return (
        funnel.groupBy("device_type")
        .agg(
            F.count("*").alias("sessions"),
            *[
                F.count(f"{step}_at").alias(step)
                for step in ("viewed", "carted", "purchased")
            ],
        )
        .join(
            compute_exact_medians(durations, ["device_type"], "micros"),
            "device_type",
            "left",
        )
        .withColumn("median_seconds", F.col("median") / 1e6)
        .drop("median")
    )


def resessionize_by_inactivity(
    star: Star, gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Rebuild each user's sessions from event times, splitting on inactivity longer than ``gap``.

    Events in the same tumbling window of length ``gap`` cannot be more than ``gap`` apart, so they
    are pre-aggregated. Only the windows are sorted, never the individual events.
    """
    count_columns = list(COUNT_NAMES.values())
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    window_stats = checkpointed(
        star.events()
        .filter(F.col("timestamp").isNotNull())
        .groupBy("session_key", window_start("timestamp", gap).alias("stretch"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            *[
                F.count_if(F.col("event_type") == event_type).alias(n)
                for event_type, n in COUNT_NAMES.items()
            ],
        )
        .join(unique_sessions(star.sessions, "user_id"), "session_key")
    )
    user_window = Window.partitionBy("user_id").orderBy("stretch")
    idle_micros = micros_between(F.lag("ended_at").over(user_window), "started_at")
    session_assignments = (
        window_stats.groupBy("user_id", "stretch")
        .agg(*time_bounds)
        .withColumn("is_cut", idle_micros > micros(gap))
        .select(
            "user_id", "stretch", F.count_if("is_cut").over(user_window).alias("spell")
        )
    )
    return (
        window_stats.join(session_assignments, ["user_id", "stretch"])
        .groupBy("user_id", "spell")
        .agg(
            *time_bounds,
            *[F.sum(name).alias(name) for name in count_columns],
            F.count_distinct("session_key").alias("session_keys"),
        )
        .drop("spell")
    )


def _find_next_funnel_step(
    events: DataFrame,
    previous_step: DataFrame,
    previous_time_column: str,
    output_column: str,
) -> DataFrame:
    """Return the time of each session's first event at or after the previous funnel step."""
    return (
        join_dimension(events, previous_step, "session_key", "inner")
        .filter(F.col("timestamp") >= F.col(previous_time_column))
        .groupBy("session_key")
        .agg(F.min("timestamp").alias(output_column))
    )
