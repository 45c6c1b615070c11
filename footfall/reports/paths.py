"""Reports that model the site as a click graph and visitor navigation as a Markov chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import (
    count_events,
    event_fields,
    event_values,
    first_time,
    visit_source,
)
from footfall.operators import graph
from footfall.operators.ordered import with_adjacent_rows
from footfall.operators.walks import compute_absorption_probabilities
from footfall.runtime import checkpointed
from footfall.schemas import INTEGER, PAGE_VIEW, PURCHASE, STRING, make_struct

# Start state of every journey. It cannot collide with a source, as hosts cannot contain a slash.
START_PAGE = "/start"

_FLOAT_TOLERANCE = 1e-12
_TRANSITION_SCHEMA = make_struct(src=STRING, dst=STRING, count=INTEGER, buys=INTEGER)


def page_rank(pageviews: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of every internal and external URL, counting each click as one link."""
    links = _build_click_edges(pageviews).groupBy("src", "dst").count()
    return graph.page_rank(links, damping).toDF("url", "score")


def click_depth(pageviews: DataFrame, start_url: str) -> DataFrame:
    """Return each viewed page's shortest click distance from ``start_url``, null if unreachable."""
    pages = (
        pageviews.select(F.col("page_url").alias("url"))
        .filter(F.col("url") != "")
        .distinct()
    )
    depths = graph.compute_shortest_distances(
        _build_click_edges(pageviews), start_url
    ).toDF("url", "depth")
    return pages.join(depths, "url", "left")


def page_conversion_chance(visits: DataFrame, max_steps: int = 20) -> DataFrame:
    """Compute the probability of a purchase within ``max_steps`` Markov chain steps of each URL.

    Transitions come from lake visits, up to each visit's first purchase.
    """
    event_types = event_values("event_type")
    first_purchase_pos = F.nullif(
        F.array_position(event_types, PURCHASE), F.lit(0)
    ).cast("int")
    events_until_purchase = F.slice(
        event_fields("event_type", "page_url"),
        1,
        F.coalesce(first_purchase_pos, F.array_size(event_types)),
    )
    path = F.filter(events_until_purchase, lambda e: e["event_type"] == PAGE_VIEW)[
        "page_url"
    ]
    ends_in_purchase = F.col("bought") & F.col("dst").isNull()
    transitions = checkpointed(
        visits.withColumns(
            {"path": F.array_compact(path), "bought": first_purchase_pos.isNotNull()}
        )
        .select("bought", F.inline(_consecutive_pairs(F.col("path"))))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("count"), F.count_if(ends_in_purchase).alias("buys"))
    )
    states, edges = _build_markov_chain(transitions)
    initial_probabilities = states.select("node", F.col("buy_now").alias("chance"))
    probabilities = graph.propagate(
        edges, initial_probabilities, [_purchase_probability()], max_steps - 1
    )
    return states.join(probabilities, "node").select(
        F.col("node").alias("url"), F.col("leaving").alias("views"), "chance"
    )


def source_removal_effects(visits: DataFrame) -> DataFrame:
    """Compute a journey's conversion probability with and without each traffic source.

    A journey is a user's visits up to one with a purchase. Journeys define a Markov chain over
    sources. ``chance`` is the overall conversion probability, and ``chance_without`` is the
    probability of converting without ever passing through the source.

    The removal effect is the probability of reaching the source times that of converting from it.
    The former is entries per journey divided by the expected entries once the source is reached,
    so the chain only needs to be solved once for all sources.
    """
    transitions = checkpointed(_count_journey_transitions(visits))
    source_transitions = transitions.filter(F.col("src") != START_PAGE)
    source_visits = (
        source_transitions.groupBy("src").sum("count").toDF("node", "visits")
    )
    # Drop self-loops, which only delay absorption.
    non_loop_transitions = source_transitions.filter(
        ~F.col("src").eqNullSafe(F.col("dst"))
    )
    states = _aggregate_states(non_loop_transitions)
    absorption = compute_absorption_probabilities(
        graph.compute_transition_probabilities(non_loop_transitions).dropna(),
        states.withColumnRenamed("buy_now", "to_goal"),
    )
    # Each journey ends exactly once, so the chain's conversion and entry rates match observed ones.
    start_count = F.sum(F.when(F.col("src") == START_PAGE, F.col("count")))
    num_conversions, num_journeys = transitions.agg(F.sum("buys"), start_count).first()
    base_probability = F.lit(num_conversions).cast("double") / num_journeys
    remaining_probability = base_probability - F.col("leaving") / num_journeys / F.col(
        "stays"
    ) * F.col("chance")
    return (
        source_visits.join(states, "node")
        .join(absorption, "node")
        .select(
            F.col("node").alias("source"),
            "visits",
            base_probability.alias("chance"),
            F.when(
                remaining_probability > _FLOAT_TOLERANCE * base_probability,
                remaining_probability,
            )
            .otherwise(0.0)
            .alias("chance_without"),
        )
    )


def _build_click_edges(pageviews: DataFrame) -> DataFrame:
    clicks = pageviews.select(
        F.col("referrer_url").alias("src"), F.col("page_url").alias("dst")
    )
    return clicks.filter((F.col("src") != "") & (F.col("dst") != ""))


def _consecutive_pairs(path: Column) -> Column:
    """Pair each element (``src``) with the next (``dst``), which is null for the last element."""
    return F.arrays_zip(
        path.alias("src"), F.slice(path, 2, F.array_size(path)).alias("dst")
    )


def _aggregate_states(transitions: DataFrame) -> DataFrame:
    return (
        transitions.groupBy(F.col("src").alias("node"))
        .agg(F.sum("count").alias("leaving"), F.sum("buys").alias("buys"))
        .withColumn("buy_now", F.col("buys") / F.col("leaving"))
    )


def _build_markov_chain(transitions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the states and reversed edges from the transition ``count`` per ``src`` and ``dst``.

    A null ``dst`` is terminal, and ``buys`` counts those that end in a purchase. Edges point from a
    state to its predecessors. An added self-loop carries its immediate purchase probability.
    """
    states = _aggregate_states(transitions)
    columns = ["src", "dst", "weight", "is_loop"]
    reversed_edges = (
        graph.compute_transition_probabilities(transitions)
        .dropna()
        .select("dst", "src", "weight", F.lit(False))
    )
    return states, reversed_edges.union(
        states.select("node", "node", "buy_now", F.lit(True))
    ).toDF(*columns)


def _purchase_probability() -> Column:
    """Aggregate a state's reversed edges into its purchase probability given one more step."""
    next_probability = F.when(F.col("is_loop"), 1.0).otherwise(F.col("chance"))
    return F.sum(F.col("weight") * next_probability).alias("chance")


def _count_journey_transitions(visits: DataFrame) -> DataFrame:
    sort_columns = ["started_at", "source", "bought"]
    source = F.col("source")
    has_purchase = F.col("bought")
    visit_count = F.col("count")
    distinct_visits = (
        visits.select(
            "user_id",
            first_time().alias("started_at"),
            visit_source().alias("source"),
            (count_events(PURCHASE) > 0).alias("bought"),
        )
        .dropna(subset=["user_id", "started_at"])
        .groupBy("user_id", *sort_columns)
        .count()
    )

    def make_transition(
        src: Column, dst: Column, count: Column, conversions: Column | int = 0
    ) -> Column:
        return F.struct(src, dst, count, F.lit(conversions)).cast(_TRANSITION_SCHEMA)

    # Duplicates of a converting visit are separate journeys. Other duplicates become self-loops.
    starts_journey = F.coalesce("previous.bought", F.lit(True)).cast("int")
    purchases = F.when(has_purchase, visit_count).otherwise(0)
    transitions = F.array(
        make_transition(
            F.lit(START_PAGE),
            source,
            starts_journey + F.when(has_purchase, visit_count - 1).otherwise(0),
        ),
        make_transition(source, F.lit(None), purchases, purchases),
        make_transition(source, source, F.when(~has_purchase, visit_count - 1)),
        make_transition(source, F.col("next.source"), F.when(~has_purchase, 1)),
    )
    return (
        with_adjacent_rows(
            distinct_visits, ["user_id"], sort_columns, ["source", "bought"]
        )
        .select(F.inline(transitions))
        .filter(F.col("count") > 0)
        .groupBy("src", "dst")
        .agg(F.sum("count").alias("count"), F.sum("buys").alias("buys"))
    )
