"""Compare the graph reports with simple reference implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators import graph
from footfall.plans import audience, journeys
from footfall.runtime import checkpointed
from tests.builders import (
    at,
    flatten_events,
    frame,
    page_view,
    purchase,
    read_table,
    write_dataset,
)
from tests.compare import assert_rows_equal

parametrize_datasets_and_joins = pytest.mark.parametrize(
    ("dataset", "join_strategy"),
    [
        ("awkward", "broadcast"),
        ("awkward", "shuffle"),
        ("sf0.01", "broadcast"),
        ("empty", "broadcast"),
    ],
    indirect=["join_strategy"],
)


def clicks(data_dir: str) -> list[tuple[str, str]]:
    pairs = [
        (view["referrer_url"], view["page_url"])
        for view in read_table(data_dir, "dw_pageviews")
    ]
    return [pair for pair in pairs if all(pair)]


def transition_matrix(transitions: list[tuple], states: list) -> np.ndarray:
    state_index = {state: n for n, state in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for src, dst in transitions:
        counts[state_index[src], state_index[dst]] += 1
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def reference_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


@parametrize_datasets_and_joins
def test_page_rank_matches_stationary_distribution(
    spark, datasets, dataset, join_strategy
):
    edges = clicks(datasets[dataset])
    urls = sorted({url for edge in edges for url in edge})
    uniform = np.full(len(urls), 1 / max(len(urls), 1))
    matrix = transition_matrix(edges, urls)
    matrix[matrix.sum(axis=1) == 0] = uniform
    scores = np.linalg.solve(np.eye(len(urls)) - 0.85 * matrix.T, 0.15 * uniform)
    assert_rows_equal(
        journeys.page_rank(spark, datasets[dataset]), zip(urls, scores), tolerance=1e-8
    )


def test_propagate_shuffles_once_per_step_without_broadcasting(
    spark, monkeypatch, capsys
):
    plans, original_conf = [], spark.conf.getAll

    def checkpoint_and_capture_plan(df):
        result = checkpointed(df)
        df.explain()
        plans.append(capsys.readouterr().out)
        assert spark.conf.getAll == original_conf
        return result

    monkeypatch.setattr(graph, "checkpointed", checkpoint_and_capture_plan)
    ring = frame(spark, [(n, (n + 1) % 5) for n in range(5)], "src int, dst int")
    values = frame(spark, [(n, n) for n in range(5)], "node int, origin int")
    actual = graph.propagate(ring, values, [F.min("origin").alias("origin")], steps=3)
    assert_rows_equal(
        actual.select("node", "origin"), [((n + 3) % 5, n) for n in range(5)]
    )
    assert "Broadcast" not in plans[-1]
    # One extra shuffle partitions the initial values. The edges are read from the cache.
    assert plans[-1].count("ENSURE_REQUIREMENTS") == 3 + 1
    assert plans[-1].count("REPARTITION") == plans[-1].count("InMemoryRelation") == 3
    assert actual.sparkSession is spark and not spark.catalog.listTables(
        "global_temp", "footfall*"
    )


@parametrize_datasets_and_joins
def test_click_depth_matches_breadth_first_search(
    spark, datasets, dataset, join_strategy
):
    edges, depths = set(clicks(datasets[dataset])), {}
    frontier, depth = {"https://shop.example/"}, 0
    while frontier:
        depths.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            dst for src, dst in edges if src in frontier
        } - depths.keys(), depth + 1
    views = read_table(datasets[dataset], "dw_pageviews")
    pages = {view["page_url"] for view in views} - {None, ""}
    assert_rows_equal(
        journeys.click_depth(spark, datasets[dataset]),
        [(url, depths.get(url)) for url in pages],
    )


def test_shortest_distances_converge_within_step_limit_on_long_chain(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_STEPS", 60)
    chain = [(n, n + 1) for n in range(3000)] + [(100, 200), (3000, 50), (500, 500)]
    ring = [(-n, -(n % 20) - 1) for n in range(1, 21)]
    edges = frame(
        spark, [(str(a), str(b)) for a, b in chain + ring], "src string, dst string"
    )
    expected = [(str(n), n if n < 200 else n - 99) for n in range(3001)]
    assert_rows_equal(graph.compute_shortest_distances(edges, "0"), expected)


@parametrize_datasets_and_joins
def test_conversion_probability_matches_twenty_step_random_walk(
    spark, datasets, dataset, join_strategy
):
    transitions = []
    for visit in read_table(datasets[dataset], "lake_visits"):
        path, terminal_state = [], ("leave",)
        for event in flatten_events(visit):
            if event["event_type"] == "purchase":
                terminal_state = ("buy",)
                break
            if event["event_type"] == "page_view" and event["page_url"] is not None:
                path.append(event["page_url"])
        transitions += zip(path, [*path[1:], terminal_state])
    view_counts = Counter(src for src, _ in transitions)
    states = [*view_counts, ("leave",), ("buy",)]
    matrix = transition_matrix([*transitions, (("buy",), ("buy",))], states)
    probabilities = np.eye(len(states))[-1]
    for _ in range(20):
        probabilities = matrix @ probabilities
    actual = journeys.page_conversion_chance(spark, datasets[dataset])
    assert_rows_equal(actual, zip(view_counts, view_counts.values(), probabilities))


def removal_effects(lake_visits: list[dict]) -> list[tuple]:
    visits_by_user = defaultdict(list)
    for visit in lake_visits:
        events = flatten_events(visit)
        timestamps = [event["timestamp"] for event in events if event["timestamp"]]
        referrers = [
            event["referrer_url"]
            for event in events
            if event["event_type"] == "page_view"
        ]
        host = re.search("://([^/:?#]*)", next(iter(referrers), None) or "")
        source = host and host[1].lower() or "(direct)"
        if timestamps and visit["user_id"] is not None:
            converted = any(event["event_type"] == "purchase" for event in events)
            visits_by_user[visit["user_id"]].append(
                (min(timestamps), source, converted)
            )
    start = ("start",)
    buy = ("buy",)
    leave = ("leave",)
    transitions = []
    for visits in visits_by_user.values():
        state = start
        for _, source, converted in sorted(visits):
            transitions += (
                [(state, source), (source, buy)] if converted else [(state, source)]
            )
            state = start if converted else source
        if state != start:
            transitions.append((state, leave))
    visits = Counter(
        source for visits in visits_by_user.values() for _, source, _ in visits
    )
    states = [start, buy, leave, *visits]
    matrix = transition_matrix(transitions, states)

    def compute_conversion_probability(removed_source=None) -> float:
        masked_matrix = matrix * np.array([state != removed_source for state in states])
        return np.linalg.solve(
            np.eye(len(states)) - masked_matrix, np.eye(len(states))[1]
        )[0]

    return [
        (
            source,
            count,
            compute_conversion_probability(),
            compute_conversion_probability(source),
        )
        for source, count in visits.items()
    ]


@parametrize_datasets_and_joins
def test_removal_effects_match_absorption_probabilities(
    spark, datasets, dataset, join_strategy
):
    expected = removal_effects(read_table(datasets[dataset], "lake_visits"))
    assert_rows_equal(
        journeys.source_removal_effects(spark, datasets[dataset]), expected
    )


@pytest.mark.parametrize("hosts", [1, 3])
def test_removal_effects_converge_when_user_cycles_between_rare_sources(
    spark, datasets, tmp_path, monkeypatch, hosts, join_strategy
):
    if join_strategy == "shuffle":
        monkeypatch.setattr("footfall.operators.walks.STATES_PER_TILE", 3)

    def make_cycling_visit(n: int) -> dict:
        view = page_view(
            at("2025-01-01") + timedelta(minutes=n), referrer=f"x://rare{n % hosts}"
        )
        return {"user_id": "restless", "events": [view]}

    visits = read_table(datasets["awkward"], "lake_visits") + list(
        map(make_cycling_visit, range(30_000))
    )
    visits.append({"user_id": "restless", "events": [purchase(at("2026-01-01"))]})
    actual = journeys.source_removal_effects(
        spark, write_dataset(tmp_path, lake_visits=visits)
    )
    assert_rows_equal(actual, removal_effects(visits))


@parametrize_datasets_and_joins
def test_user_groups_match_connected_components(
    spark, datasets, dataset, join_strategy
):
    def is_valid_geolocation(geolocation: str | None) -> bool:
        coords = re.fullmatch(
            r" *(-?[0-9]+(?:\.[0-9]+)?) *, *(-?[0-9]+(?:\.[0-9]+)?) *",
            geolocation or "",
        )
        return (
            bool(coords)
            and abs(float(coords[1])) <= 90
            and abs(float(coords[2])) <= 180
        )

    first_user_by_fingerprint, edges = {}, []
    for row in read_table(datasets[dataset], "dw_sessions"):
        user, fingerprint = row["user_id"], (row["user_agent"], row["geolocation"])
        if user:
            has_fingerprint = row["user_agent"] and is_valid_geolocation(
                row["geolocation"]
            )
            edges.append(
                (
                    user,
                    (
                        first_user_by_fingerprint.setdefault(fingerprint, user)
                        if has_fingerprint
                        else user
                    ),
                )
            )
    assert_rows_equal(
        audience.linked_user_groups(spark, datasets[dataset]),
        [
            (user, min(component), len(component))
            for user, component in reference_connected_components(edges).items()
        ],
    )


def test_connected_components_on_long_chains_star_and_random_graph(
    spark, join_strategy
):
    shuffled = random.Random(0).sample(range(1000, 1300), 300)
    randrange = random.Random(1).randrange
    edges = [
        *((n, n + 1) for n in range(300)),
        *zip(shuffled, shuffled[1:]),
        *((2999, n) for n in range(2000, 2300)),
        *((randrange(5000, 5400), randrange(5000, 5400)) for _ in range(220)),
    ]
    assert_rows_equal(
        graph.connected_components(frame(spark, edges, "a int, b int")),
        [
            (node, min(component))
            for node, component in reference_connected_components(edges).items()
            if node != min(component)
        ],
    )
