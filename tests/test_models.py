"""Tests that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from footfall.models.quality import read_metrics
from footfall.plans import models, sql
from footfall.runtime import settings
from tests.builders import at, event, read_table, write_dataset
from tests.compare import assert_rows_equal, records, rows, run_duckdb_query

HOLDOUT_START = at("2025-03-17")
parametrize_datasets = pytest.mark.parametrize("dataset", ["awkward", "sf0.1", "empty"])


@parametrize_datasets
def test_propensity_ranks_buyers_first_and_is_calibrated(
    spark, datasets, dataset, site
):
    predictions = rows(
        models.purchase_propensity(spark, datasets[dataset], output=site.output)
    )
    _, holdout_rows = run_duckdb_query(
        """SELECT session_key, session_key IN (SELECT session_key FROM dw_purchases)
        FROM dw_pageviews GROUP BY 1 HAVING min(timestamp) >= '2025-03-17'""",
        datasets[dataset],
    )
    assert [row[:2] for row in predictions] == holdout_rows
    assert all(0 <= score <= 1 for *_, score in predictions)
    if dataset == "sf0.1":
        purchased, scores = (np.array(column) for column in list(zip(*predictions))[1:])
        auc = (np.sign(scores[purchased][:, None] - scores[~purchased]).mean() + 1) / 2
        assert auc > 0.68
        assert scores.mean() == pytest.approx(purchased.mean(), abs=0.03)
        assert read_metrics(spark, site.output)["auc"] == pytest.approx(auc, abs=0.002)


def test_propensity_has_no_target_leakage(spark, datasets, tmp_path):
    scores = rows(
        models.purchase_propensity(spark, datasets["sf0.001"]).drop("purchased")
    )
    scored_keys = {key for key, _ in scores}
    tables = {
        name: read_table(datasets["sf0.001"], name)
        for name in ("dw_sessions", "dw_pageviews")
    }
    train_purchases = [
        p
        for p in read_table(datasets["sf0.001"], "dw_purchases")
        if p["session_key"] not in scored_keys
    ]
    data_dir = write_dataset(tmp_path, **tables, dw_purchases=train_purchases)
    assert_rows_equal(
        models.purchase_propensity(spark, data_dir).drop("purchased"),
        scores,
        tolerance=1e-3,
    )


@parametrize_datasets
def test_next_page_prediction_beats_popularity_baseline(spark, datasets, dataset, site):
    transitions = [
        view
        for view in read_table(datasets[dataset], "dw_pageviews")
        if all(view.values())
    ]
    train_counts = Counter(
        view["page_url"] for view in transitions if view["timestamp"] < HOLDOUT_START
    )
    holdout_pairs = [
        (view["referrer_url"], view["page_url"])
        for view in transitions
        if view["timestamp"] >= HOLDOUT_START
    ]
    predictions = rows(
        models.next_page_prediction(spark, datasets[dataset], output=site.output)
    )
    predicted_pairs = {(referrer, url) for referrer, _, url in predictions}
    assert [row[:2] for row in predictions] == [
        (url, rank) for url in sorted(dict(holdout_pairs)) for rank in (1, 2, 3)
    ]
    assert len(predicted_pairs) == len(predictions) and all(
        url in train_counts for _, url in predicted_pairs
    )
    hits = sum(pair in predicted_pairs for pair in holdout_pairs)
    assert read_metrics(spark, site.output)["hits"] == hits
    if dataset == "sf0.1":
        most_viewed = dict(train_counts.most_common(3))
        assert hits > 1.6 * sum(url in most_viewed for _, url in holdout_pairs)


@parametrize_datasets
def test_recommendations_beat_popularity_baseline(spark, datasets, dataset, site):
    _, cart_adds = run_duckdb_query(
        f"""WITH {sql.UNIQUE_SESSIONS}
        SELECT DISTINCT user_id, product_id, timestamp < '2025-03-17' AS is_early
        FROM dw_cart_adds JOIN unique_sessions USING (session_key)
        WHERE product_id IS NOT NULL AND timestamp IS NOT NULL""",
        datasets[dataset],
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_train in cart_adds:
        (train if is_train else holdout)[user].add(product)
    popular = [
        product
        for product, _ in Counter(
            p for seen in train.values() for p in seen
        ).most_common()
    ]
    for user, *row in rows(
        models.product_recommendations(spark, datasets[dataset], output=site.output)
    ):
        recommendations[user].append(row)
    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for user, seen in train.items():
        candidates = [product for product in popular if product not in seen]
        ranks, products, scores = (
            zip(*recommendations[user]) if recommendations[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & set(candidates)) == len(products)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        hits += bool(holdout[user] & set(products))
        baseline_hits += bool(holdout[user] & set(candidates[:10]))
    assert read_metrics(spark, site.output)["hits"] == hits
    assert dataset != "sf0.1" or hits > 1.6 * baseline_hits


def test_recommendations_depend_only_on_training_data(
    spark, datasets, tmp_path, monkeypatch
):
    cart_adds = read_table(datasets["sf0.01"], "dw_cart_adds")
    train_cart_adds = [
        row
        for row in cart_adds
        if row["timestamp"] and row["timestamp"] < HOLDOUT_START
    ]
    sessions = read_table(datasets["sf0.01"], "dw_sessions")
    train_dir = write_dataset(
        tmp_path, dw_cart_adds=train_cart_adds[::-1], dw_sessions=sessions[::-1]
    )
    expected = rows(models.product_recommendations(spark, datasets["sf0.01"]))
    monkeypatch.setattr("footfall.operators.joins.MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            models.product_recommendations(spark, train_dir), expected, tolerance=0
        )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, datasets, dataset, site
):
    assignments = rows(
        models.user_segments(spark, datasets[dataset], output=site.output)
    )
    _, activity = run_duckdb_query(
        f"""WITH {sql.UNIQUE_SESSIONS}, {sql.STAR_EVENTS}
        SELECT user_id, count(DISTINCT session_key), count(*) FILTER (event_type = 'page_view'),
            count(*) FILTER (event_type = 'add_item_to_cart'),
            count(*) FILTER (event_type = 'purchase')
        FROM unique_sessions LEFT JOIN star_events USING (session_key) GROUP BY 1""",
        datasets[dataset],
    )
    assert [row[:-1] for row in assignments] == activity
    features = np.log1p([row[1:-1] for row in assignments])
    segments = np.array([row[-1] for row in assignments])
    assert set(segments) == set(range(5))
    centroids = np.array([features[segments == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * total_sum_of_squares
    assert_rows_equal(
        spark.read.parquet(f"{site.output}/segments"),
        [(n, (segments == n).sum(), *centroids[n]) for n in range(5)],
    )


@pytest.mark.parametrize("users", [0, 1, 2])
def test_fewer_users_than_segments(spark, tmp_path, users):
    data_dir = write_dataset(
        tmp_path, dw_sessions=[(f"k{n}", "s", f"u{n}") for n in range(users)]
    )
    assert_rows_equal(
        models.user_segments(spark, data_dir),
        [(f"u{n}", 1, 0, 0, 0, 0) for n in range(users)],
    )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.01", "sf0.1", "empty"])
def test_forecast_beats_seasonal_naive_baseline(spark, datasets, dataset, site):
    timestamps = filter(
        None,
        (view["timestamp"] for view in read_table(datasets[dataset], "dw_pageviews")),
    )
    views = Counter(
        time.replace(minute=0, second=0, microsecond=0) for time in timestamps
    )
    hours = [at("2025-04-07") + timedelta(hours=n) for n in range(168)]
    predictions = rows(
        models.traffic_forecast(spark, datasets[dataset], output=site.output)
    )
    assert [row[:2] for row in predictions] == [(hour, views[hour]) for hour in hours]
    assert all(0 <= forecast < np.inf for *_, forecast in predictions)
    error = sum(abs(actual - forecast) for _, actual, forecast in predictions)
    baseline_error = sum(
        abs(views[hour] - views[hour - timedelta(weeks=1)]) for hour in hours
    )
    metrics = read_metrics(spark, site.output)
    assert (metrics["absolute_error"], metrics["week_before_error"]) == pytest.approx(
        (error, baseline_error)
    )
    assert not dataset.startswith("sf") or error < 0.9 * baseline_error


def test_forecast_has_no_leakage_from_holdout_week(spark, datasets, tmp_path):
    views = read_table(datasets["sf0.01"], "dw_pageviews")
    train_views = [
        view
        for view in views
        if view["timestamp"] and view["timestamp"] < at("2025-04-07")
    ]
    forecast_df = models.traffic_forecast(
        spark, write_dataset(tmp_path, dw_pageviews=train_views)
    )
    assert_rows_equal(
        forecast_df.drop("actual"),
        rows(models.traffic_forecast(spark, datasets["sf0.01"]).drop("actual")),
    )


def test_injected_anomalies_are_flagged_with_correct_reason(spark, datasets, tmp_path):
    start = at("2024-12-01")
    crawler_views = [
        event("page_view", start + timedelta(seconds=30 * n), page_url=f"/{n}")
        for n in range(9000)
    ]
    bulk_cart_adds = [
        event("add_item_to_cart", start, price=999.0, quantity=10**6)
    ] * 40
    anomalies = [
        {"user_id": "crawler", "events": crawler_views},
        {"user_id": "hoarder", "events": bulk_cart_adds},
    ]
    visits = read_table(datasets["sf0.01"], "lake_visits") + anomalies
    scored_visits = records(
        models.unusual_visits(spark, write_dataset(tmp_path, lake_visits=visits))
    )
    flagged = {
        row["user_id"]: row["rarest_measure"]
        for row in scored_visits
        if row["is_unusual"]
    }
    assert len(scored_visits) == len(visits) and len(flagged) <= len(visits) / 100
    assert flagged["crawler"] == "page_views"
    assert flagged["hoarder"] in ("cart_value", "cart_adds")


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_anomaly_detection_scores_every_edge_case_visit(spark, datasets, dataset):
    scores = [
        row["score"] for row in records(models.unusual_visits(spark, datasets[dataset]))
    ]
    assert len(scores) == len(read_table(datasets[dataset], "lake_visits"))
    assert all(score > 0 for score in scores)
