"""Detect anomalous visits from their event rate, page views and cart activity.

The model is one histogram per feature, with bins that double in width (Goldstein and Dengel,
"Histogram-based Outlier Score", 2012). It trains in a single pass, is robust to outliers, and
identifies the feature that contributed most to each visit's score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.reports.journeys import visit_features
from footfall.runtime import checkpointed
from footfall.schemas import KEY_FIELDS
from footfall.sinks.results import publish

MAX_BIN = 64


def find_unusual_visits(
    visits: DataFrame, output_dir: str, outlier_fraction: float = 0.01
) -> DataFrame:
    """Return the anomaly ``score`` and ``rarest_measure`` for each visit from the data lake.

    About ``outlier_fraction`` of visits are flagged. Histograms are written under ``output_dir``.
    """
    features = checkpointed(
        visit_features(visits).drop("landing_url", "entry_referrer")
    )
    scored = score(features, publish(train(features), f"{output_dir}/histograms"))
    threshold = scored.select(
        F.percentile_approx("score", 1 - outlier_fraction)
    ).scalar()
    return scored.withColumn("is_unusual", F.col("score") > threshold)


def train(features: DataFrame) -> DataFrame:
    """Compute the negative log density (``surprise``) for each ``measure`` and ``bin``.

    A bin's relative frequency is divided by the distance to its nearest non-empty bin, so isolated
    values get a lower density than values close to the rest of the data.
    """
    measure_window = Window.partitionBy("measure")
    value_bin = F.nullif("bin", F.lit(MAX_BIN))
    bin_window = measure_window.orderBy("bin")
    width = F.least(
        value_bin - F.lag(value_bin).over(bin_window),
        F.lead(value_bin).over(bin_window) - value_bin,
    )
    density = (
        F.col("visits")
        / F.sum("visits").over(measure_window)
        / F.coalesce(width, F.lit(1))
    )
    return (
        features.select(
            *[bin_index.alias(name) for name, bin_index in _build_bin_columns().items()]
        )
        .unpivot([], None, "measure", "bin")
        .groupBy("measure", "bin")
        .agg(F.count("*").alias("visits"))
        .withColumn("surprise", -F.log(density))
    )


def score(features: DataFrame, histograms: DataFrame) -> DataFrame:
    """Score each visit as the maximum plus the mean of its per-feature ``surprise`` values.

    The features are correlated, so a plain sum would rank any long visit above one that is extreme
    in a single feature. An unseen bin gets half the lowest observed density.
    """
    # MAX_BIN bounds the histograms to a few hundred rows.
    bin_scores = histograms.groupBy("measure").agg(
        _collect_map("bin", "surprise").alias("bins")
    )
    score_lookup = bin_scores.select(_collect_map("measure", "bins")).scalar()
    unseen_bin_score = histograms.select(F.max("surprise") + F.log(F.lit(2))).scalar()

    def score_feature(name: str, bin_index: Column) -> Column:
        measure = F.lit(name).alias("measure")
        bin_score = score_lookup[name][bin_index]
        return F.struct(
            F.coalesce(bin_score, unseen_bin_score).alias("surprise"), measure
        )

    feature_scores = [
        score_feature(name, bin_index)
        for name, bin_index in _build_bin_columns().items()
    ]
    top_feature = F.array_max("parts")
    total = F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x["surprise"])
    return features.withColumn("parts", F.array(*feature_scores)).select(
        *KEY_FIELDS,
        "started_at",
        "page_views",
        "duration_seconds",
        "cart_value",
        (top_feature["surprise"] + total / len(feature_scores)).alias("score"),
        top_feature["measure"].alias("rarest_measure"),
    )


def _collect_map(key: str, value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def _build_bin_columns() -> dict[str, Column]:
    num_events = F.col("page_views") + F.col("cart_adds") + F.col("purchases")
    measures = {
        "page_views": F.col("page_views"),
        "repeated_pages": F.col("page_views") - F.col("distinct_pages"),
        "seconds_per_event": F.try_divide(
            "duration_seconds", F.greatest(num_events - 1, F.lit(0))
        ),
        "cart_adds": F.col("cart_adds"),
        "cart_value": F.col("cart_value"),
        "purchases": F.col("purchases"),
    }
    return {name: _bin_index(value) for name, value in measures.items()}


def _bin_index(value: Column) -> Column:
    """Return the signed log2 bin index of ``value``. Nulls go in a separate bin, ``MAX_BIN``."""
    magnitude = F.least(F.floor(F.log2(F.abs(value) + 1)), F.lit(MAX_BIN - 1))
    return F.coalesce((F.signum(value) * magnitude).cast("int"), F.lit(MAX_BIN))
