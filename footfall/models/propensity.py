"""Predict a session's purchase propensity at its first page view.

The model is a logistic regression on hashed categorical features. Feature hashing needs no
vocabulary, so null and unseen values require no special handling.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import start_of_day
from footfall.functions.web import browser, traffic_source
from footfall.models.quality import report_metrics
from footfall.operators.star import Star, count_events_per_session, unique_sessions
from footfall.runtime import checkpointed
from footfall.sinks.results import claim

FEATURE_COLUMNS = ["source", "channel", "section", "device_type", "browser"]

_NUM_HASHED_FEATURES = 2**13
_SCORE_BINS = 10_000


def train_and_score(star: Star, holdout_from: date, output_dir: str) -> DataFrame:
    """Train on sessions that start before ``holdout_from`` and score the remaining sessions.

    The model is saved under ``output_dir`` and reloaded for scoring, as in a serving job.
    """
    sessions = checkpointed(build_session_features(star))
    is_holdout = F.col("started_at") >= start_of_day(holdout_from)
    model_path = f"{output_dir}/model"
    claim(sessions.sparkSession, model_path)
    train(sessions.filter(~is_holdout)).write().overwrite().save(model_path)
    predictions = score(sessions.filter(is_holdout), PipelineModel.load(model_path))
    report_metrics(sessions.sparkSession, output_dir, evaluate(predictions))
    return predictions


def build_session_features(star: Star) -> DataFrame:
    """Return each session's features as of its first page view, with the ``purchased`` label."""
    landing = F.min(F.struct("timestamp", "page_url", "referrer_url")).alias("landing")
    source = traffic_source(F.col("landing.referrer_url"))
    return (
        star.pageviews.filter(F.col("timestamp").isNotNull())
        .groupBy("session_key")
        .agg(landing)
        .join(
            unique_sessions(star.sessions, "user_agent", "device_type"),
            "session_key",
            "left",
        )
        .join(
            count_events_per_session(star.purchases, "purchases"), "session_key", "left"
        )
        .select(
            "session_key",
            F.col("landing.timestamp").alias("started_at"),
            F.col("purchases").isNotNull().alias("purchased"),
            source.alias("source"),
            # A subdomain such as "mail" indicates the type of site, even for an unseen host.
            F.regexp_extract(source, r"^([^.]+)\.[^.]+\.", 1).alias("channel"),
            F.regexp_extract(F.lower("landing.page_url"), r"://[^/]*/(\w*)", 1).alias(
                "section"
            ),
            F.lower(F.trim("device_type")).alias("device_type"),
            browser(F.col("user_agent")).alias("browser"),
        )
    )


def train(sessions: DataFrame) -> PipelineModel:
    """Fit the model on one weighted row per distinct combination of features and label."""
    # A pseudocount of 0.5 per class keeps the fit defined when the training data lacks a class.
    prior = sessions.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    training_df = (
        sessions.withColumns(
            {"label": F.col("purchased").cast("double"), "weight": F.lit(1.0)}
        )
        .unionByName(prior, allowMissingColumns=True)
        .groupBy(*FEATURE_COLUMNS, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURE_COLUMNS,
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=1e-3,
            standardization=False,
            maxIter=40,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(checkpointed(training_df))


def score(sessions: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict the purchase probability for each row of :func:`build_session_features`."""
    probability = vector_to_array("probability")[1]
    return model.transform(sessions).select(
        "session_key", "purchased", probability.alias("score")
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute calibration metrics and ROC AUC from a fixed-size histogram of the scores."""
    positives = F.col("bought")
    negatives = F.col("others")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    num_sessions = F.sum(positives + negatives)
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        predictions.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("step"))
        .agg(
            F.count_if("purchased").alias("bought"),
            F.count_if(~F.col("purchased")).alias("others"),
            F.sum("score").alias("scores"),
        )
        .withColumn("outscored", negatives_below)
        .agg(
            F.zeroifnull(num_sessions).alias("sessions"),
            F.try_divide(F.sum(positives * F.col("outscored")), num_pairs).alias("auc"),
            (F.sum("scores") / num_sessions).alias("mean_score"),
            (F.sum(positives) / num_sessions).alias("purchase_rate"),
        )
        .first()
        .asDict()
    )
