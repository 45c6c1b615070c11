"""Predict the pages most likely to follow a page or an external referrer.

The model counts past transitions. When a URL has too little history, it backs off to the URL's
section, then to its host, and finally to the whole site. A page's score is its maximum across
these contexts. The top pages overall are therefore always among the top pages of some context, so
pruning the model to those does not change any prediction.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.counts import sum_or_zero
from footfall.functions.times import start_of_day
from footfall.functions.web import traffic_source
from footfall.models.quality import report_metrics
from footfall.operators.joins import join_dimension
from footfall.runtime import checkpointed
from footfall.sinks.results import publish

NUM_PREDICTIONS = 3

# Backoff weight of each context level, from most to least specific.
_LEVEL_WEIGHTS = {"url": 1.0, "section": 0.5, "host": 0.05, "site": 0.005}

# A context with this many transitions gets half of its full weight.
_SMOOTHING_COUNT = 3


def predict_next_pages(
    pageviews: DataFrame, holdout_start: date, output_path: str
) -> DataFrame:
    """Train on transitions before ``holdout_start`` and predict for the holdout set's referrers."""
    is_holdout = (F.col("timestamp") >= start_of_day(holdout_start)).alias("is_later")
    transitions = checkpointed(
        pageviews.filter((F.col("referrer_url") != "") & (F.col("page_url") != ""))
        .groupBy("referrer_url", F.col("page_url").alias("next_url"), is_holdout)
        .agg(F.count("*").alias("moves"))
    )
    model = publish(
        train(transitions.filter(~F.col("is_later"))), f"{output_path}/model"
    )
    holdout = transitions.filter("is_later")
    referrers = holdout.select("referrer_url").distinct()
    predictions = publish(predict(model, referrers), f"{output_path}/predictions")
    report_metrics(pageviews.sparkSession, output_path, evaluate(predictions, holdout))
    return predictions


def train(transitions: DataFrame) -> DataFrame:
    """Return the most frequent ``next_url`` values per ``context``, with scores in ``vote``."""
    context_transitions = transitions.select(
        "next_url", "moves", F.inline(_weighted_contexts())
    )
    score_per_transition = F.max("weight") / (F.sum("moves") + _SMOOTHING_COUNT)
    context_weights = context_transitions.groupBy("context").agg(
        score_per_transition.alias("vote_per_move")
    )
    rank_window = Window.partitionBy("context").orderBy(F.desc("moves"), "next_url")
    return (
        context_transitions.groupBy("context", "next_url")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= NUM_PREDICTIONS)
        .join(context_weights, "context")
        .select(
            "context",
            "next_url",
            (F.col("moves") * F.col("vote_per_move")).alias("vote"),
        )
    )


def predict(model: DataFrame, referrers: DataFrame) -> DataFrame:
    """Return the top ``next_url`` values and their ``rank`` per ``referrer_url``, even if unseen."""
    candidate_list = F.collect_list(F.struct("next_url", "vote"))
    candidates = model.groupBy("context").agg(candidate_list.alias("ballot"))
    rank_window = Window.partitionBy("referrer_url").orderBy(F.desc("vote"), "next_url")
    return (
        join_dimension(
            referrers.select("referrer_url", F.inline(_weighted_contexts())),
            candidates,
            "context",
            "inner",
        )
        .select("referrer_url", F.inline("ballot"))
        .groupBy("referrer_url", "next_url")
        .agg(F.max("vote").alias("vote"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= NUM_PREDICTIONS)
        .select("referrer_url", "rank", "next_url")
    )


def evaluate(predictions: DataFrame, transitions: DataFrame) -> dict:
    """Compute hit-rate metrics. A hit is a transition to a page predicted for its referrer."""
    hits = sum_or_zero(F.when(F.isnotnull("rank"), F.col("moves")))
    total = sum_or_zero("moves")
    return (
        transitions.join(predictions, ["referrer_url", "next_url"], "left")
        .agg(
            total.alias("moves"),
            hits.alias("hits"),
            F.try_divide(hits, total).alias("hit_rate"),
        )
        .first()
        .asDict()
    )


def _weighted_contexts() -> Column:
    url = F.substring_index(F.lower(F.trim("referrer_url")), "#", 1)
    contexts = {
        "url": url,
        "section": F.regexp_extract(url, r"://([^/?]*/?[^/?]*)", 1),
        "host": traffic_source(url),
        "site": F.lit(""),
    }
    context_structs = [
        F.struct(F.concat(F.lit(f"{level} "), contexts[level]), F.lit(weight))
        for level, weight in _LEVEL_WEIGHTS.items()
    ]
    return F.array(*context_structs).cast("array<struct<context:string,weight:double>>")
