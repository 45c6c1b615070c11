"""Score document quality from both the text and its source site.

A classifier gives each text a log-likelihood ratio (``evidence``). Its probabilities, aggregated by
path and by host, give posteriors for the fraction of good documents: a path is shrunk toward its
host, and a host toward the corpus. The shrinkage strength is estimated from the corpus itself
(empirical Bayes), by comparing between-site and within-site variance. A document's score is the
posterior of its path, updated with the document's evidence.

Texts are scored in one scan and never shuffled. Sites are partially aggregated before the shuffle,
so skew toward one large site adds no cost.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.web import host as host_of
from footfall.llm.linear import fit_logistic
from footfall.llm.samples import get_consistent_labels, sample_labelled_texts
from footfall.llm.tasks import Columns, sanitize_text, with_batch_columns
from footfall.llm.text_stats import TextStats, shares
from footfall.operators.joins import join_dimension
from footfall.runtime import StagingArea, checkpointed

# Bounds on the strength of a prior, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
# Clip priors away from 0 and 1 so that the text always affects the score.
_MIN_PROBABILITY = 1e-3


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on surface text features, with the base rate of good labels."""

    weights: np.ndarray | None
    good_share: float

    def evidence(self, texts: pa.Array) -> Columns:
        """Return each text's log-likelihood ratio of good versus bad quality."""
        if self.weights is None:
            return {"evidence": np.zeros(len(texts))}
        return {
            "evidence": (_extract_features(texts) * self.weights[:-1]).sum(axis=1)
            + self.weights[-1]
        }


@dataclass(frozen=True)
class Priors:
    """The corpus-wide fraction of good documents, and the prior strength at each level."""

    mean: float
    host_strength: float
    path_strength: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 5_000,
    label: str = "quality",
    text: str = "text",
) -> Classifier:
    """Fit the classifier on at most ``texts_per_label`` documents from each class, good and bad.

    Null and conflicting labels are ignored. If either class is missing, all evidence is zero.
    """
    labels = get_consistent_labels(labels, label)
    n_labels, n_good = labels.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    good_share = (n_good + 1) / (n_labels + 2)
    sample = sample_labelled_texts(docs, labels, texts_per_label, text)
    featurized = with_batch_columns(
        sample, F.col("text"), _featurize_batch, "features array<double>"
    )
    rows = sorted(featurized.select("label", "features").collect())
    targets = np.array([row.label for row in rows])
    if len(set(targets)) < 2:
        return Classifier(None, good_share)
    weights = fit_logistic(np.array([row.features for row in rows]), targets)
    # Remove the sample's log-odds from the intercept: they reflect class balance, not the text.
    weights[-1] -= math.log(targets.mean() / (1 - targets.mean()))
    return Classifier(weights, good_share)


def score(
    docs: DataFrame,
    classifier: Classifier,
    host: Column | str,
    path: Column | str,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, the ``kept`` flag and the inputs to the score.

    ``host_quality`` and ``path_quality`` are leave-one-out posteriors, to avoid counting a
    document's evidence twice. A document alone on its site, or with a null host, thus gets the
    corpus mean as its prior. A null path is treated as a regular path. A text without words scores
    0 and is excluded from site statistics. Duplicate rows each count, and get the same score.
    """
    site = F.struct(host, path).cast("struct<host string, path string>")
    rows = docs.select("doc_id", site.alias("site"), sanitize_text(text).alias("text"))
    rows = rows.withColumn("has_words", F.col("text").rlike(r"\S"))

    def apply_evidence(prior: Column) -> Column:
        prior = F.least(
            F.greatest(prior, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
        )
        probability = 1 / (1 + F.exp(-F.col("evidence")) * (1 - prior) / prior)
        return F.when(F.col("has_words"), probability).otherwise(0.0)

    # Use decimals so that sums do not depend on aggregation order.
    text_probability = apply_evidence(F.lit(classifier.good_share)).cast(
        "decimal(7, 6)"
    )
    rows = with_batch_columns(
        rows, F.col("text"), classifier.evidence, "evidence double"
    )
    rows = StagingArea(rows.withColumn("chance", text_probability).drop("text")).rows
    probability = F.col("chance")
    path_stats = checkpointed(
        rows.filter("has_words")
        .groupBy("site")
        .agg(
            F.count("*").alias("n"),
            F.sum(probability).alias("good"),
            F.sum(probability * probability).alias("squares"),
        )
    )
    corpus_mean = path_stats.agg(
        F.try_divide(F.sum("good").cast("double"), F.sum("n"))
    ).first()[0]
    path_stats = path_stats.withColumn("host", F.col("site.host")).filter(
        "host IS NOT NULL"
    )
    host_stats = _aggregate_by_host(path_stats)
    priors = Priors(corpus_mean or 0.0, *_estimate_prior_strengths(host_stats))
    site_stats = join_dimension(
        path_stats, host_stats.select("host", "host_n", "host_good"), "host"
    )

    def estimate_posterior(
        count_col: str, sum_col: str, prior: Column, strength: float
    ) -> Column:
        leave_one_out_sum = (F.col(sum_col) - probability).cast("double")
        return F.coalesce(
            (leave_one_out_sum + strength * prior) / (F.col(count_col) - 1 + strength),
            prior,
        )

    host_quality = estimate_posterior(
        "host_n", "host_good", F.lit(priors.mean), priors.host_strength
    )
    path_quality = estimate_posterior("n", "good", host_quality, priors.path_strength)
    return join_dimension(rows, site_stats.drop("host", "squares"), "site").select(
        "doc_id",
        apply_evidence(path_quality).alias("score"),
        (apply_evidence(path_quality) >= min_score).alias("kept"),
        "evidence",
        "site.host",
        "site.path",
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
    )


def parse_site(url: str) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and top-level directory, for :func:`score`."""
    top_directory = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*/([^/?#]*)/", 1)
    return F.regexp_replace(host_of(F.col(url)), r"^www\.", ""), top_directory


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    n = F.col("n").cast("double")
    n_good = F.col("good").cast("double")
    return path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"),
        F.sum("good").alias("host_good"),
        F.sum("squares").alias("squares"),
        F.count("*").alias("paths"),
        F.sum(n_good * n_good / n).alias("path_squares"),
        F.sum(n * n).alias("path_sizes"),
    )


def _estimate_prior_strengths(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the host and path prior strengths, as pseudo-counts of documents.

    Each is the within-path variance divided by the between-group variance at that level. Both come
    from the sums of squares of an unbalanced nested ANOVA. A level with no variance of its own, or
    too few groups to estimate it, gets ``MAX_STRENGTH`` and so shrinks to its prior.
    """
    n = F.col("host_n").cast("double")
    n_good = F.col("host_good").cast("double")
    terms = {
        "n": n,
        "good": F.col("host_good"),
        "hosts": F.lit(1),
        "paths": F.col("paths"),
        "squares": F.col("squares"),
        "path_squares": F.col("path_squares"),
        "host_squares": n_good * n_good / n,
        "path_sizes": F.col("path_sizes"),
        "host_sizes": n * n,
        "nested_sizes": F.col("path_sizes") / n,
    }
    sums = host_stats.agg(
        *(F.sum(term).cast("double").alias(name) for name, term in terms.items())
    )
    total = sums.first()
    if not total.n:
        return MAX_STRENGTH, MAX_STRENGTH

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(sum_of_squares, 0) / dof if dof > 1e-6 else 0.0

    ss_paths = total.path_squares - total.host_squares
    ss_hosts = total.host_squares - total.good**2 / total.n
    if total.n > total.paths:
        within_var = estimate_variance(
            total.squares - total.path_squares, total.n - total.paths
        )
    else:
        within_var = estimate_variance(ss_paths, total.paths - total.hosts)
    path_var = estimate_variance(
        ss_paths - (total.paths - total.hosts) * within_var,
        total.n - total.nested_sizes,
    )
    path_contribution = (total.nested_sizes - total.path_sizes / total.n) * path_var
    host_var = estimate_variance(
        ss_hosts - path_contribution - (total.hosts - 1) * within_var,
        total.n - total.host_sizes / total.n,
    )

    def compute_strength(between_var: float) -> float:
        ratio = within_var / between_var if between_var > 1e-12 else MAX_STRENGTH
        return float(f"{min(max(ratio, MIN_STRENGTH), MAX_STRENGTH):.5g}")

    return compute_strength(host_var), compute_strength(path_var)


def _extract_features(texts: pa.Array) -> np.ndarray:
    stats = TextStats(texts)
    n_words = stats.n_words.clip(1)
    counts = (
        stats.n_repeat_words,
        stats.n_stutters,
        stats.n_dup_lines,
        stats.n_distinct_words,
    )
    ratios = np.column_stack(
        [shares(stats.class_counts), *(count / n_words for count in counts)]
    )
    log_lengths = np.log(n_words), np.log1p(stats.word_chars / n_words)
    return np.column_stack([ratios, np.sqrt(ratios), *log_lengths])


def _featurize_batch(texts: pa.Array) -> Columns:
    return {"features": _extract_features(texts).tolist()}
