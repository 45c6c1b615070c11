"""Deterministic, bounded-size training samples, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tasks import sanitize_text
from footfall.runtime import checkpointed

_SHINGLE_WORDS = 5


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout split. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def sample_texts_per_label(df: DataFrame, per_label: int, max_labels: int) -> DataFrame:
    """Sample up to ``per_label`` distinct ``text`` values for each of the most frequent labels.

    Sampling operates on text hashes, so only the selected texts are shuffled.
    """
    df = df.filter(F.col("label").isNotNull()).withColumn("draw", F.xxhash64("text"))
    sampled_keys = _bottom_k_per_label(
        df.select("label", "draw").distinct(), per_label, max_labels
    )
    sample_df = df.join(F.broadcast(sampled_keys), ["label", "draw"], "left_semi")
    return sample_df.select("label", sanitize_text().alias("text")).distinct()


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return each ``doc_id`` with its 0/1 ``label``, ignoring null and conflicting labels."""
    label = F.col(column).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_label: int, text: str
) -> DataFrame:
    """Sample up to ``per_label`` ``(label, text)`` rows per label from ``get_consistent_labels``.

    If an id has several texts, the minimum is used. Texts are deduplicated on their minimum and
    then their maximum shingle hash, so a large group of near-duplicates cannot dominate training.
    """
    sampled_keys = _bottom_k_per_label(
        labels.withColumn("draw", F.xxhash64("doc_id")), per_label, 2
    )
    sample_df = docs.select("doc_id", F.col(text).alias("text")).join(
        F.broadcast(sampled_keys), "doc_id"
    )
    min_text = F.min(sanitize_text()).alias("text")
    starts = F.sequence(
        F.lit(1), F.greatest(F.lit(1), F.size("words") - _SHINGLE_WORDS + 1)
    )
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, _SHINGLE_WORDS))
    )
    return (
        sample_df.groupBy("label", "doc_id")
        .agg(min_text)
        .withColumn("words", F.split("text", " "))
        .withColumn("hashes", hashes)
        .groupBy("label", F.array_min("hashes"))
        .agg(min_text, F.min_by(F.array_max("hashes"), "text").alias("greatest"))
        .groupBy("label", "greatest")
        .agg(min_text)
        .select("label", "text")
    )


def _bottom_k_per_label(df: DataFrame, per_label: int, max_labels: int) -> DataFrame:
    """Return the ``per_label`` rows with the lowest ``draw`` (a 64-bit hash) for each ``label``.

    Hashes are uniformly distributed, so a label's row count gives a cutoff that keeps about twice
    the rows needed. Only those rows are ranked, regardless of the label's size.
    """
    df = checkpointed(df)
    label_counts = (
        df.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_labels)
    )
    quantile = F.col("draw") / 2.0**64 + 0.5
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        df.join(F.broadcast(label_counts), "label")
        .filter(quantile * F.col("count") <= 2 * per_label + 100)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= per_label)
        .select(*df.columns)
    )
