"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last filters rows and leaves the schema unchanged.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import decontamination, language_id, quality_rules, queries, simhash
from footfall.llm.samples import is_held_out
from footfall.runtime import StagingArea, ensure_min_partitions
from footfall.session import get_session


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or matches no language profile."""
    docs = ensure_min_partitions(docs)
    quality_df = quality_rules.evaluate_quality(
        _wrap_rows(docs), quality_rules.fit_language_profiles(docs)
    )
    return quality_df.filter("kept").select("doc.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in one of the corpus languages. A null ``lang`` is allowed."""
    docs = ensure_min_partitions(docs)
    model = language_id.train(docs.filter(~is_held_out()))
    return (
        language_id.identify_language(_wrap_rows(docs), model)
        .filter("accepted")
        .select("doc.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=3, radius=3
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    benchmark = queries.table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(ensure_min_partitions(docs), benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids and their hashes per document. Null text yields no ids."""
    return queries.tokenize_with_digests(ensure_min_partitions(docs))


STAGES = [
    ("quality_rules", keep_good_text),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. An empty corpus yields an empty result.

    Each stage's output is written to shared storage, so losing an executor does not recompute
    earlier stages.
    """
    docs = queries.table(spark, sf_dir, "documents")
    previous_staged = None
    for _, stage in STAGES:
        staged = StagingArea(stage(spark, docs, sf_dir))
        if previous_staged:
            previous_staged.discard()
        docs, previous_staged = staged.rows, staged
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row under ``doc`` so operators cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("doc"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
