"""Queries that run each operator on a full corpus table with production settings.

The corpus directory contains one ``<name>.parquet`` file or directory per table:

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``.
* ``labels``: ``doc_id``, plus ``quality`` and ``toxic`` (0 or 1), for a subset of the documents.
* ``benchmark``: ``item_id``, ``text``.
* ``pages``: ``page_id``, ``url``, ``html``.
* ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``.

The ``held_out`` split (20% of documents) is excluded from model training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    bpe,
    chats,
    decontamination,
    language_id,
    quality_rules,
    simhash,
    site_quality,
    token_files,
    toxicity,
    warc,
)
from footfall.llm.samples import is_held_out
from footfall.llm.vocabularies import Vocabulary
from footfall.runtime import new_scratch_dir, ensure_min_partitions

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs = documents(spark, data_dir)
    classifier = site_quality.train(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scores = site_quality.score(docs, classifier, host="source", path="lang")
    return scores.withColumn("held_out", is_held_out())


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, deduplicate their payloads and return the resulting records."""
    scratch_dir = new_scratch_dir(spark, "archives")
    warc.write_pages(
        ensure_min_partitions(table(spark, data_dir, "pages")), f"{scratch_dir}/crawled"
    )
    warc.deduplicate(spark, f"{scratch_dir}/crawled", f"{scratch_dir}/deduplicated")
    return warc.resolve_revisits(
        warc.read(spark, f"{scratch_dir}/deduplicated")
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best-matching item."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    matches_df = decontamination.with_contamination_matches(
        docs, table(spark, data_dir, "benchmark")
    )
    scored_leaks = F.transform(
        "leaks", lambda leak: F.struct(leak.bm25_score, leak.alias("leak"))
    )
    return matches_df.withColumn("best", F.array_max(scored_leaks).leak).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        "best.*",
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_with_digests(documents(spark, data_dir)).drop("packed_ids")


def tokenize_with_digests(docs: DataFrame) -> DataFrame:
    """Tokenize documents into ``packed_ids``, with digests to verify the ids and decoded text."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), Vocabulary.load(TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, language profile distances and quality verdict."""
    docs = documents(spark, data_dir)
    profiles = quality_rules.fit_language_profiles(docs)
    return quality_rules.evaluate_quality(docs.select("doc_id", "text"), profiles).drop(
        "text"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_copies(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the labels."""
    docs = documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    lexicon = toxicity.fit_lexicon(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return toxicity.score(docs, lexicon).drop("text")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with response spans, dropping any that prefix another."""
    rendered = chats.format_chats(table(spark, data_dir, "conversations"))
    return rendered.withColumn("spans", F.to_json("spans"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, read them back and return their offsets and checksums."""
    scratch_dir = new_scratch_dir(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    token_files.write(docs, scratch_dir, Vocabulary.load(TOKENIZER), END_OF_DOCUMENT)
    return token_files.read(spark, scratch_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language."""
    docs = documents(spark, data_dir)
    model = language_id.train(docs.filter(~is_held_out()))
    texts_df = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return language_id.identify_language(texts_df, model).drop("text")
