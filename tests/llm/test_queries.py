"""Tests for the built-in queries and the corpus pipeline on realistic and synthetic corpora."""

import hashlib
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from footfall.llm import queries, warc
from footfall.llm.__main__ import main
from footfall.llm.vocabularies import Vocabulary
from tests.builders import frame, read_table
from tests.compare import assert_rows_equal, records, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


@pytest.fixture(scope="module")
def corpus(datasets) -> str:
    return datasets["sf0.01"]


def column(corpus: str, table: str, name: str) -> dict:
    return dict(sorted((row["doc_id"], row[name]) for row in read_table(corpus, table)))


@pytest.mark.parametrize(
    ("query", "size", "answer", "table", "truth", "accuracy"),
    [
        (queries.quality_scores, "sf0.01", "kept", "labels", "quality", 0.97),
        (queries.toxicity_scores, "sf0.01", "predicted", "labels", "toxic", 0.98),
        (queries.toxicity_scores, "sf0.1", "predicted", "labels", "toxic", 0.98),
        (queries.languages, "sf0.01", "lang_pred", "documents", "lang", 0.98),
    ],
)
def test_held_out_accuracy(
    spark, datasets, query, size, answer, table, truth, accuracy
):
    predictions = records(query(spark, datasets[size]))
    labels = column(datasets[size], table, truth)
    assert [(row["doc_id"], row["held_out"]) for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in column(datasets[size], "documents", "lang")
    ]
    held_out_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row[answer] == labels[row["doc_id"]] for row in held_out_rows])
        >= accuracy
    )


def test_quality_rules_match_labels(spark, corpus):
    labels = column(corpus, "labels", "quality")
    result_df = queries.quality_verdicts(spark, corpus).filter("NOT base_failed")
    result_df = result_df.select("doc_id", "kept")
    assert (
        np.mean(
            [
                is_kept == labels[doc_id]
                for doc_id, is_kept in rows(result_df)
                if doc_id in labels
            ]
        )
        >= 0.98
    )


def test_near_duplicate_groups_match_reference(spark, corpus):
    fingerprints = {
        doc_id: plain.fingerprint(text)
        for doc_id, text in column(corpus, "documents", "text").items()
    }
    roots = plain.cluster_fingerprints(set(fingerprints.values()), 3)
    min_id_by_root = {
        roots[fp]: doc_id for doc_id, fp in reversed(fingerprints.items())
    }
    expected = [
        (doc_id, f"{fp:016x}", min_id_by_root[roots[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert_rows_equal(queries.near_copy_groups(spark, corpus), expected)


def test_flags_documents_containing_benchmark_items(spark, corpus):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize(row["text"]) for row in read_table(corpus, "benchmark")]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in column(corpus, "documents", "text").items()
    }
    assert_rows_equal(
        queries.benchmark_leaks(spark, corpus).select("doc_id", "contaminated"),
        [
            (doc_id, any(item in text for item in items))
            for doc_id, text in texts.items()
        ],
    )


def test_encodings_and_token_files_match_reference_tokenizer(spark, corpus):
    tokenizer = Vocabulary.load(queries.TOKENIZER).tokenizer
    expected_digests = []
    expected_stored = []
    offset = 0
    for doc_id, text in column(corpus, "documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed, decoded = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, False).encode(),
        )
        hashes = [hashlib.sha256(content).hexdigest() for content in (packed, decoded)]
        expected_digests.append((doc_id, len(ids), *hashes))
        expected_stored.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(packed + b"\1\0\0\0"))
        )
        offset += len(ids) + 1
    assert_rows_equal(queries.bpe_digests(spark, corpus), expected_digests)
    assert_rows_equal(queries.stored_tokens(spark, corpus), expected_stored)


def test_preserves_all_pages_and_conversation_turns(spark, corpus):
    assert_rows_equal(
        queries.archive_revisits(spark, corpus).select("page_id", "payload_bytes"),
        [
            (page["page_id"], len(page["html"].encode()))
            for page in read_table(corpus, "pages")
        ],
    )
    turn_count = sum(
        row["n_turns"] for row in records(queries.formatted_chats(spark, corpus))
    )
    assert turn_count == len(read_table(corpus, "conversations"))


def test_cli_writes_only_to_new_directories(spark, datasets, tmp_path):
    small_corpus = datasets["sf0.001"]
    assert main(["archive-pages", small_corpus, f"{tmp_path}/raw"]) == 0
    assert main(["deduplicate-archives", f"{tmp_path}/raw", f"{tmp_path}/raw"]) == 1
    assert warc.read(spark, f"{tmp_path}/raw").count() == len(
        read_table(small_corpus, "pages")
    )
    assert main(["benchmark-leaks", small_corpus, f"{tmp_path}/leaks"]) == 0
    assert spark.read.parquet(f"{tmp_path}/leaks").count() == len(
        read_table(small_corpus, "documents")
    )


def write_corpus(spark, output_dir, docs_df, benchmark_items: list[str]) -> str:
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = frame(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_pipeline_stage_drops_only_expected_rows(spark, tmp_path):
    benchmark_item = prose(1_000, 30)
    latin_to_cyrillic = {
        code: code - ord("a") + ord("а") for code in range(ord("a"), ord("z") + 1)
    }
    valid_docs = [
        *((n, prose(n)) for n in range(30)),
        (None, prose(30)),
        (31, prose(31, 20_000)),
    ]
    french_docs = [(100 + n, prose(n, lang="fr")) for n in range(30)]
    dropped_by_stage = [
        [
            (200 + n, text)
            for n, text in enumerate([*EDGE_CASE_TEXTS[:5], prose(0).upper()])
        ],
        [
            (300 + n, prose(300 + n).lower().translate(latin_to_cyrillic))
            for n in range(20)
        ],
        [(400, prose(1)), (2, prose(2))],
        [(500, f"{prose(500)} {benchmark_item}")],
    ]
    unlabelled_df = documents(spark, sum(dropped_by_stage, []), None)
    docs_df = (
        documents(spark, valid_docs)
        .union(documents(spark, french_docs, "fr"))
        .union(unlabelled_df)
    )
    docs_df = add_conflicting_columns(
        docs_df, "kept", "score", "accepted", "fingerprint", "leaks", "n_tokens"
    )
    corpus = write_corpus(spark, tmp_path, docs_df, [benchmark_item])
    expected_dtypes = docs_df.dtypes
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage(spark, docs_df, corpus).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text"),
            [*valid_docs, *french_docs, *sum(dropped_by_stage[stage_number:], [])],
        )
    encoded_df = corpus_pipeline.run(spark, corpus).filter(
        "length(packed_ids) = 4 * n_tokens"
    )
    assert_rows_equal(
        encoded_df.select("doc_id"),
        [(doc_id,) for doc_id, _ in [*valid_docs, *french_docs]],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus = write_corpus(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, corpus).isEmpty()
