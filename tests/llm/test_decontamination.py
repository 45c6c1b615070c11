"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from footfall.llm import bm25, decontamination
from footfall.llm.ragged import Ragged, lengths_to_offsets
from tests.builders import frame
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

ITEM_SCHEMA = "item_id bigint, text string"


def make_ragged(arrays: list[np.ndarray]) -> Ragged:
    return Ragged(
        np.concatenate(arrays), lengths_to_offsets(np.array(list(map(len, arrays))))
    )


def find_leaked_items(docs, benchmark) -> list[list]:
    matches_df = decontamination.with_contamination_matches(docs, benchmark)
    return [
        item_ids for _, item_ids in rows(matches_df.select("doc_id", "leaks.item_id"))
    ]


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.9])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 300 for _ in range(150)]
    queries = [
        rng.zipf(1.3, rng.integers(0, 120)) % 301 - 1 for _ in range(80)
    ] + entries[:20]
    doc_freqs = np.bincount(
        np.concatenate(list(map(np.unique, entries))), minlength=300
    )
    mean_length = np.mean(list(map(len, entries)))

    def score(entry: np.ndarray, query: set[int]) -> float:
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        return sum(
            math.log(1 + (150.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry.tolist()).items()
            if term in query
        )

    norm_scores = {
        (q, e): score(entry, terms) / score(entry, set(entry.tolist()))
        for q, terms in enumerate(set(query.tolist()) for query in queries)
        for e, entry in enumerate(entries)
    }
    index = bm25.BM25Index(make_ragged(entries), doc_freqs, len(entries), mean_length)
    actual = {(q, e): s for q, e, s in index.search(make_ragged(queries), threshold)}
    assert actual == pytest.approx(
        {pair: s for pair, s in norm_scores.items() if s >= threshold}
    )


@pytest.mark.parametrize("index_terms", [2_000_000, 600])
def test_detects_item_at_any_position(spark, monkeypatch, index_terms):
    monkeypatch.setattr(decontamination, "INDEX_TERMS", index_terms)
    items = [
        prose(1_000 + n, n_words) for n, n_words in enumerate([8, 30, 64, 65, 400] * 3)
    ]
    contaminated = [
        f"{prose(n, n)} {items[n % 15]} {prose(-n, n % 7 * 20)}" for n in range(200)
    ]
    texts = [
        *contaminated,
        f"{prose(0, 60_000)} {items[1]} and {items[0]}",
        prose(1, 60_000),
    ]
    actual = find_leaked_items(
        documents(spark, texts), frame(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert actual == [*([n % 15] for n in range(200)), [0, 1], []]


def test_detects_near_duplicates_but_not_reordered_words_or_short_excerpts(spark):
    words = prose(1_000, 45).split()
    variants = {
        "\n* ".join(words).upper(): [0],
        " ".join(word if n % 12 else "other" for n, word in enumerate(words)): [0],
        " ".join(words[:32]): [0],
        " ".join(sorted(words)): [],
        " ".join(words[:8]): [],
    }
    docs = documents(
        spark, [f"{prose(1)} {variant} {prose(2)}" for variant in variants]
    )
    benchmark = frame(spark, [(0, " ".join(words))], ITEM_SCHEMA)
    assert find_leaked_items(docs, benchmark) == list(variants.values())


def test_short_question_matches_only_with_its_answer(spark):
    question = "Which river runs through the old town of Zorbia?"
    answer = "The Quell"
    docs = documents(
        spark, [f"{question} I wonder.", f"{question} It is the Quell.", answer]
    )
    qa_schema = "item_id string, question string, answer string"
    qa_benchmark = frame(spark, [("q", question, answer)], qa_schema)
    text_benchmark = frame(spark, [(7, f"{question} {answer}")], ITEM_SCHEMA)
    assert find_leaked_items(docs, qa_benchmark) == [[], ["q"], []]
    assert find_leaked_items(docs, text_benchmark) == [[], [7], []]


def test_handles_edge_case_documents_and_items(spark):
    leaked_text = prose(1_000, 20)
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, leaked_text),
        (4, leaked_text),
        (4, leaked_text),
    ]
    benchmark = add_conflicting_columns(frame(spark, items, ITEM_SCHEMA), "terms")
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = add_conflicting_columns(
        documents(spark, [(0, leaked_text), *clean_rows]), "leaks", "_leaks", "_found"
    )
    assert find_leaked_items(docs, benchmark) == [[None, 4], *[[]] * len(clean_rows)]
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_inputs(spark):
    assert find_leaked_items(
        documents(spark, ["text"]), frame(spark, [], ITEM_SCHEMA)
    ) == [[]]
    assert (
        find_leaked_items(
            documents(spark, []), frame(spark, [(0, prose(0))], ITEM_SCHEMA)
        )
        == []
    )
