import random

import numpy as np
import pytest

from footfall.llm import quality_rules
from tests.compare import assert_rows_equal, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_keyword_text(seed: int, n_words: int) -> str:
    return " ".join(
        [word for word in prose(seed, 4 * n_words).split() if len(word) > 5][:n_words]
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit profiles on a corpus where duplicates of one junk text outnumber a language's prose."""
    junk_text = " | ".join(make_keyword_text(0, 200).split())
    english_df = documents(spark, [*map(prose, range(40)), *[junk_text] * 100])
    french_df = documents(spark, [prose(n, lang="fr") for n in range(40)], "fr")
    corpus = english_df.union(french_df).union(documents(spark, EDGE_CASE_TEXTS, None))
    return quality_rules.fit_language_profiles(
        add_conflicting_columns(corpus, "fold", "kind"), common_words=10
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    actual = quality_rules.jensen_shannon(
        np.array([[3, 0], [0, 7], [1, 1]]), np.array([1.0, 0.0])
    )
    assert actual == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_base_counts_match_reference(spark):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices("ab#  \n\té", k=rng.randrange(400))) for _ in range(150)
    ]
    repetitive_texts = [" ".join(rng.choices("ab", k=n)) for n in range(40)]
    texts = [*EDGE_CASE_TEXTS, *noise, *repetitive_texts, prose(1, 100_000)]
    result_df = quality_rules.evaluate_quality(documents(spark, texts), [])
    assert_rows_equal(
        result_df.select("doc_id", *BASE_COLUMNS, ~result_df.kept),
        [
            (n, *counts, counts[-1])
            for n, counts in enumerate(map(plain.base_counts, texts))
        ],
    )


def test_language_profiles_are_robust_to_duplicated_junk(references):
    assert [profile.lang for profile in references] == ["en", "fr"]
    assert set(references[0].common_words) == set(
        "the of and to in is that it for was".split()
    )


def test_rejects_low_quality_text_and_keeps_short_and_long_prose(spark, references):
    cases = {
        prose(100): None,
        prose(101, 12): None,
        prose(102, 5_000, "fr"): None,
        f"{prose(103, 40)} Call 555-0100 by 2024.": None,
        make_keyword_text(104, 20): None,
        make_keyword_text(105, 300): "common_words",
        prose(106).upper(): "character_classes",
        prose(107).replace(" ", "## "): "character_classes",
        prose(108, 9): "base",
        prose(109, 30) * 2: "base",
        None: "base",
    }
    result_df = quality_rules.evaluate_quality(
        documents(spark, cases, None), references
    )
    expected = [(n, reason, reason is None) for n, reason in enumerate(cases.values())]
    assert rows(result_df.select("doc_id", "reason", "kept")) == expected


def test_combined_rule_rejects_only_when_both_distances_are_near_thresholds(
    spark, references
):
    docs = documents(spark, [prose(100)])
    baseline = quality_rules.evaluate_quality(docs, references).first()
    for multiplier, reason in ((1.2, "both"), (2.0, None)):
        thresholds = quality_rules.DistanceThresholds(
            1.2 * baseline.class_distance, multiplier * baseline.word_distance, chance=0
        )
        assert (
            quality_rules.evaluate_quality(docs, references, thresholds).first().reason
            == reason
        )


def test_handles_duplicates_null_ids_and_conflicting_columns(spark, references):
    docs = add_conflicting_columns(
        documents(spark, [(None, prose(1, lang="fr"))] * 2), "Kept", "n_words"
    )
    result_df = quality_rules.evaluate_quality(docs, references)
    assert_rows_equal(
        result_df.select("doc_id", "kept", "n_words", "reference_lang", "_derived"),
        [(None, True, 200, "fr", "clash")] * 2,
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert quality_rules.evaluate_quality(
        docs, quality_rules.fit_language_profiles(docs)
    ).isEmpty()
