from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame

from footfall.llm import language_id
from tests.compare import assert_rows_equal, records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

LANGUAGE_FAMILIES = {
    "de": "germanic",
    "en": "germanic",
    "nl": "germanic",
    "es": "romance",
    "fr": "romance",
}


def corpus(spark, seeds: range, n_words: int) -> DataFrame:
    dfs = [
        documents(spark, [prose(n, n_words, lang) for n in seeds], lang)
        for lang in LANGUAGE_FAMILIES
    ]
    return reduce(DataFrame.union, dfs)


@pytest.fixture(scope="module")
def model(spark):
    docs = corpus(spark, range(30), 100).union(documents(spark, EDGE_CASE_TEXTS, None))
    return language_id.train(add_conflicting_columns(docs), texts_per_language=20)


def test_trains_pairwise_classifiers_only_within_families(model):
    actual = [
        (family.name, family.languages, len(family.duels)) for family in model.families
    ]
    assert actual == [("germanic", ["de", "en", "nl"], 3), ("romance", ["es", "fr"], 1)]


@pytest.mark.parametrize("words", [6, 500])
def test_predicts_family_and_language_of_unseen_texts(spark, model, words):
    results = records(
        language_id.identify_language(corpus(spark, range(100, 140), words), model)
    )
    correct = [
        (r["lang_pred"], r["family"]) == (r["lang"], LANGUAGE_FAMILIES[r["lang"]])
        for r in results
    ]
    assert (
        np.mean(correct) >= 0.98
        and np.mean([row["accepted"] for row in results]) >= 0.98
    )


def test_prediction_reflects_whole_text_not_just_prefix(spark, model):
    docs = documents(spark, [f"{prose(1, 2_000, 'fr')} {prose(2, 50_000, 'nl')}"])
    assert_rows_equal(
        language_id.identify_language(docs, model).select("lang_pred"), [("nl",)]
    )


def test_handles_edge_case_texts(spark, model):
    chinese_text = "这是一个为测试编写的句子 其中没有任何拉丁字母 所以模型不应该接受它"
    docs = documents(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, chinese_text] * 2]
    )
    results = records(
        language_id.identify_language(
            add_conflicting_columns(docs, "score", "Lang_Pred"), model
        )
    )
    assert len(results) == 2 * len(EDGE_CASE_TEXTS) + 2
    for row in results:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (LANGUAGE_FAMILIES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter
        assert not (row["accepted"] and (row["text"] == chinese_text or not has_letter))


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    docs = corpus(spark, range(30), 100)
    retrained = language_id.train(
        docs.union(docs).repartition(3), texts_per_language=20
    )
    for expected, actual in zip(model.families, retrained.families, strict=True):
        assert np.array_equal(expected.weights, actual.weights)


@pytest.mark.parametrize(("texts", "expected"), [([], "und"), (["some words"], "xx")])
def test_trains_on_empty_corpus_or_single_unknown_language(spark, texts, expected):
    model = language_id.train(documents(spark, texts, "xx"))
    result_df = language_id.identify_language(documents(spark, ["text", "1"]), model)
    assert_rows_equal(
        result_df.select("lang_pred", "accepted"), [(expected, True), ("und", False)]
    )
    assert language_id.identify_language(documents(spark, []), model).isEmpty()
