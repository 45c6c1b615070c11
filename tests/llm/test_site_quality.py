import numpy as np
import pytest

from footfall.llm import site_quality
from tests.builders import frame
from tests.compare import assert_rows_equal, records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

PAGE_SCHEMA = "doc_id bigint, text string, url string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def score_pages(spark, pages, classifier) -> list[dict]:
    docs_df = add_conflicting_columns(
        frame(spark, pages, PAGE_SCHEMA), "score", "site", "host", "evidence"
    )
    return records(
        site_quality.score(docs_df, classifier, *site_quality.parse_site("url"))
    )


def test_parse_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.A.example:80/blog/2024/x?y=/z/",
        "http://a.example/x",
        "no url",
        None,
    ]
    result_df = frame(spark, zip(urls), "url string").select(
        *site_quality.parse_site("url")
    )
    assert_rows_equal(
        result_df, [("a.example", "blog"), ("a.example", ""), (None, ""), (None, None)]
    )


def test_classifier_separates_unseen_low_quality_text_from_prose(spark):
    texts = [
        prose(n).replace(" ", " | ") if n % 4 == 0 else prose(n) for n in range(120)
    ]
    edge_case_labels = [(0, 1), (1, None), (None, 0), (2, 1), (3, 7), (999, 0)]
    labels_df = frame(
        spark,
        [*((n, int(n % 4 > 0)) for n in range(80)), *edge_case_labels],
        LABEL_SCHEMA,
    )
    classifier = site_quality.train(
        add_conflicting_columns(documents(spark, texts)), labels_df, 30
    )
    assert classifier.good_share == (60 + 1) / (80 + 2)
    pages = [(n, texts[n], f"http://h{n % 3}.example/") for n in range(80, 120)]
    edge_case_pages = [(None, text, None) for text in [*EDGE_CASE_TEXTS, None]]
    scored_rows = score_pages(spark, [*pages, *edge_case_pages], classifier)
    assert [row["kept"] for row in scored_rows[:40]] == [
        n % 4 > 0 for n in range(80, 120)
    ]
    assert len(scored_rows) == 40 + len(edge_case_pages) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )


def test_ambiguous_texts_use_site_prior_with_shrinkage_for_sparse_sites(
    spark, join_strategy
):
    # The first two features are the fractions of lowercase and uppercase letters.
    weights = np.zeros(27)
    weights[:2] = 3, -3
    good, bad, ambiguous = "good", "BAD", "SOso"
    texts_by_site = {
        "fine/a": [good] * 28 + [bad] * 2,
        "poor/a": [bad] * 28 + [good] * 2,
        "small/a": [bad],
        "alone/a": [],
        "mixed/news": [good] * 14 + [bad],
        "mixed/spam": [bad] * 14 + [good],
        "poor/new": [],
    }
    pages = [(n, ambiguous, f"http://{site}/") for n, site in enumerate(texts_by_site)]
    pages += [
        (99, text, f"http://{site}/")
        for site, texts in texts_by_site.items()
        for text in texts
    ]
    scored_rows = score_pages(spark, pages, site_quality.Classifier(weights, 0.5))
    (
        fine_score,
        poor_score,
        small_score,
        alone_score,
        news_score,
        spam_score,
        new_score,
    ) = (row["score"] for row in scored_rows[:7])
    probabilities = [1 / (1 + np.exp(-row["evidence"])) for row in scored_rows]
    assert alone_score == pytest.approx(np.mean(probabilities), abs=1e-5)
    assert (
        poor_score < 0.2 and spam_score < 0.2 and fine_score > 0.8 and news_score > 0.8
    )
    assert (
        poor_score < small_score < alone_score and poor_score < new_score < alone_score
    )
    assert new_score == pytest.approx(scored_rows[6]["host_quality"])


def test_drops_only_empty_texts_without_labels(spark):
    classifier = site_quality.train(
        documents(spark, []), frame(spark, [], LABEL_SCHEMA)
    )
    assert score_pages(spark, [], classifier) == []
    pages = [(1, "words", None), (2, "words", None), (3, " ", None), (4, None, None)]
    assert [row["kept"] for row in score_pages(spark, pages, classifier)] == [
        True,
        True,
        False,
        False,
    ]
