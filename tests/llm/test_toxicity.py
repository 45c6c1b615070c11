"""Tests for toxicity scoring and lexicon fitting. All insults are synthetic test data."""

import pytest

from footfall.llm import toxicity
from tests.builders import frame
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = toxicity.Lexicon(
    {"idiot": 1.0, "loser": 0.5, "trash": 0.25, "get lost": 0.75, "дурак": 1.0},
    exceptions=["trash can", "take out the trash"],
)


def test_matches_obfuscated_terms_and_ignores_benign_uses(spark):
    expected_counts = {
        "You IDIOT!!! idiot, idiot": 3,
        "1d10t id!ot l0$er 1o5er tr@sh$$$": 5,
        "іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id​iot ídíót ТRАSН": 6,
        "Get...\n lost": 1,
        "ДУРАК дypaк": 2,
        "idiotic closer trashy forget lost 10537": 0,
        "Take out the trash can, then the TRASH CAN": 0,
        "trash trash can trash": 2,
    }
    scored_df = toxicity.score(documents(spark, expected_counts), LEXICON)
    assert dict(rows(scored_df.select("text", "n_matches"))) == expected_counts


def test_stem_matches_any_suffix_and_longer_entries_take_precedence(spark):
    lexicon = toxicity.Lexicon(
        {"scum*": 0.5, "scumbag": 1.0}, ["scumble*", "pond scum"]
    )
    matches_by_text = {
        "scum 5CUMMY scumé": (3, "scum*"),
        "scumbag": (1, "scumbag"),
        "scumbags": (1, "scum*"),
        "scu descum scumble scumbled pond scum": (0, None),
    }
    scored_df = toxicity.score(documents(spark, matches_by_text), lexicon)
    expected = [(text, *match) for text, match in matches_by_text.items()]
    assert_rows_equal(scored_df.select("text", "n_matches", "top_match"), expected)


def test_weights_are_normalized_by_sqrt_of_total_length(spark):
    texts = [
        "word " * (word_count - 2) + "loser idiot" for word_count in (44, 300, 62_400)
    ]
    scored_df = toxicity.score(documents(spark, texts), LEXICON)
    assert_rows_equal(
        scored_df.select("score", "predicted", "top_match"),
        [(1.5 / 2.46, 1, "idiot"), (1.5 / 3.1, 0, "idiot"), (1.5 / 21.5, 0, "idiot")],
    )


def test_toxicity_threshold_is_inclusive(spark):
    lexicon = toxicity.Lexicon({"idiot": 1.0}, threshold=0.25, padding=15)
    scored_df = toxicity.score(documents(spark, ["idiot"]), lexicon)
    assert_rows_equal(scored_df.select("score", "predicted"), [(0.5, 1)])


@pytest.mark.parametrize("lexicon", [LEXICON, toxicity.Lexicon({})])
def test_edge_case_rows_score_zero(spark, lexicon):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "Score"
    )
    scored_df = toxicity.score(docs_df, lexicon).select(
        "score", "predicted", "top_match"
    )
    assert_rows_equal(scored_df, [(0.0, 0, None)] * 2 * len(EDGE_CASE_TEXTS))


def test_fit_lexicon_learns_new_insults_and_drops_benign_terms(spark):
    def make_text(n: int) -> str:
        return f"{prose(n, 80)} jerk" + (
            f" gr0bnak {['snerk', 'vulp'][n % 2]}" * (n % 5 == 0)
        )

    near_duplicates = [(1_000 + n, f"{make_text(0)} wobble {n}") for n in range(100)]
    docs_df = documents(
        spark, [*((n, make_text(n)) for n in range(300)), *near_duplicates, (7, None)]
    )
    labels = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        *((n, 1) for n, _ in near_duplicates),
    ]
    labels = frame(spark, [*labels, (1, 1), (2, None), (None, 1)], LABEL_SCHEMA)
    lexicon = toxicity.fit_lexicon(add_conflicting_columns(docs_df, "toxic"), labels)
    high_weight_terms = {
        word for word, weight in lexicon.weights.items() if weight > 0.4
    }
    assert high_weight_terms - toxicity.ENGLISH.weights.keys() == {
        "grobnak",
        "snerk",
        "vuip",
    }
    assert "jerk" not in lexicon.weights and "moron" in high_weight_terms
    held_out_df = toxicity.score(docs_df.filter("doc_id BETWEEN 200 AND 299"), lexicon)
    assert rows(held_out_df.select("doc_id", "predicted")) == [
        (n, n % 5 == 0) for n in range(200, 300)
    ]


def test_fit_lexicon_merges_rare_variants_into_stem_with_benign_exception(spark):
    def make_text(n: int) -> str:
        variants = [f"grob{vowel}{'z' * (n // 20)}" for vowel in "aeou"]
        return " ".join(
            [prose(n, 80), *(variants if n % 20 == 0 else ["grobian"] * (n % 50 == 1))]
        )

    docs_df = documents(spark, map(make_text, range(300)))
    labels_df = frame(spark, [(n, int(n % 20 == 0)) for n in range(150)], LABEL_SCHEMA)
    lexicon = toxicity.fit_lexicon(docs_df, labels_df, start=toxicity.Lexicon({}))
    assert (list(lexicon.weights), lexicon.exceptions) == (["grob*"], ("grobian",))
    held_out_df = toxicity.score(docs_df.filter("doc_id >= 150"), lexicon)
    expected = [(n, n % 20 == 0, 4 * (n % 20 == 0)) for n in range(150, 300)]
    assert rows(held_out_df.select("doc_id", "predicted", "n_matches")) == expected


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        toxicity.fit_lexicon(docs_df, frame(spark, [], LABEL_SCHEMA))
        == toxicity.ENGLISH
    )
    assert toxicity.score(docs_df).isEmpty()
