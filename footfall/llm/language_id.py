"""Hierarchical language identification: predict the family, then the language within it.

One-vs-rest linear SVMs select the family. One-vs-one SVMs then vote on the language within that
family, which lets each pairwise classifier use whichever features separate two closely related
languages.

Features are the hashed character n-grams of every word in a text. Because the models are linear,
each distinct word is scored once per batch, and a text's score is the mean over its words.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.linear import SparseVector, fit_svm
from footfall.llm.ragged import Ragged, lengths_to_offsets
from footfall.llm.samples import sample_texts_per_label
from footfall.llm.tasks import (
    Columns,
    batch_records,
    map_partitions,
    sanitize_text,
    with_batch_columns,
)
from footfall.llm.words import Words, code_points, map_code_points

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, family string, accepted boolean"

# ISO 639-1 codes by language family. Unlisted codes are grouped under OTHER_FAMILY.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
OTHER_FAMILY = "other"

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SNIPPETS = 8
_SNIPPET_WORDS = 6


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM and its one-vs-one SVMs (positive for a pair's first language)."""

    name: str
    languages: list[str]
    weights: np.ndarray
    duels: dict[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    families: list[FamilyClassifier]
    min_score: float

    def predict(self, texts: pa.Array) -> Columns:
        ngrams, n_texts = _NGrams(texts), len(texts)
        langs = np.full(n_texts, UNDETERMINED, object)
        family_names = np.full(n_texts, None)
        has_letter = ngrams.totals > 0
        min_margins = np.zeros(n_texts)
        if self.families:
            margins = np.stack(
                [ngrams.margins(family.weights) for family in self.families]
            )
            best_families = np.where(has_letter, margins.argmax(axis=0), -1)
            family_margins = (
                margins.max(axis=0) if len(margins) > 1 else np.full(n_texts, np.inf)
            )
            for family_index in np.unique(best_families[has_letter]):
                family, mask = (
                    self.families[family_index],
                    best_families == family_index,
                )
                best_langs, pairwise_margins = _vote_one_vs_one(family, ngrams)
                langs[mask], family_names[mask] = best_langs[mask], family.name
                min_margins[mask] = np.minimum(family_margins, pairwise_margins)[mask]
        scores = np.tanh(2 * min_margins.clip(0))
        accepted = has_letter & (scores >= (self.min_score if self.families else 0))
        return {
            "lang_pred": langs,
            "score": scores,
            "family": family_names,
            "accepted": accepted,
        }


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the ``PREDICTION_SCHEMA`` columns, which depend only on the text.

    ``score`` ranges from 0, when any classifier is undecided, to about 1 for text typical of the
    language. A text is ``accepted`` if it scores at least the model's ``min_score``, which rejects
    unknown scripts and evenly mixed languages. Null texts and texts without letters get ``und``
    with score 0 and are never accepted. A model trained on no languages always predicts ``und``
    and accepts any text containing a letter. Ties are broken alphabetically.
    """
    return with_batch_columns(
        docs, sanitize_text(text), model.predict, PREDICTION_SCHEMA
    )


def train(
    docs: DataFrame,
    texts_per_language: int = 400,
    max_languages: int = 64,
    min_score: float = 0.1,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit SVMs for the most frequent languages on up to ``texts_per_language`` distinct texts each.

    Documents with no language label or no letters are ignored. Each text yields one full-length
    example and a few short snippets, so the model also learns to classify short texts.
    """
    labelled_df = docs.select(
        F.col(lang).cast("string").alias("label"),
        F.col(text).cast("string").alias("text"),
    )
    labelled_df = labelled_df.filter(F.col("text").rlike(r"\p{L}"))
    sample_df = sample_texts_per_label(labelled_df, texts_per_language, max_languages)
    table = map_partitions(
        sample_df.withColumn("draw", F.xxhash64("text")),
        _build_examples,
        "label string, draw bigint, piece int, places array<int>, values array<float>",
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("label", "draw", "piece")])
    labels = table["label"].to_numpy()
    examples = list(
        zip(table["places"].to_numpy(), table["values"].to_numpy(), strict=True)
    )

    def fit_classifier(positive_langs: list[str], other_langs: list[str]) -> np.ndarray:
        rows = np.flatnonzero(np.isin(labels, positive_langs + other_langs))
        return _fit(
            [examples[row] for row in rows], np.isin(labels[rows], positive_langs)
        )

    all_langs = sorted(set(labels))
    family_by_lang = {code: name for name, codes in families.items() for code in codes}
    langs_by_family: dict[str, list[str]] = {}
    for code in all_langs:
        langs_by_family.setdefault(family_by_lang.get(code, OTHER_FAMILY), []).append(
            code
        )
    classifiers = []
    for name, codes in sorted(langs_by_family.items()):
        pairs = combinations(range(len(codes)), 2)
        pairwise = {(i, j): fit_classifier([codes[i]], [codes[j]]) for i, j in pairs}
        classifiers.append(
            FamilyClassifier(name, codes, fit_classifier(codes, all_langs), pairwise)
        )
    return LanguageModel(classifiers, min_score)


class _NGrams:
    """Hashed n-grams of a batch's distinct words, lowercased, with non-letters mapped to spaces."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(words.vocabulary), " ", ""
        )
        points = code_points(padded)
        is_letter = map_code_points(points.values, str.isalpha) > 0
        letters = np.where(is_letter, points.values, ord(" "))
        word_ids = points.owners
        n_chars = len(letters)
        buckets = np.full((n_chars, _MAX_NGRAM_LENGTH), -1, np.int32)
        hashes = np.zeros(n_chars, np.uint64)
        has_letter = np.zeros(n_chars, bool)
        for shift in range(min(_MAX_NGRAM_LENGTH, n_chars)):
            n_windows = n_chars - shift
            hashes = (hashes[:n_windows] + letters[shift:]) * _HASH_MULTIPLIER
            has_letter = has_letter[:n_windows] | is_letter[shift:]
            is_valid = has_letter & (word_ids[:n_windows] == word_ids[shift:])
            top_bits = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int32)
            buckets[:n_windows, shift] = np.where(is_valid, top_bits, -1)
        is_ngram = buckets.ravel() >= 0
        offsets = lengths_to_offsets(is_ngram)[points.offsets * _MAX_NGRAM_LENGTH]
        self.of_words = Ragged(buckets.ravel()[is_ngram], offsets)
        self.codes = words.codes
        self.totals = self.codes.sums(self.of_words.lengths)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean n-gram weight of each text."""
        return self.codes.sums(
            self.of_words.sums(weights.astype(float))
        ) / self.totals.clip(1)


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def featurize_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        ngrams = _NGrams(batch["text"])
        for row, codes in zip(
            batch.drop_columns("text").to_pylist(), ngrams.codes, strict=True
        ):
            stride = max(_SNIPPET_WORDS, -(-len(codes) // _SNIPPETS))
            starts = range(stride // 2, len(codes), stride)
            snippets = [codes[start : start + _SNIPPET_WORDS] for start in starts]
            for example_index, words in enumerate([codes, *snippets]):
                indices, counts = np.unique(
                    ngrams.of_words.take(words).values, return_counts=True
                )
                if len(indices):
                    values = (counts / np.linalg.norm(counts)).astype(np.float32)
                    yield {
                        **row,
                        "piece": example_index,
                        "places": indices,
                        "values": values,
                    }

    return batch_records(
        example for batch in batches for example in featurize_batch(batch)
    )


def _fit(examples: list[SparseVector], is_positive: np.ndarray) -> np.ndarray:
    """Fit an SVM, scaled so that a typical text has a mean n-gram weight of 1 or -1."""
    weights = fit_svm(examples, is_positive.tolist(), 2**_HASH_BITS)
    scale = np.median(
        [abs(weights[indices] @ values) / values.sum() for indices, values in examples]
    )
    return (weights / (scale or 1)).astype(np.float32)


def _vote_one_vs_one(
    family: FamilyClassifier, ngrams: _NGrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top-voted language and that language's minimum pairwise margin."""
    shape = len(family.languages), len(ngrams.totals)
    votes = np.zeros(shape)
    min_margins = np.full(shape, np.inf)
    for (i, j), weights in family.duels.items():
        margins = ngrams.margins(weights)
        for lang_index, lang_margins in ((i, margins), (j, -margins)):
            votes[lang_index] += lang_margins > 0
            min_margins[lang_index] = np.minimum(min_margins[lang_index], lang_margins)
    # The margin term is worth less than half a vote, so it only breaks ties.
    best = (votes + np.tanh(min_margins) / 3).argmax(axis=0)
    return (
        np.array(family.languages, object)[best],
        min_margins[best, np.arange(shape[1])],
    )
