"""Reject documents whose character class or common word distributions match no language.

This takes two scans, neither of which shuffles document text. The first aggregates a reference
profile per language. The second computes each document's Jensen-Shannon distances to the profiles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.tasks import (
    Columns,
    map_partitions,
    sanitize_text,
    with_batch_columns,
)
from footfall.llm.text_stats import CHAR_CLASSES, TextStats, shares
from footfall.runtime import staged

VERDICT_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, base_failed boolean, kept boolean, reason string,
    reference_lang string, class_distance double, word_distance double"""

# Texts are assigned to folds by hash, so duplicates of a text can skew only one fold.
_FOLD_COLUMNS = [f"fold_{fold}" for fold in range(5)]
_COUNTS_SCHEMA = "lang string, kind string, item string, " + ", ".join(
    f"{f} bigint" for f in _FOLD_COLUMNS
)
_RATIO_BINS = 200

# Characters of a class occur in runs, so the effective sample size is below the character count.
_CHARS_PER_OBSERVATION = 3

# Punctuation trimmed from each word before the common word lookup.
_SENTENCE_PUNCTUATION = ".,;:!?¡¿\"'()[]«»“”„‘’…"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference distributions. The last ``word_shares`` bin covers all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class DistanceThresholds:
    """Maximum distances from a profile, and the minimum document lengths at which they apply.

    Short documents deviate from their true distribution through sampling noise, so each threshold
    also allows ``chance`` times the divergence expected at the document's length.
    """

    class_distance: float = 0.17
    word_distance: float = 0.25
    min_chars: int = 50
    min_words: int = 30
    chance: float = 2.0


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    limits: DistanceThresholds = DistanceThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add the ``VERDICT_SCHEMA`` columns. A document is ``kept`` unless it has a ``reason``:

    * ``base``: it has fewer than ten words, or over 20% of them are in repeated five-word windows.
      Null and empty texts fail this rule, with counts of zero.
    * ``character_classes`` or ``common_words``: that histogram's distance exceeds its threshold
      even for ``reference_lang``, the best-matching profile (the first one, on a tie).
    * ``both``: each histogram exceeds half of its allowed divergence.

    A distance is null, and its check passes, if the text is too short or there are no profiles.
    """
    evaluate = partial(_evaluate_batch, list(references), limits)
    return with_batch_columns(docs, sanitize_text(text), evaluate, VERDICT_SCHEMA)


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 1_000,
    max_languages: int = 256,
    text: str = "text",
    lang: str = "lang",
) -> list[LanguageProfile]:
    """Fit a profile for each of the largest languages from all documents that pass the base rules.

    A null language is treated as ``und``. Languages with under ``min_words`` words are skipped.
    The corpus includes the low-quality documents to be detected, so the profiles use medians for
    robustness: across documents for character classes, and across folds for words.
    """
    texts_df = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.pmod(F.xxhash64(text), F.lit(len(_FOLD_COLUMNS))).alias("fold"),
        sanitize_text(text).alias("text"),
    )
    grouped = map_partitions(texts_df, _count_features, _COUNTS_SCHEMA).groupBy(
        "lang", "kind", "item"
    )
    with staged(
        grouped.agg(F.array(*map(F.sum, _FOLD_COLUMNS)).alias("counts"))
    ) as counts:
        n_words = F.aggregate(
            "totals", F.lit(0).cast("bigint"), lambda total, n: total + n
        )
        totals = counts.filter("kind = 'total'").select(
            "lang", F.col("counts").alias("totals")
        )
        languages = totals.filter(n_words >= min_words).orderBy(n_words.desc(), "lang")
        counts = counts.join(F.broadcast(languages.limit(max_languages)), "lang")
        class_bins = (
            counts.filter(F.col("kind").isin(*CHAR_CLASSES)).drop("totals").toArrow()
        )
        words = _most_common_words(
            counts.filter("kind = 'word'"), common_words
        ).toArrow()
    return [
        _build_profile(
            name,
            *(table.filter(pc.field("lang") == name) for table in (class_bins, words)),
        )
        for name in sorted(class_bins["lang"].unique().to_pylist())
    ]


def jensen_shannon(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of counts to the ``reference`` distribution."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = shares(histograms)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _SENTENCE_PUNCTUATION))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield word totals, word counts and character class ratio histograms by language and fold."""
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            group = batch.filter(pc.equal(batch["lang"], lang))
            for kind, items, counts in _count_language_features(
                group["text"], group["fold"].to_numpy()
            ):
                seen = counts.any(axis=1)
                keys = {
                    "lang": pa.repeat(lang, seen.sum()),
                    "kind": pa.repeat(kind, seen.sum()),
                }
                fold_counts = dict(zip(_FOLD_COLUMNS, counts[seen].T, strict=True))
                yield {**keys, "item": items.filter(seen), **fold_counts}


def _count_language_features(
    texts: pa.Array, folds: np.ndarray
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    stats = TextStats(texts)
    # Assign documents that fail the base rules to an extra fold, which is dropped after counting.
    n_folds = len(_FOLD_COLUMNS) + 1
    folds = np.where(stats.base_failed, n_folds - 1, folds)

    def count_by_fold(
        items: np.ndarray, item_folds: np.ndarray, n_items: int
    ) -> np.ndarray:
        flat_counts = np.bincount(
            items * n_folds + item_folds, minlength=n_items * n_folds
        )
        return flat_counts.reshape(n_items, n_folds)[:, :-1]

    codes = stats.words.codes
    normalized = _normalize_words(stats.words.vocabulary).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[codes.values]
    counts = count_by_fold(word_ids, folds[codes.owners], len(normalized.dictionary))
    yield "total", pa.array([""]), counts.sum(axis=0, keepdims=True)
    is_word = np.asarray(
        pc.match_substring_regex(normalized.dictionary, r"^[\pL\pM]+$")
    )
    yield "word", normalized.dictionary, counts * is_word[:, None]
    # Square-root binning gives the finest resolution near zero, where distance is most sensitive.
    bins = np.rint(np.sqrt(shares(stats.class_counts)) * _RATIO_BINS).astype(np.int64)
    bin_labels = pa.array(range(_RATIO_BINS + 1)).cast(pa.string())
    for char_class, column in zip(CHAR_CLASSES, bins.T, strict=True):
        yield char_class, bin_labels, count_by_fold(column, folds, len(bin_labels))


def _most_common_words(word_counts: DataFrame, top_k: int) -> DataFrame:
    sorted_freqs = F.sort_array(
        F.array_compact(F.zip_with("counts", "totals", F.try_divide))
    )
    lower_median_index = F.floor((F.size("shares") - 1) / 2).cast("int")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("share"), "item")
    )
    return (
        word_counts.withColumn("shares", sorted_freqs)
        .select("lang", "item", F.get("shares", lower_median_index).alias("share"))
        .filter("share > 0")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
    )


def _build_profile(lang: str, class_bins: pa.Table, words: pa.Table) -> LanguageProfile:
    doc_counts = np.zeros((len(CHAR_CLASSES), len(_FOLD_COLUMNS), _RATIO_BINS + 1))
    for row in class_bins.to_pylist():
        doc_counts[CHAR_CLASSES.index(row["kind"]), :, int(row["item"])] = row["counts"]
    cdf = shares(shares(doc_counts).sum(axis=1)).cumsum(axis=1)
    medians = ((cdf >= 0.5).argmax(axis=1) / _RATIO_BINS) ** 2
    words = words.sort_by("rank")
    common_freqs = words["share"].to_numpy()
    word_shares = shares(np.append(common_freqs, max(0, 1 - common_freqs.sum())))
    return LanguageProfile(
        lang, shares(medians), words["item"].to_pylist(), word_shares
    )


def _compare_to_profile(
    stats: TextStats,
    normalized: pa.Array,
    profile: LanguageProfile,
    limits: DistanceThresholds,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distances to a profile and its ratios of observed to allowed divergence.

    Both arrays have one row for character classes and one for words.
    """
    codes = stats.words.codes
    n_bins = len(profile.word_shares)
    word_bins = pc.index_in(normalized, pa.array(profile.common_words, normalized.type))
    flat_indices = (
        codes.owners * n_bins + word_bins.fill_null(n_bins - 1).to_numpy()[codes.values]
    )
    word_counts = np.bincount(flat_indices, minlength=len(codes) * n_bins).reshape(
        -1, n_bins
    )
    class_distances = jensen_shannon(stats.class_counts, profile.class_shares)
    distances = np.stack(
        [class_distances, jensen_shannon(word_counts, profile.word_shares)]
    )
    sample_sizes = np.stack(
        [stats.class_counts.sum(axis=1) / _CHARS_PER_OBSERVATION, stats.n_words]
    ).clip(1)
    sampling_noise = [[len(CHAR_CLASSES) - 1], [n_bins - 1]] / (
        8 * np.log(2) * sample_sizes
    )
    base_tolerance = np.array([[limits.class_distance], [limits.word_distance]]) ** 2
    return distances, distances**2 / (base_tolerance + limits.chance * sampling_noise)


def _evaluate_batch(
    references: list[LanguageProfile], limits: DistanceThresholds, texts: pa.Array
) -> Columns:
    stats, n_texts = TextStats(texts), len(texts)
    normalized = _normalize_words(stats.words.vocabulary)
    lengths = np.stack([stats.class_counts.sum(axis=1), stats.n_words])
    is_applicable = (lengths >= [[limits.min_chars], [limits.min_words]]) & bool(
        references
    )
    langs = np.full(n_texts, None)
    best_cost = np.full(n_texts, np.inf)
    best_distances = np.zeros((2, n_texts))
    best_failed = np.zeros((3, n_texts), bool)
    for profile in references:
        distances, ratios = _compare_to_profile(stats, normalized, profile, limits)
        ratios *= is_applicable
        failed = np.vstack([ratios > 1, (ratios > 0.5).all(axis=0)])
        cost = failed.any(axis=0) + distances.mean(axis=0)
        better = cost < best_cost
        langs[better], best_cost[better] = profile.lang, cost[better]
        best_distances[:, better], best_failed[:, better] = (
            distances[:, better],
            failed[:, better],
        )
    failures = [stats.base_failed, *best_failed]
    return {
        "n_words": stats.n_words,
        "word_chars": stats.word_chars,
        "n_symbols": stats.n_symbols,
        "n_dup_lines": stats.n_dup_lines,
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": stats.base_failed,
        "kept": ~np.any(failures, axis=0),
        "reason": np.select(
            failures, ["base", "character_classes", "common_words", "both"], None
        ),
        "reference_lang": langs,
        "class_distance": pa.array(best_distances[0], mask=~is_applicable[0]),
        "word_distance": pa.array(best_distances[1], mask=~is_applicable[1]),
    }
