"""Score toxicity with a weighted lexicon.

Texts are normalized (see ``folding``) and matched against all entries in a single pass with an
Aho-Corasick automaton. Matches inside an exception phrase are dropped. The remaining weights are
summed and divided by the square root of the text length. Scoring takes one scan and no shuffle.

A lexicon is a human-readable, editable table of words, stems and weights. It can be written by
hand or learned from labelled documents.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.llm.folding import fold, strip_accents
from footfall.llm.ragged import distinct
from footfall.llm.samples import get_consistent_labels, sample_labelled_texts
from footfall.llm.tasks import (
    Columns,
    as_list,
    map_partitions,
    sanitize_text,
    with_batch_columns,
)
from footfall.llm.words import WordCache, Words
from footfall.runtime import staged

SCORES_SCHEMA = "score double, predicted int, n_matches bigint, top_match string"
STEM_WILDCARD = "*"

# Priors: one in N words is toxic, and this fraction of a toxic word's usage is in toxic texts.
_WORDS_PER_TOXIC_WORD = 3_000
_TOXIC_USAGE_RATE = 0.9
# Prior: one in N words that start with a toxic stem is harmless.
_FORMS_PER_HARMLESS_FORM = 30
# Allowed stem lengths, and the minimum number of distinct words a stem must match in toxic texts.
_STEM_LENGTHS = range(3, 13)
_MIN_FORMS = 3

# Per word: its toxic and clean document frequencies, and the min and max hash of its toxic texts.
_USAGE_SCHEMA = "word string, toxic bigint, clean bigint, lowest bigint, highest bigint"


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with positive weights, plus exception phrases that suppress matches.

    An entry ending in ``*`` is a stem and matches any suffix. A text scores 0.5 when its total
    weight equals ``threshold`` times the square root of its word count; the square root keeps
    boilerplate from diluting an abusive paragraph. ``padding`` is added to the word count so that
    a single mild word cannot flag a very short text.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.08
    padding: int = 100


# A small English seed lexicon: common insults, and harmless phrases that contain them.
ENGLISH = Lexicon(
    weights={
        **dict.fromkeys(["asshole", "bastard", "dumbass", "imbecile", "scumbag"], 0.8),
        **dict.fromkeys(
            ["dumb", "idiot", "idiots", "jerk", "loser", "moron", "stupid"], 0.5
        ),
        **dict.fromkeys(["go to hell", "kill yourself", "piece of shit"], 1.0),
    },
    exceptions=(
        "bastard sword",
        "dumb luck",
        "dumb terminal",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
    ),
)


def score(
    docs: DataFrame, lexicon: Lexicon = ENGLISH, text_col: str = "text"
) -> DataFrame:
    """Add the ``SCORES_SCHEMA`` columns, which depend only on the text.

    ``predicted`` is 1 for scores of at least 0.5. Entries match whole words and stems match word
    prefixes. If several entries start at the same word, the longest is used. ``top_match`` is the
    highest-weighted match, with ties going to the last alphabetically. Null and empty texts score 0.
    """
    return with_batch_columns(
        docs, sanitize_text(text_col), _Scorer(lexicon), SCORES_SCHEMA
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = ENGLISH,
    texts_per_label: int = 10_000,
    max_words: int = 10_000,
    label_col: str = "toxic",
    text_col: str = "text",
) -> Lexicon:
    """Extend ``start`` with words and stems that predict toxicity, and reweight its own words.

    Samples at most ``texts_per_label`` documents per class, and adds at most ``max_words`` entries
    and ``max_words`` exceptions. An entry must be more likely toxic than not, which excludes the
    many rare words that appear in a toxic text by chance. Evidence is pooled across the forms of a
    stem, so inflected insults can be learned from few labels; a form that is common in clean texts
    becomes an exception.

    Null and conflicting labels are ignored. Returns ``start`` if either class is missing.
    """
    sample = sample_labelled_texts(
        docs, get_consistent_labels(labels, label_col), texts_per_label, text_col
    )
    usage = map_partitions(
        sample.withColumn("draw", F.xxhash64("text")), _count_word_usage, _USAGE_SCHEMA
    )
    seed_entries = {
        " ".join(fold(e)): e for e in start.weights if not e.endswith(STEM_WILDCARD)
    }
    with staged(usage.groupBy("word").agg(*_usage_aggregations())) as word_stats:
        total_toxic, total_clean = word_stats.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        if not (total_toxic and total_clean):
            return start
        base_rate = total_toxic / (total_toxic + total_clean)
        is_seed = F.col("word").isin(list(seed_entries))
        prior_log_odds = -math.log(_WORDS_PER_TOXIC_WORD)
        word_stats = _with_weights(
            word_stats, base_rate, F.when(is_seed, 0).otherwise(prior_log_odds)
        )
        candidates = word_stats.unionByName(
            _with_weights(
                _aggregate_stem_usage(word_stats), base_rate, F.lit(prior_log_odds)
            )
        )
        likely_toxic = candidates.filter("log_odds > 0").orderBy(
            F.desc("log_odds"), "word"
        )
        learned = _prune_overlapping_entries(likely_toxic.limit(max_words).collect())
        reweighted = {
            seed_entries[row.word]: row.weight
            for row in word_stats.filter(is_seed).collect()
        }
        harmless_forms = _find_harmless_forms(word_stats, [*learned], max_words)
    weights = {
        **start.weights,
        **{e: w for e, w in learned.items() if e not in seed_entries},
        **reweighted,
    }
    return replace(
        start,
        weights={
            entry: weight for entry, weight in sorted(weights.items()) if weight > 0
        },
        exceptions=(*start.exceptions, *harmless_forms),
    )


def _join_with_trailing_space(words: list[str]) -> str:
    return "".join([f"{word} " for word in words])


def _count_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the ``_USAGE_SCHEMA`` statistics for the normalized words in each batch."""
    fold_cache = WordCache(
        lambda chunks: [_join_with_trailing_space(fold(chunk)) for chunk in chunks],
        pa.string(),
    )
    for batch in batches:
        words = Words(Words(batch["text"]).respell(fold_cache))
        pairs = distinct(words.codes.owners << 32 | words.codes.values)
        text_ids = pairs >> 32
        word_ids = pairs & 0xFFFFFFFF
        vocab_size = len(words.vocabulary)
        is_toxic = batch["label"].to_numpy()[text_ids] == 1
        clean, toxic = (
            np.bincount(2 * word_ids + is_toxic, minlength=2 * vocab_size)
            .reshape(-1, 2)
            .T
        )
        text_hashes = batch["draw"].to_numpy()[text_ids[is_toxic]]
        min_hashes = np.full(vocab_size, 2**63 - 1)
        max_hashes = np.full(vocab_size, -(2**63))
        np.minimum.at(min_hashes, word_ids[is_toxic], text_hashes)
        np.maximum.at(max_hashes, word_ids[is_toxic], text_hashes)
        stats = {
            "toxic": toxic,
            "clean": clean,
            "lowest": min_hashes,
            "highest": max_hashes,
        }
        yield {"word": words.vocabulary, **stats}


def _usage_aggregations() -> list[Column]:
    agg_fns = {"toxic": F.sum, "clean": F.sum, "lowest": F.min, "highest": F.max}
    return [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]


def _candidate_stems(word_col: str) -> Column:
    """Return an array of the word's possible stems, each ending in the stem wildcard."""
    stems = [
        F.when(
            F.length(word_col) >= length,
            F.concat(F.left(word_col, F.lit(length)), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    return F.array_compact(F.array(*stems))


def _aggregate_stem_usage(word_stats: DataFrame) -> DataFrame:
    """Aggregate usage by stem, keeping stems with enough forms and more than one toxic text."""
    return (
        word_stats.withColumn("word", F.explode(_candidate_stems("word")))
        .groupBy("word")
        .agg(*_usage_aggregations(), F.count_if(F.col("toxic") > 0).alias("forms"))
        .filter((F.col("forms") >= _MIN_FORMS) & (F.col("lowest") < F.col("highest")))
        .drop("forms")
    )


def _with_weights(
    usage: DataFrame, base_rate: float, prior_log_odds: Column
) -> DataFrame:
    """Add each entry's ``evidence`` (log-likelihood ratio), posterior ``log_odds`` and ``weight``.

    The weight is the probability that the entry is toxic, scaled by how far its toxic usage rate
    exceeds ``base_rate``.
    """
    toxic_rate = base_rate + (1 - base_rate) * _TOXIC_USAGE_RATE
    toxic = F.col("toxic")
    clean = F.col("clean")
    evidence = toxic * math.log(toxic_rate / base_rate) + clean * math.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    log_odds = prior_log_odds + evidence
    excess_rate = ((toxic + base_rate) / (toxic + clean + 1) - base_rate) / (
        1 - base_rate
    )
    weight = F.round(excess_rate / (1 + F.exp(-log_odds)), 2)
    return usage.withColumns(
        {"evidence": evidence, "log_odds": log_odds, "weight": weight}
    )


def _prune_overlapping_entries(candidates: list[Row]) -> dict[str, float]:
    """Return weights by entry, dropping candidates that overlap a kept entry with higher log odds.

    Ties go to the longer entry because it is more specific.
    """
    weights, excluded_stems = {}, set()
    for row in sorted(
        candidates, key=lambda row: (-row.log_odds, -len(row.word), row.word)
    ):
        term = row.word.removesuffix(STEM_WILDCARD)
        stems = {term[:length] + STEM_WILDCARD for length in _STEM_LENGTHS}
        if row.word not in excluded_stems and weights.keys().isdisjoint(stems):
            weights[row.word] = row.weight
            excluded_stems |= stems
    return weights


def _find_harmless_forms(
    word_stats: DataFrame, entries: list[str], limit: int
) -> list[str]:
    """Return words that match a stem in ``entries`` but whose own usage shows they are harmless."""
    stems = [entry for entry in entries if entry.endswith(STEM_WILDCARD)]
    harmless_words = word_stats.filter(
        F.col("evidence") < -math.log(_FORMS_PER_HARMLESS_FORM)
    )
    forms = harmless_words.filter(
        F.exists(_candidate_stems("word"), lambda stem: stem.isin(stems))
    )
    return [
        row.word for row in forms.orderBy("evidence", "word").limit(limit).collect()
    ]


class _Scorer:
    """Aho-Corasick lexicon scorer. Patterns and texts have a space on both sides of every word."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        self._words: set[str] = set()
        # If entries normalize to the same pattern, an exception wins, then the highest weight.
        entries = sorted(
            (weight, entry) for entry, weight in lexicon.weights.items() if weight > 0
        )
        for weight, entry in [
            *entries,
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            if words := fold(entry):
                pattern = f" {_join_with_trailing_space(words)}"
                if entry.endswith(STEM_WILDCARD):
                    pattern = pattern.rstrip()
                self._automaton.add_word(pattern, (len(pattern), weight, entry))
                self._words.update(words)
        self._automaton.make_automaton()
        self._folded = WordCache(self._fold, pa.string())

    def __call__(self, texts: pa.Array) -> Columns:
        normalized = Words(texts).respell(self._folded)
        matches = [self._matches(f" {text}") for text in as_list(normalized)]
        weights = np.array(
            [sum(weight for weight, _ in hits) for hits in matches], float
        )
        lengths = pc.count_substring(normalized, " ").to_numpy() + self._lexicon.padding
        densities = weights / np.sqrt(lengths.clip(1))
        scores = densities / (densities + self._lexicon.threshold)
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "n_matches": [len(hits) for hits in matches],
            "top_match": [max(hits)[1] if hits else None for hits in matches],
        }

    def _fold(self, chunks: list[str]) -> list[str]:
        return [
            _join_with_trailing_space([self._unmasked(word) for word in fold(chunk)])
            for chunk in chunks
        ]

    def _unmasked(self, word: str) -> str:
        """Strip accents only if that yields a lexicon word, as accents distinguish real words."""
        if word.isascii() or word in self._words:
            return word
        return (
            unaccented if (unaccented := strip_accents(word)) in self._words else word
        )

    def _matches(self, text: str) -> list[tuple[float, str]]:
        if not self._words:
            return []
        # Sort by end offset, then length, descending, so exceptions precede the matches they cover.
        hits = sorted(self._automaton.iter(text), key=lambda hit: (-hit[0], -hit[1][0]))
        matches, exception_start = {}, len(text)
        for end, (length, weight, entry) in hits:
            if weight is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                matches.setdefault(end - length, (weight, entry))
        return list(matches.values())
