"""Detect benchmark test items that have leaked into training documents.

The items are loaded into a broadcast BM25 index. Each document is split into overlapping passages,
and each passage is used as a query. Every retrieved item is then verified against the passage and
its surrounding context: its question and its answer must occur there in order. Documents are never
shuffled. A benchmark too large for one index is sharded, and the documents are read once per shard.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.bm25 import BM25Index
from footfall.llm.ragged import Ragged, lengths_to_offsets, pack, spans
from footfall.llm.tasks import (
    Columns,
    as_list,
    map_partitions,
    sanitize_text,
    with_batch_columns,
)
from footfall.llm.words import WordCache, Words
from footfall.runtime import StagingArea, checkpointed, unique_column_name

# Passage stride in terms; each passage is twice this long. Longer items are indexed in chunks of
# at most this length, so every chunk of a leaked item is fully contained in some passage.
PASSAGE_STEP = 64
INDEX_TERMS = 2_000_000

_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TERM = regex.compile(
    rf"[{_UNSPACED}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED}]]+", regex.V1
)
_QUESTION = regex.compile(r".*\banswer\s*:|.*\?", regex.IGNORECASE | regex.DOTALL)
_FINDINGS = "bm25_score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a benchmark match as contamination.

    An item is retrieved if its BM25 score, normalized by its self-score, reaches ``min_score``.
    Question and answer overlap are each the fraction of terms covered by shared n-grams of length
    ``run_terms``. Both must reach ``min_overlap``, but one is enough if it also covers at least
    ``telling_terms`` terms. Items with fewer than ``min_item_terms`` terms can match by chance and
    are never flagged.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    run_terms: int = 3
    telling_terms: int = 13
    min_item_terms: int = 4


def with_contamination_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    text: str = "text",
    output: str = "leaks",
) -> DataFrame:
    """Add an array of each document's benchmark matches: ``item_id``, score and both overlaps.

    ``benchmark`` has ``item_id`` and either ``text`` or ``question`` and ``answer``. A ``text`` is
    split after its last "Answer:" or question mark; if that leaves no answer, it is treated as a
    completion task whose last third is the answer. Case, punctuation and whitespace are ignored.

    Null or empty documents and items never match. An item missing its question or answer is
    evaluated on the other part. Items with duplicate or null ids are all searched for, and exact
    duplicates count once.
    """
    items = checkpointed(_items(benchmark, criteria))
    length = F.size("terms")
    n_items, n_terms, n_chunks = items.agg(
        F.count("*"), F.sum(length), F.sum(F.ceil(length / PASSAGE_STEP))
    ).first()
    dtype = f"array<struct<item_id {dict(items.dtypes)['item_id']}, {_FINDINGS}>>"
    docs = docs.drop(output).withColumn(output, F.array().cast(dtype))
    match_col = unique_column_name(docs, "_found")
    n_shards = -(-(n_terms or 0) // INDEX_TERMS)
    for shard in range(n_shards):
        in_shard = F.pmod(F.xxhash64("item_id", "terms"), F.lit(n_shards)) == shard
        if not len(shard_items := items.filter(in_shard).toArrow()):
            continue
        doc_freqs = (
            items.select(
                in_shard.alias("own"),
                F.explode(F.array_distinct("terms")).alias("term"),
            )
            .groupBy("term")
            .agg(F.count("*").alias("items"), F.bool_or("own").alias("own"))
            .filter("own")
        )
        detector = _ContaminationDetector(
            shard_items, doc_freqs.toArrow(), n_items, n_terms / n_chunks, criteria
        )
        # Materialize between shards so that a task holds only one index at a time.
        docs = StagingArea(docs).rows if shard else docs
        docs = with_batch_columns(
            docs,
            sanitize_text(text),
            partial(detector, match_col),
            f"{match_col} {dtype}",
        )
        docs = docs.withColumn(output, F.sort_array(F.concat(output, match_col))).drop(
            match_col
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`with_contamination_matches`, keeping all input columns."""
    match_col = unique_column_name(docs, "_leaks")
    return (
        with_contamination_matches(docs, benchmark, criteria, text, match_col)
        .filter(F.size(match_col) == 0)
        .drop(match_col)
    )


def extract_terms(text: str) -> list[str]:
    """Split text into case-folded alphanumeric terms, one per character in unspaced scripts."""
    return _TERM.findall(unicodedata.normalize("NFKC", text).casefold())


def _items(benchmark: DataFrame, criteria: ContaminationCriteria) -> DataFrame:
    """Tokenize the benchmark into ``item_id``, ``terms`` and ``asked`` (question term count)."""
    text_cols = ["text"] if "text" in benchmark.columns else ["question", "answer"]
    df = benchmark.select(
        "item_id", *(sanitize_text(name).alias(name) for name in text_cols)
    )
    schema = f"item_id {dict(df.dtypes)['item_id']}, terms array<string>, asked int"
    items = map_partitions(df, _tokenize_items, schema)
    return items.filter(F.size("terms") >= max(1, criteria.min_item_terms)).distinct()


def _tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def tokenize_row(row: dict) -> tuple[list[str], int]:
        if "text" not in row:
            question = extract_terms(row["question"])
            return question + extract_terms(row["answer"]), len(question)
        terms = extract_terms(row["text"])
        question = _QUESTION.match(row["text"])
        split_idx = len(extract_terms(question[0])) if question else 0
        return terms, (
            split_idx if 0 < split_idx < len(terms) else len(terms) - len(terms) // 3
        )

    for batch in batches:
        terms, question_lengths = zip(
            *map(tokenize_row, batch.to_pylist()), strict=True
        )
        yield {
            "item_id": batch["item_id"],
            "terms": list(terms),
            "asked": list(question_lengths),
        }


class _ContaminationDetector:
    """Indexes one shard of benchmark items and searches batches of texts for them."""

    def __init__(
        self,
        items: pa.Table,
        doc_freqs: pa.Table,
        size: int,
        mean_length: float,
        criteria: ContaminationCriteria,
    ):
        # Items of similar length have similar per-term scores, so sorting keeps block maxima tight.
        items = items.take(pc.sort_indices(pc.list_value_length(items["terms"])))
        vocabulary = doc_freqs["term"].combine_chunks()
        terms = pc.index_in(pc.list_flatten(items["terms"]), vocabulary).to_numpy()
        self._items = Ragged(
            terms, lengths_to_offsets(pc.list_value_length(items["terms"]).to_numpy())
        )
        self._ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_pylist()
        self._criteria = criteria
        self._term_numbers = {
            term: term_id for term_id, term in enumerate(as_list(vocabulary))
        }
        self._numbers_of = WordCache(self._look_up, pa.binary())

        lengths = self._items.lengths
        counts = -(-lengths // PASSAGE_STEP)
        chunks = spans(np.zeros_like(counts), counts)
        self._item_of = item_idx = chunks.owners
        starts = (
            self._items.offsets[item_idx]
            + chunks.values * lengths[item_idx] // counts[item_idx]
        )
        entries = Ragged(terms, np.append(starts, len(terms)))
        self._index = BM25Index(
            entries, doc_freqs["items"].to_numpy(), size, mean_length
        )

    def __call__(self, output: str, texts: pa.Array) -> Columns:
        docs = Words(texts).translate(self._numbers_of)
        passage_counts = (-(-docs.lengths // PASSAGE_STEP) - 1).clip(1)
        steps = spans(np.zeros_like(passage_counts), passage_counts)
        doc_indices = steps.owners
        starts = steps.values * PASSAGE_STEP
        lengths = np.minimum(docs.lengths[doc_indices] - starts, 2 * PASSAGE_STEP)
        positions = spans(docs.offsets[doc_indices] + starts, lengths)
        passages = Ragged(docs.values[positions.values], positions.offsets)

        best: list[dict[int, tuple]] = [{} for _ in range(len(docs))]
        for passage, entry, score in self._index.search(
            passages, self._criteria.min_score
        ):
            doc = doc_indices[passage]
            item = self._item_of[entry]
            start = starts[passage]
            margin = len(self._items[item])
            context = docs[doc][
                max(0, start - margin) : start + lengths[passage] + margin
            ]
            if overlaps := self._verify(item, context.tolist()):
                scores = (round(score, 6), *overlaps)
                best[doc][item] = max(scores, best[doc].get(item, scores))
        return {
            output: [
                [(self._ids[i], *scores) for i, scores in hits.items()] for hits in best
            ]
        }

    def _look_up(self, words: list[str]) -> list[bytes]:
        return [
            pack([self._term_numbers.get(t, -1) for t in extract_terms(word)])
            for word in words
        ]

    def _verify(self, item: int, context: list[int]) -> list[float | None] | None:
        """Return the item's question and answer overlaps if they meet the criteria, else None."""
        terms = self._items[item].tolist()
        split_idx = self._asked[item]
        criteria = self._criteria
        overlaps = []
        all_parts_match = True
        has_long_match = False
        for part in (terms[:split_idx], terms[split_idx:]):
            n_shared = _count_overlapping_terms(
                part, context, min(criteria.run_terms, len(part))
            )
            overlaps.append(n_shared / len(part) if part else None)
            is_match = n_shared >= criteria.min_overlap * len(part)
            all_parts_match &= is_match
            has_long_match |= is_match and n_shared >= criteria.telling_terms
        return overlaps if all_parts_match or has_long_match else None


def _count_overlapping_terms(part: list[int], context: list[int], n: int) -> int:
    """Count the terms of ``part`` covered by n-grams that also occur in ``context``."""

    def iter_ngrams(terms: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(terms[offset:] for offset in range(n)), strict=False)

    context_ngrams = set(iter_ngrams(context))
    starts = [
        start
        for start, ngram in enumerate(iter_ngrams(part))
        if ngram in context_ngrams
    ]
    return len({start + offset for start in starts for offset in range(n)})
