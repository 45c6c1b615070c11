"""Store a tokenized corpus in compressed files with random access to individual documents.

Documents are sorted by id in one shuffle. Each task then tokenizes its range partition and streams
it into files (see ``seekable``). A Parquet manifest, written last, lists each file with its id
range and its offset in the token stream. A folder without a manifest is an incomplete write.
"""

import io
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.errors import BadArgument
from footfall.llm import seekable
from footfall.llm.folders import Folder, split_into_files
from footfall.llm.ragged import Ragged
from footfall.llm.tasks import (
    Columns,
    as_list,
    batch_records,
    map_partitions,
    sanitize_text,
)
from footfall.llm.vocabularies import Vocabulary
from footfall.llm.words import WordCache, Words
from footfall.runtime import staged

SUFFIX = ".tokens.zst"
MANIFEST = "manifest"

_FILE_STATS_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint"
)
_FRAME_OVERHEAD_BYTES = 34
_CACHE_BYTES = 64 * 2**20
_READ_AHEAD_BYTES = 2**20


def write(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    file_bytes: int = 128 * 2**20,
    level: int = 1,
    text: str = "text",
) -> DataFrame:
    """Write each text's token ids, followed by ``eos_id``, to a new folder. Return the manifest.

    Documents are sorted by integer ``doc_id``, ascending with nulls last. Rows with duplicate ids
    are all written, ordered by a hash of their text. A null or empty text produces only the EOS
    token. Files roll over at about ``file_bytes`` before compression.
    """
    if not 0 <= eos_id < 2**31:
        raise BadArgument(f"{eos_id} is no token id")
    spark = docs.sparkSession
    folder = Folder.new(spark, path)
    # The two extra keys let rows with the same id, even identical rows, span several partitions.
    sort_keys = F.col("doc_id").asc_nulls_last(), "content", "split"
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text(text).alias("text"))
        .withColumns({"content": F.xxhash64("text"), "split": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    task = _WriteTask(folder, vocabulary, eos_id, file_bytes, level)
    with staged(map_partitions(sorted_docs, task, _FILE_STATS_SCHEMA)) as file_stats:
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col(
            "n_tokens"
        )
        file_stats.withColumn("start", start_offset).write.parquet(
            f"{folder.uri}/{MANIFEST}"
        )
    return _read_manifest(spark, folder)


def read(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for ``doc_ids`` (default: all).

    ``start`` is the document's offset in the token stream. Token ids are little-endian int32 bytes
    if ``packed`` is set, otherwise a list. Files are pruned by id range, and only the requested
    frames are read. A corrupt frame fails the job.
    """
    folder = Folder.existing(spark, path)
    manifest = _read_manifest(spark, folder)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids "
    return map_partitions(
        manifest.repartition(max(1, manifest.count())),
        partial(_read_files, folder, requested_ids, packed),
        schema + ("binary" if packed else "array<int>"),
    )


def _read_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        f"{folder.uri}/{MANIFEST}"
    )


class _WriteTask:
    """Tokenizes a sorted partition, writes it to files and yields per-file statistics."""

    def __init__(
        self,
        folder: Folder,
        vocabulary: Vocabulary,
        eos_id: int,
        file_bytes: int,
        level: int,
    ):
        self._folder = folder
        self._vocabulary = vocabulary
        self._end_id = eos_id
        self._file_bytes, self._level = file_bytes, level
        self._id_bytes = (
            2 if max(eos_id, *vocabulary.tokenizer.get_vocab().values()) < 2**16 else 4
        )
        self._ids_of_words = WordCache(
            vocabulary.encode_words, pa.binary(), _CACHE_BYTES
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        files = split_into_files(
            self._documents(batches), self._size, self._file_bytes, SUFFIX
        )
        return batch_records(
            self._write_file(name, documents) for name, documents in files
        )

    def _documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            if self._vocabulary.drops_white_space:
                token_ids = Words(batch["text"]).translate(self._ids_of_words)
            else:
                token_ids = Ragged.unpack(
                    self._vocabulary.encode(as_list(batch["text"]))
                )
            ids_with_eos = np.insert(
                token_ids.values, token_ids.offsets[1:], self._end_id
            )
            offsets = token_ids.offsets + np.arange(len(token_ids.offsets))
            yield from zip(
                batch["doc_id"].to_pylist(), Ragged(ids_with_eos, offsets), strict=True
            )

    def _size(self, document: tuple[int, np.ndarray]) -> int:
        return len(document[1]) * self._id_bytes + _FRAME_OVERHEAD_BYTES

    def _write_file(
        self, name: str, documents: Iterator[tuple[int, np.ndarray]]
    ) -> dict:
        first_id = None
        last_id = None
        n_docs = 0
        n_tokens = 0
        with self._folder.create(name) as file:
            writer = seekable.Writer(file, self._id_bytes, self._level)
            for doc_id, token_ids in documents:
                writer.add(doc_id, token_ids)
                first_id = doc_id if first_id is None else first_id
                last_id = last_id if doc_id is None else doc_id
                n_docs, n_tokens = n_docs + 1, n_tokens + len(token_ids)
            writer.finish()
        counts = {"n_docs": n_docs, "n_tokens": n_tokens}
        return {"file": name, "first_id": first_id, "last_id": last_id, **counts}


def _read_files(
    folder: Folder,
    wanted: np.ndarray | None,
    packed: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    entries = (
        entry
        for batch in batches
        for entry in batch.to_pylist()
        if _may_contain(entry, wanted)
    )
    return batch_records(
        row for entry in entries for row in _read_file(folder, entry, wanted, packed)
    )


def _may_contain(entry: dict, wanted: np.ndarray | None) -> bool:
    if wanted is None or entry["first_id"] is None:
        return wanted is None
    return wanted.searchsorted(entry["first_id"]) < wanted.searchsorted(
        entry["last_id"], "right"
    )


def _read_file(
    folder: Folder, entry: dict, wanted: np.ndarray | None, packed: bool
) -> Iterator[dict]:
    with folder.open(entry["file"]) as raw:
        stream = io.BufferedReader(raw, _READ_AHEAD_BYTES) if wanted is None else raw
        reader = seekable.Reader(stream, entry["file"])
        doc_keys = reader.documents
        frame_indices = np.arange(len(doc_keys))
        if wanted is not None:
            frame_indices = frame_indices[
                doc_keys["has_id"] & np.isin(doc_keys["doc_id"], wanted)
            ]
        for index in frame_indices.tolist():
            (doc_id, has_id), token_ids = doc_keys[index].item(), reader.ids(
                index
            ).astype("<i4")
            yield {
                "doc_id": doc_id if has_id else None,
                "start": entry["start"] + int(reader.starts[index]),
                "n_tokens": len(token_ids),
                "token_ids": token_ids.tobytes() if packed else token_ids,
            }
