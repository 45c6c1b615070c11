import io
from contextlib import suppress

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from footfall.errors import OutputConflictError
from footfall.llm import seekable, token_files
from footfall.runtime import settings
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def make_small_token_file() -> bytes:
    buffer = io.BytesIO()
    writer = seekable.Writer(buffer, 4, 1)
    writer.add(5, np.array([70_000, 1]))
    writer.add(None, np.array([1]))
    writer.finish()
    return buffer.getvalue()


def test_file_corruption_never_silently_changes_ids():
    def read_documents(content: bytes) -> list:
        reader = seekable.Reader(io.BytesIO(content), "test")
        return [
            (doc_key.item(), reader.ids(n).tolist())
            for n, doc_key in enumerate(reader.documents)
        ]

    original = make_small_token_file()
    expected = [((5, True), [70_000, 1]), ((0, False), [1])]
    assert read_documents(original) == expected
    for offset in range(len(original)):
        with pytest.raises(seekable.CorruptTokenFileError):
            read_documents(original[:offset])
        corrupted = (
            original[:offset]
            + bytes([original[offset] ^ 0x10])
            + original[offset + 1 :]
        )
        with suppress(seekable.CorruptTokenFileError):
            assert read_documents(corrupted) == expected


def test_round_trip_is_sorted_by_doc_id_and_zstd_compatible(
    spark, vocabulary, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(0, 30_000)]
    docs = [*enumerate(texts, -3), *[(500, "copy")] * 30, (None, "no id")]
    output_dir = tmp_path / "a folder"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_df = add_conflicting_columns(
            documents(spark, docs[::-1]), "content", "split"
        )
        token_files.write(docs_df, str(output_dir), vocabulary, 1, file_bytes=3_000)
    encode = vocabulary.tokenizer.encode
    ids = [[*encode(text or "", add_special_tokens=False).ids, 1] for _, text in docs]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [(doc[0], offsets[n], len(ids[n]), ids[n]) for n, doc in enumerate(docs)]
    assert rows(token_files.read(spark, str(output_dir))) == expected
    files = sorted(output_dir.glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert len(files) > 8 and np.frombuffer(decompressed, "<u2").tolist() == sum(
        ids, []
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json"], indirect=True)
def test_decompresses_only_requested_documents(spark, vocabulary, tmp_path):
    token_files.write(
        documents(spark, map(prose, range(5))), str(tmp_path), vocabulary, 70_000
    )
    all_rows = rows(token_files.read(spark, str(tmp_path), packed=True))
    assert all_rows[0][-1].endswith((70_000).to_bytes(4, "little"))
    # Deliberately corrupt the first document's zstd frame.
    [file] = tmp_path.glob("*.zst")
    content = file.read_bytes()
    file.write_bytes(content[:20] + bytes(20) + content[40:])
    requested_df = token_files.read(spark, str(tmp_path), [3, 1, 99], packed=True)
    assert rows(requested_df) == [all_rows[1], all_rows[3]]
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        token_files.read(spark, str(tmp_path), [0]).collect()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json"], indirect=True)
def test_handles_empty_input_and_rejects_existing_output(spark, vocabulary, tmp_path):
    token_files.write(documents(spark, []), str(tmp_path), vocabulary, 1)
    assert token_files.read(spark, str(tmp_path)).isEmpty()
    with pytest.raises(OutputConflictError):
        token_files.write(documents(spark, []), str(tmp_path), vocabulary, 1)
