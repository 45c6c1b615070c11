import random

import numpy as np
import pyarrow as pa

from footfall.llm import tasks, words
from footfall.llm.ragged import runs
from tests.builders import frame
from tests.compare import assert_rows_equal


def test_word_cache_handles_collisions_and_evictions():
    def to_uppercase(uncached_words: list[str]) -> list[str]:
        cache_misses.extend(uncached_words)
        return [word.upper() for word in uncached_words]

    cache_misses = []
    lookup_count = 0
    rng = random.Random(0)
    cache = words.WordCache(to_uppercase, pa.string(), max_bytes=2_000)
    for batch_size in [0, *[12] * 50]:
        batch = rng.sample([f"{'é' * n}{n}" for n in range(40)], batch_size)
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            word.upper() for word in batch
        ]
        lookup_count += batch_size
    assert len(cache_misses) < lookup_count


def test_splits_batch_into_chunks_of_bounded_size():
    assert list(runs(np.array([60, 60, 500, 0, 10]), 100)) == [(0, 2), (2, 3), (3, 5)]
    assert list(runs(np.array([], int), 100)) == []


def test_sanitize_text_replaces_invalid_utf8_and_nulls(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    raw_df = frame(spark, [(b"a\xffb",), (None,)], "raw binary")
    assert_rows_equal(raw_df.select(tasks.sanitize_text("raw")), [("a\ufffdb",), ("",)])
