import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import models

from footfall.errors import BadArgument
from footfall.llm import bpe
from footfall.llm.bpe_trie import TrieEncoder
from footfall.llm.vocabularies import Vocabulary
from tests.builders import frame
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def reference_round_trip(
    vocabulary: Vocabulary, text: str | None
) -> tuple[list[int], str]:
    ids = vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, vocabulary.tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_reference_on_all_short_words_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a</w>", "b</w>"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if not left.endswith("</w>") and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    model = models.BPE(token_to_id, merges, end_of_word_suffix="</w>")
    words = [
        "".join(word) for size in range(1, 10) for word in product("ab", repeat=size)
    ]
    rng.shuffle(words)
    expected = {word: [token.id for token in model.tokenize(word)] for word in words}
    assert TrieEncoder(token_to_id, merges, "ab", "</w>").encode(words) == expected


def test_shared_prefix_is_encoded_once(monkeypatch):
    new_state_counts = []
    original_extend = TrieEncoder._extend

    def extend_spy(encoder, last_tokens, path):
        new_state_counts.append(len(path) - len(last_tokens))
        original_extend(encoder, last_tokens, path)

    monkeypatch.setattr(TrieEncoder, "_extend", extend_spy)
    TrieEncoder({"a": 0, "b": 1}, [], "ab", "").encode(
        ["a" * 50 + end for end in ("", "a", "b")]
    )
    assert sum(new_state_counts) == 52


def test_random_unicode_round_trip_matches_reference(vocabulary):
    rng = random.Random(0)
    alphabet = [*" \n\t'sAEé.-1", *map(chr, rng.sample(range(0xD800), 300)), *"̧́Σ😀"]
    weights = [20] * 11 + [1] * 300 + [5] * 4
    texts = [
        "".join(rng.choices(alphabet, weights, k=rng.randrange(80)))
        for _ in range(1_500)
    ]
    codec = bpe.Codec(vocabulary)
    ids = codec.encode(pa.array(texts))
    actual = zip(ids.as_lists().to_pylist(), codec.decode(ids).to_pylist(), strict=True)
    assert list(actual) == [reference_round_trip(vocabulary, text) for text in texts]


def test_edge_case_round_trip_matches_reference(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *[prose(0, 20_000, "fr")] * 2]
    docs = add_conflicting_columns(
        documents(spark, texts).coalesce(1), "token_ids", "decoded"
    )
    expected = [
        (n, *reference_round_trip(vocabulary, text)) for n, text in enumerate(texts)
    ]
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert rows(decoded_df.select("doc_id", "token_ids", "decoded")) == expected
    round_trip_df = bpe.round_trip(docs, vocabulary)
    assert rows(
        round_trip_df.select("doc_id", "n_tokens", "packed_ids", "decoded")
    ) == [
        (n, len(ids), np.array(ids, "<u4").tobytes(), text) for n, ids, text in expected
    ]


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    ids_df = frame(
        spark, [(None,), ([0, None, -5, 2**40, 1],)], "token_ids array<bigint>"
    )
    decoded_df = bpe.decode(ids_df.coalesce(1), vocabulary).select("decoded")
    assert_rows_equal(decoded_df, [("",), (vocabulary.tokenizer.decode([0, 1]),)])
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer_config(vocabulary):
    definition = json.loads(vocabulary.definition)
    definition["model"]["dropout"] = 0.1
    with pytest.raises(BadArgument, match="dropout"):
        bpe.Codec(Vocabulary(json.dumps(definition)))
