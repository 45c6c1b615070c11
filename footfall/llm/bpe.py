"""Encode and decode text with a byte-level BPE vocabulary, matching the ``tokenizers`` library.

The library is used only for normalization and pre-tokenization. In each batch, the distinct words
missing from the worker's cache are encoded together in a trie. No shuffle is required.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadArgument
from footfall.llm.bpe_trie import TrieEncoder
from footfall.llm.ragged import Ragged, lengths_to_offsets, pack
from footfall.llm.tasks import Columns, as_list, sanitize_text, with_batch_columns
from footfall.llm.vocabularies import Vocabulary
from footfall.llm.words import WordCache, Words

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_SYMBOL_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# Prefix for added tokens. It is not a byte-level symbol, so no regular word can start with it.
_ADDED_TOKEN_MARKER = " "


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column. Null or empty text produces an empty array.

    Special tokens are not inserted, but any that appear in the text are encoded as their ids.
    """
    encode_batch = partial(_encoded, Codec(vocabulary))
    return with_batch_columns(
        docs, sanitize_text(text), encode_batch, "token_ids array<int>"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the vocabulary
    has no decoder, the raw tokens are joined with spaces.
    """
    ids = F.coalesce(F.col(token_ids).cast("array<bigint>"), F.array())
    return with_batch_columns(
        df, ids, partial(_decode_batch, Codec(vocabulary)), "decoded string"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass to show each text as a model sees it.

    Adds ``n_tokens``, ``decoded`` and ``packed_ids`` (the ids as little-endian 32-bit integers).
    """
    schema = "n_tokens bigint, packed_ids binary, decoded string"
    return with_batch_columns(
        docs, sanitize_text(text), partial(_round_trip_batch, Codec(vocabulary)), schema
    )


class Codec:
    """Encodes and decodes batches. Lookup tables are built lazily in the process that uses them."""

    def __init__(self, vocabulary: Vocabulary):
        definition = json.loads(vocabulary.definition)
        if unsupported := _find_unsupported_feature(definition):
            raise BadArgument(f"This tokenizer cannot be used: it has {unsupported}")
        self._vocabulary = vocabulary
        self._has_decoder = definition["decoder"] is not None
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._ids_of_chunks = WordCache(self._encode_chunks, pa.binary())
        self._ids_of_words = WordCache(self._encode_words, pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        if self._vocabulary.drops_white_space:
            return Words(texts).translate(self._ids_of_chunks)
        return Ragged.unpack(self._encode_chunks(as_list(texts)))

    def decode(self, ids: Ragged) -> pa.Array:
        tokens = self._tokens.take(ids.values.clip(-1, len(self._tokens) - 2) + 1)
        offsets = ids.offsets
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        lists = pa.ListArray.from_arrays(offsets, tokens)
        if not self._has_decoder:
            return pc.binary_join(lists, " ")
        symbol_strings = as_list(pc.binary_join(lists, ""))
        raw = (
            text.translate(_SYMBOL_TO_BYTE).encode("latin-1") for text in symbol_strings
        )
        return pa.array(
            [content.decode(errors="replace") for content in raw], pa.string()
        )

    @cached_property
    def _trie_encoder(self) -> TrieEncoder:
        model = json.loads(self._vocabulary.definition)["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        return TrieEncoder(
            model["vocab"], merges, map(chr, _SYMBOL_TO_BYTE), end_of_word_suffix
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens ordered by id, padded with a null at each end for out-of-range ids."""
        tokens = {
            n: token for token, n in self._vocabulary.tokenizer.get_vocab().items()
        }
        if self._has_decoder:
            tokens |= {
                n: token.encode().decode("latin-1") for token, n in self._added.items()
            }
        return pa.array(
            [tokens.get(n) for n in range(-1, max(tokens) + 2)], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        pieces = pa.array(map(self._pieces, chunks), pa.list_(pa.string()))
        words = pieces.values.dictionary_encode()
        ids = Ragged.unpack(self._ids_of_words(words.dictionary))
        return (
            Ragged(words.indices.to_numpy(), pieces.offsets.to_numpy())
            .expand(ids)
            .as_packed()
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = {
            _ADDED_TOKEN_MARKER + token: [token_id]
            for token, token_id in self._added.items()
        }
        ids |= self._trie_encoder.encode([word for word in words if word not in ids])
        return [pack(ids[word]) for word in words]

    @cached_property
    def _pieces(self) -> Callable[[str], list[str]]:
        """A function that pre-tokenizes a chunk into byte-level words and added tokens."""
        tokenizer = self._vocabulary.tokenizer
        added_tokens = self._added
        normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        added_token_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        def pre_tokenize(chunk: str) -> list[str]:
            pieces = []
            for part in added_token_pattern.split(chunk):
                if part in added_tokens:
                    pieces.append(_ADDED_TOKEN_MARKER + part)
                elif part:
                    pieces += [word for word, _ in split_words(normalize(part)) if word]
            return pieces

        return pre_tokenize


def _find_unsupported_feature(definition: dict) -> str | None:
    model = definition["model"]
    decoder = definition["decoder"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ):
        return "no byte-level BPE model"
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            return f"the option {option}"
    for option in ("single_word", "lstrip", "rstrip"):
        if any(token[option] for token in definition["added_tokens"]):
            return f"an added token with the option {option}"
    if definition["normalizer"] and any(
        t["normalized"] for t in definition["added_tokens"]
    ):
        return "an added token that is matched after normalising"
    if decoder and decoder["type"] != "ByteLevel":
        return f"a {decoder['type']} decoder"
    return None


def _encoded(codec: Codec, texts: pa.Array) -> Columns:
    return {"token_ids": codec.encode(texts).as_lists()}


def _decode_batch(codec: Codec, lists: pa.Array) -> Columns:
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return {
        "decoded": codec.decode(
            Ragged(lists.flatten().fill_null(-1).to_numpy(), offsets)
        )
    }


def _round_trip_batch(codec: Codec, texts: pa.Array) -> Columns:
    ids = codec.encode(texts)
    return {
        "n_tokens": ids.lengths,
        "packed_ids": ids.as_packed(),
        "decoded": codec.decode(ids),
    }
