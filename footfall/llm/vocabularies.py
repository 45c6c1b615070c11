"""Tokenizer files in the JSON format of the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from footfall.errors import BadArgument
from footfall.llm.ragged import Ragged, pack

_SEPARATOR = "~"
_WORDS_PER_LINE = 256
_SPACING_PROBE = " It's  a\ttest,\n\nof 42\x0bkinds\x0cof\r\nspacing. "


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file. It travels with the job, so executors need no copy."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Read the file ``name`` in a local ``folder``, by default that of ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if not path.is_file():
            raise BadArgument(f"There is no tokenizer file {path}")
        return cls(path.read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, set to take whole texts and to keep to its task's one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether a text is encoded as its words are, one after another, so they can be cached."""
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added):
            return False
        whole, *words = self._ids([_SPACING_PROBE, *_SPACING_PROBE.split()])
        return whole == [token for word in words for token in word]

    def encode(self, texts: list[str]) -> pa.Array:
        """The library's ids of each text, packed, with no special tokens added."""
        return pa.array(map(pack, self._ids(texts)), pa.binary())

    def encode_words(self, words: list[str]) -> pa.Array:
        """:meth:`encode` for many short texts, if the tokenizer :attr:`drops_white_space`.

        A call costs more than a word does, so words go in lines, with a separator after each.
        """
        [separator] = self._ids([_SEPARATOR])
        encoded = [pa.array([], pa.binary())]
        for line in batched(words, _WORDS_PER_LINE):
            ids = np.array(
                self._ids([f" {_SEPARATOR} ".join([*line, ""])])[0], np.int32
            )
            ends = np.flatnonzero(np.isin(ids, separator))
            if len(separator) == 1 and len(ends) == len(line):
                offsets = np.append(0, ends - np.arange(len(ends)))
                encoded.append(Ragged(np.delete(ids, ends), offsets).as_packed())
            else:
                encoded.append(self.encode(list(line)))
        return pa.concat_arrays(encoded)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
