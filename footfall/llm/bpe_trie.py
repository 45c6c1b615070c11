"""Byte-pair encode a batch of words by traversing a trie built from them.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A prefix's encoding
is therefore determined by its last token: the only token ending there that is compatible with the
preceding token. A depth-first traversal computes it once for all words that share the prefix.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache
from os.path import commonprefix

from footfall.errors import BadArgument

# Shifts a word's last symbol into a Unicode private use area if the vocabulary marks word ends.
_WORD_END_SHIFT = 0xF0000
_NOT_MERGED = (-1, None, None)
_TERMINAL_KEY = ""
_PAIR_CACHE_SIZE = 2**16

# A node maps the first symbol of each edge to the edge label and the child node.
# ``_TERMINAL_KEY`` holds the word that ends at the node.
type _Node = dict[str, tuple[str, _Node] | str]


class TrieEncoder:
    """Applies the BPE merges of a vocabulary whose tokens consist of symbols from ``alphabet``."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        alphabet: Iterable[str],
        end_of_word_suffix: str,
    ):
        self._shift = _WORD_END_SHIFT if end_of_word_suffix else 0
        token_texts = {}
        for symbol in alphabet:
            token_texts[ids[symbol]] = symbol
            token_texts[ids[symbol + end_of_word_suffix]] = self._symbols(symbol)
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(token_texts, _NOT_MERGED)
        defined = set(token_texts)
        for rank, (first, second) in enumerate(merges):
            left, right, token = ids[first], ids[second], ids[first + second]
            if not {left, right} <= defined:
                raise BadArgument(
                    f"Merge {rank} uses a token that no earlier merge makes"
                )
            defined.add(token)
            # A merge is unreachable if an earlier merge always consumes its symbols.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._ranks[left, right], self._origins[token] = rank, (
                    rank,
                    left,
                    right,
                )
        self._lengths = {token: len(text) for token, text in token_texts.items()}
        # Map every token suffix to its id, or to -1 if the suffix is not itself a token.
        self._endings = {
            text[i:]: -1 for text in token_texts.values() for i in range(len(text))
        }
        self._endings.update((text, token) for token, text in token_texts.items())
        self._fit = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct word. Words must be non-empty."""
        root: _Node = {}
        for word in words:
            _insert(root, self._symbols(word))[_TERMINAL_KEY] = word
        encodings = {}
        last_tokens: list[int] = []
        stack = [("", "", root)]
        while stack:
            prefix, symbols, node = stack.pop()
            path = prefix + symbols
            del last_tokens[len(prefix) :]
            self._extend(last_tokens, path)
            if word := node.pop(_TERMINAL_KEY, None):
                encodings[word] = self._trace_back(last_tokens)
            for symbols, child in node.values():
                stack.append((path, symbols, child))
        return encodings

    def _symbols(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)

    def _extend(self, last_tokens: list[int], path: str) -> None:
        """Extend ``last_tokens`` with the last token of each remaining prefix of ``path``."""
        get_token = self._endings.get
        is_compatible = self._fit
        for end in range(len(last_tokens) + 1, len(path) + 1):
            # Exactly one token ending here is compatible. If no longer one is, use the last symbol.
            for start in range(end - 2, -1, -1):
                token = get_token(path[start:end])
                if token is None:
                    break
                if token >= 0 and (
                    start == 0 or is_compatible(last_tokens[start - 1], token)
                ):
                    break
            else:
                token = None
            last_tokens.append(get_token(path[end - 1]) if token is None else token)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not
        have a merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_inner is not None:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False

    def _trace_back(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= self._lengths[tokens[-1]]
        return tokens[::-1]


def _insert(node: _Node, symbols: str) -> _Node:
    """Insert ``symbols`` and return the terminal node. Path compression keeps the trie small."""
    while symbols:
        label, child = node.setdefault(symbols[0], (symbols, {}))
        if not symbols.startswith(label):
            prefix_len = len(commonprefix([label, symbols]))
            label, child = label[:prefix_len], {
                label[prefix_len]: (label[prefix_len:], child)
            }
            node[symbols[0]] = label, child
        node, symbols = child, symbols[len(label) :]
    return node
