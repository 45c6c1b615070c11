"""Naive reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter

from xxhash import xxh64_intdigest

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams.

    The last element is True if the text fails the base quality rules.
    """
    text = text or ""
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    )


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    """Return the text's SimHash as an unsigned integer."""
    words = _WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + shingle_size]), 42):064b}"
        for i in starts
    ]
    votes = (
        "1" if 2 * bits.count("1") > len(hashes) else "0"
        for bits in zip(*hashes, strict=True)
    )
    return int("".join(votes) or "0", 2)


def cluster_fingerprints(fingerprints: set[int], radius: int) -> dict[int, int]:
    """Map each fingerprint to the smallest one in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``radius``.
    """
    cluster_ids, unvisited = {}, set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if ((node ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbors
            component += neighbors
        cluster_ids |= dict.fromkeys(component, min(component))
    return cluster_ids
