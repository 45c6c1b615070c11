"""Normalize obfuscated text (homoglyphs, leetspeak, invisible characters) used to evade filters."""

import unicodedata

import regex

# Maps each Latin letter to its upper- and lowercase homoglyphs (Cyrillic, Greek and others).
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒьЬ",
    "c": "сСϲϹ",
    "d": "ԁԀđĐ",
    "e": "еЕεΕєЄ",
    "g": "ɡ",
    "h": "һҺнНΗ",
    "i": "іІιΙıɩӏӀ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "łŁ",
    "m": "мМΜ",
    "n": "пПηΝո",
    "o": "оОοΟøØօ",
    "p": "рРρΡ",
    "q": "ԛԚ",
    "r": "гГ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "νѵѴ",
    "w": "ԝԜω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols used in place of letters. Since 1 can mean i or l, both normalize to i.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!l",
    "o": "0",
    "s": "5$",
    "t": "7",
}


def _build_translation_table(variants: dict[str, str]) -> dict[int, str]:
    return {ord(char): letter for letter, chars in variants.items() for char in chars}


_HOMOGLYPHS = _build_translation_table(HOMOGLYPHS)
_SUBSTITUTES = _build_translation_table(LEET_SUBSTITUTIONS)
_INVISIBLE = regex.compile(r"\p{Cf}")
_MARK = regex.compile(r"\p{Mn}")
_LATIN = regex.compile(r"\p{Latin}")
# $, @ and ! count as letters inside a token. Only $ or @ may start one, and only $ or $$ end one.
_TOKEN = regex.compile(
    r"[$@]?[\p{L}\p{M}\p{N}]+(?:[$@!]{1,2}[\p{L}\p{M}\p{N}]+)*(?:\${1,2}(?!\$))?"
)


def fold(text: str) -> list[str]:
    """Split text into normalized tokens, dropping punctuation. Numeric tokens stay numeric."""
    if text.isascii():
        tokens = _TOKEN.findall(text.lower())
    else:
        normalized = unicodedata.normalize("NFKC", _INVISIBLE.sub("", text))
        tokens = [_fold_to_latin(token) for token in _TOKEN.findall(normalized)]
    return [
        token if token.isdigit() else token.translate(_SUBSTITUTES) for token in tokens
    ]


def strip_accents(word: str) -> str:
    """Remove diacritics from a word normalized by :func:`fold`."""
    unaccented = _MARK.sub("", unicodedata.normalize("NFD", word))
    return unaccented.translate(_HOMOGLYPHS).translate(_SUBSTITUTES)


def _fold_to_latin(token: str) -> str:
    # In tokens with Latin letters, map homoglyphs before case folding so capitals match by shape.
    # Other tokens are case-folded first, so they stay case-insensitive in their own script.
    mapped = token.translate(_HOMOGLYPHS) if _LATIN.search(token) else token
    return mapped.casefold().translate(_HOMOGLYPHS)
