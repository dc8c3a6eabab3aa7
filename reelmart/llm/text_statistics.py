"""Per-document statistics on UTF-8 text, used by the quality rules and the quality ranker."""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from functools import cache
from string import punctuation
from typing import NamedTuple

import numpy as np

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "stop",
    "symbol",
    "other",
)

_DIGIT = CHARACTER_CLASSES.index("digit")
_SYMBOLS = b"#*$%&|<>"
# Unicode classifies these as punctuation, but they are rare in prose, so treat them as symbols.
_SYMBOL_LIKE = "#%&*/@[\\]_{}"
# Keyed by Unicode general category, falling back to the category's first letter.
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "Lt": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "stop",
    "S": "symbol",
}
_WITHOUT_PUNCTUATION = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


class BaseCounts(NamedTuple):
    """Length and repetition counts for a text. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def base_counts(text: bytes) -> BaseCounts:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    words = text.split()
    n_whitespace = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return BaseCounts(
        n_words=len(words),
        word_chars=len(text.decode(errors="replace")) - n_whitespace,
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in _SYMBOL_LIKE:
        return "symbol"
    category = unicodedata.category(character)
    return _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
        category[0], "other"
    )


@cache
def _build_class_table() -> np.ndarray:
    classes = map(_classify_character, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(map(CHARACTER_CLASSES.index, classes), np.uint8)


def class_counts(text: bytes) -> np.ndarray:
    """Count the characters in each of ``CHARACTER_CLASSES``.

    A run of digits counts once, so that a single long id cannot dominate a short text.
    """
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    classes = _build_class_table().take(code_points)
    counts = np.bincount(classes, minlength=len(CHARACTER_CLASSES))
    is_digit = classes == _DIGIT
    counts[_DIGIT] -= np.count_nonzero(is_digit[1:] & is_digit[:-1])
    return counts


def plain_words(text: bytes) -> list[str]:
    """Split a text into lowercase words, treating ASCII punctuation as whitespace."""
    return text.translate(_WITHOUT_PUNCTUATION).decode(errors="replace").lower().split()
