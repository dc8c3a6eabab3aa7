"""A Hugging Face tokenizer wrapper that caches the token ids of each distinct word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from struct import pack

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from reelmart.llm.piece_cache import PieceCache

_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_BREAK_BEFORE_WORD = re.compile(r"\n(?=\S)")
_PUNCTUATION = ".,;:!?"
# Latin letters are classified as letters in every Unicode version, so a match is always a single
# pre-token followed by optional punctuation.
_PLAIN_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ɏ]+)([{_PUNCTUATION}]?)")


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether a new pre-token starts at the last whitespace character before every word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class WordTokenizer:
    """Produces the same token ids as the tokenizer in ``tokenizer_json``, packed as ``id_dtype``.

    No special tokens are added, and special token strings in the input are treated as plain text.
    Compatible byte-level tokenizers encode word by word through a cache; all others encode the
    whole text at once.
    """

    def __init__(self, tokenizer_json: str, id_dtype: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._type_code = id_dtype.char
        self._by_word = _splits_at_word_boundaries(self._tokenizer)
        if self._by_word:
            self._after = {
                prefix: PieceCache(partial(self._encode_word, prefix))
                for prefix in ("", " ")
            }
            self._model = self._tokenizer.model
            self._mark_ids = {
                char: self._encode_whole(char) for char in _PUNCTUATION + "\n"
            }
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._byte_level = [
                pre_tokenize(chr(code))[0][0] for code in range(ord("ɏ") + 1)
            ]

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as packed token ids."""
        if not self._by_word:
            return self._encode_whole(text)
        return self._mark_ids["\n"].join(
            map(self._encode_line, _BREAK_BEFORE_WORD.split(text))
        )

    def _pack(self, ids: Sequence[int]) -> bytes:
        return pack(f"<{len(ids)}{self._type_code}", *ids)

    def _encode_whole(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_line(self, line: str) -> bytes:
        first_word, *remaining_words = _SPACE_BEFORE_WORD.split(line)
        return self._after[""][first_word] + self._after[" "].encode_all(
            remaining_words
        )

    def _encode_word(self, prefix: str, word: str) -> bytes:
        """Encode one word. Plain words skip the pre-tokenizer, which dominates tokenization time."""
        word_match = _PLAIN_WORD.fullmatch(word)
        if not word_match:
            return self._encode_whole(prefix + word)
        if word_match[2]:
            return self._after[prefix][word_match[1]] + self._mark_ids[word_match[2]]
        tokens = self._model.tokenize((prefix + word).translate(self._byte_level))
        return self._pack([token.id for token in tokens])
