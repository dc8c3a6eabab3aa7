"""License detection with ordered signature rules.

Each text is tokenized once, and a keyword prefilter selects the signatures to evaluate, which for
most texts is none. Detections contained in another detection are then suppressed, so "lesser
general public license" does not also count as "general public license". Ties between identical
spans are broken by signature priority.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reelmart.llm.license_signatures import SIGNATURES, Signature
from reelmart.llm.workers import text_bytes, with_computed_columns

BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_CONFIDENCE = 0.5

SCAN_FIELDS = """
    n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string,
    labels string, score double, detections array<struct<
        first_word: bigint, last_word: bigint, label: string, confidence: double
    >>
"""

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class Detection(NamedTuple):
    """A match with zero-based word offsets. Lower ``priority`` values take precedence."""

    first_word: int
    last_word: int
    label: str
    confidence: float
    priority: int


class SignatureSet:
    """Signatures in priority order, with a keyword index for prefiltering."""

    def __init__(self, signatures: Iterable[Signature]) -> None:
        self._signatures = list(signatures)
        self._patterns = [
            re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])")
            for rule in self._signatures
        ]
        self._gated_by = defaultdict(list)
        for priority, signature in enumerate(self._signatures):
            for keyword in signature.keywords:
                self._gated_by[keyword.encode()].append(priority)
        self._keywords = frozenset(self._gated_by)

    def detect(self, words: list[bytes]) -> list[Detection]:
        """Return all signature matches in ``words``."""
        matched_keywords = self._keywords.intersection(words)
        if not matched_keywords:
            return []
        text = b" ".join(words).decode(errors="replace")
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" ")
        )
        detections = []
        for priority in {
            priority
            for keyword in matched_keywords
            for priority in self._gated_by[keyword]
        }:
            label, _, _, confidence = self._signatures[priority]
            for match in self._patterns[priority].finditer(text):
                first_word, last_word = np.searchsorted(
                    space_offsets, match.span()
                ).tolist()
                detections.append(
                    Detection(first_word, last_word, label, confidence, priority)
                )
        return detections


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


def suppress_contained(detections: Iterable[Detection]) -> list[Detection]:
    """Return detections not contained in another, in text order, breaking span ties by priority."""
    outermost = []
    for detection in sorted(
        detections, key=lambda d: (d.first_word, -d.last_word, d.priority)
    ):
        if not outermost or detection.last_word > outermost[-1].last_word:
            outermost.append(detection)
    return outermost


def with_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan documents for licenses and add the ``SCAN_FIELDS`` columns, without a shuffle.

    Base phrase matches are never suppressed: ``n_base`` counts them, ``first_word`` and
    ``last_word`` are their minimum and maximum start offsets (null if none), and ``base_labels``
    lists their labels. ``labels`` also includes those of the unsuppressed ``detections``; both
    lists are deduplicated, sorted and comma-separated. ``score`` is the highest confidence. Text
    with no matches, including null or empty text, gets empty labels and a score of 0.
    """
    signature_matcher = SignatureSet(signatures)
    phrase_matcher = SignatureSet(
        Signature(
            label, (max(phrase.split(), key=len),), re.escape(phrase), BASE_CONFIDENCE
        )
        for phrase, label in base_phrases.items()
    )

    def scan(text: bytes) -> tuple:
        words = tokenize_license_text(text)
        base_matches = phrase_matcher.detect(words)
        detections = suppress_contained(signature_matcher.detect(words))
        start_offsets = [match.first_word for match in base_matches]
        return (
            len(words),
            len(base_matches),
            min(start_offsets, default=None),
            max(start_offsets, default=None),
            _format_labels(base_matches),
            _format_labels(base_matches + detections),
            max(
                (detection.confidence for detection in base_matches + detections),
                default=0.0,
            ),
            [tuple(detection[:4]) for detection in detections],
        )

    return with_computed_columns(docs, SCAN_FIELDS, lambda: scan, text_bytes())


def _format_labels(detections: Iterable[Detection]) -> str:
    return ",".join(sorted({detection.label for detection in detections}))
