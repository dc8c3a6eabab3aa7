"""Quality rules: a document's distributions must match prose in one of the corpus's languages.

A language's reference is two histograms, one over character classes and one over its most common
words with a final bin for all others. A document fails if its own histograms are too far from them
by Jensen-Shannon distance. Short texts give noisy histograms, so the limits are looser for shorter
texts, and below a minimum length a histogram is not checked at all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from math import sqrt

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reelmart.llm.columns import unique_column_name
from reelmart.llm.text_statistics import (
    CHARACTER_CLASSES,
    base_counts,
    class_counts,
    plain_words,
)
from reelmart.llm.workers import (
    byte_slices,
    map_batches,
    text_bytes,
    with_computed_columns,
)

COMMON_WORDS = 16
# References are serialized with every task, so a corpus with more language labels is rejected.
MAX_LANGUAGES = 2000
# Minimum fraction and count of distinct texts for a language's reference to apply to other labels.
SHARED_MIN_SHARE = 0.05
SHARED_MIN_TEXTS = 20

VERDICT_FIELDS = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, nearest_lang string, class_distance double,
    word_distance double
"""

# Labels that identify no language: blanks, ISO 639 special codes and detector placeholders.
_UNDETERMINED_LANG_PATTERN = (
    r"(?i)^[\s?-]*+"
    r"((und?|mis|mul|zxx|unk|unknown|undetermined|undefined|other|none|null|n/a)([-_].*)?)?\s*$"
)
_WORDS_PER_FLUSH = 300_000
# Frequencies are aggregated as fixed-point integers so the result does not depend on row order.
_SHARE_UNITS = 10_000


@dataclass(frozen=True)
class LanguageReference:
    """Reference character class and word distributions for prose in one language.

    The last entry of ``word_shares`` covers all words not in ``words``. A ``shared`` reference
    applies to all documents; any other applies only to those with the same ``lang``.
    """

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]
    shared: bool = True


@dataclass(frozen=True)
class DistanceLimit:
    """Maximum distance of an n-item histogram from its reference: sqrt(distance^2 + noise / n)."""

    distance: float
    noise: float
    min_items: int

    def usage(self, distances: np.ndarray, n_items: int) -> np.ndarray:
        """Return each distance as a fraction of the limit, or zeros if there are too few items."""
        if n_items < max(self.min_items, 1):
            return np.zeros_like(distances)
        return distances / sqrt(self.distance**2 + self.noise / n_items)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the base rules, which need no reference, and for the two distances.

    The distances are checked jointly: their squared distance-to-limit ratios must sum to at most 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    classes: DistanceLimit = DistanceLimit(distance=0.22, noise=16, min_items=200)
    words: DistanceLimit = DistanceLimit(distance=0.30, noise=6, min_items=40)


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance between two histograms, row-wise if either is a matrix.

    The distance is 0 if they are proportional or both empty, and 1 if they have no bin in common.
    """
    probs = np.array(np.broadcast_arrays(_normalize_counts(p), _normalize_counts(q)))
    ratios = np.divide(
        2 * probs, probs[0] + probs[1], np.ones_like(probs), where=probs > 0
    )
    divergence = (probs * np.log2(ratios)).sum(axis=(0, -1)) / 2
    non_empty = probs.any(axis=-1)
    return np.where(non_empty[0] == non_empty[1], np.sqrt(divergence.clip(0, 1)), 1.0)


def fit_references(
    docs: DataFrame,
    common_words: int = COMMON_WORDS,
    min_words: int = 50,
    min_texts: int = 5,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` from all documents with at least ``min_words`` words.

    Common words are those with the highest document frequency. Texts are deduplicated before the
    distributions are aggregated, and class frequencies are medians, so neither duplicates nor a
    minority of junk can skew them. A language needs ``min_texts`` distinct texts. Only references
    of large languages are shared, so a rare label cannot loosen the rules for other documents; if
    no language is large enough, the largest is shared.

    Texts with a null, undetermined or missing ``lang`` mix languages, and junk matches a mixed
    distribution too easily. They get a reference only if they are the majority, in which case the
    labelled texts do not represent the corpus.
    """
    texts = docs.select(_language_label(docs).alias("lang"), text_bytes().alias("text"))
    vocabulary = _find_common_words(texts, common_words, min_words, min_texts)
    profiles = map_batches(
        texts,
        partial(_compute_text_profiles, vocabulary, min_words),
        "lang string, digest binary, classes array<int>, words array<int>",
    )
    class_medians = [
        F.median(F.get("classes", bin_no)) for bin_no in range(len(CHARACTER_CLASSES))
    ]
    word_sums = [F.sum(F.get("words", bin_no)) for bin_no in range(common_words + 1)]
    lang_stats = (
        profiles.distinct()
        .groupBy("lang")
        .agg(F.count("*"), F.array(class_medians), F.array_compact(F.array(word_sums)))
        .collect()
    )
    shared_by_lang = _select_reference_languages(
        {lang: n_texts for lang, n_texts, _, _ in lang_stats}, min_texts
    )
    references = [
        LanguageReference(
            lang,
            _normalize_counts(class_bins).tolist(),
            vocabulary[lang],
            _normalize_counts(word_bins).tolist(),
            shared_by_lang[lang],
        )
        for lang, _, class_bins, word_bins in lang_stats
        if lang in shared_by_lang
    ]
    return sorted(
        references, key=lambda reference: (reference.lang is None, reference.lang)
    )


def with_quality_verdicts(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Add the counts, distances and verdicts in ``VERDICT_FIELDS``, without a shuffle.

    ``base_failed`` flags texts that are too short (including null and empty ones) or have too many
    words in repeated trigrams. ``kept`` also requires the distances to be within the limits for the
    best-matching reference among the shared ones and that of the document's ``lang``, so a wrong or
    null ``lang`` does not penalise prose in a shared language. Ties go to the earlier reference.
    References are fitted on ``docs`` unless provided. If none applies, the distances are null and
    only the base rules are checked.
    """
    if references is None:
        references = fit_references(docs, min_words=limits.min_words)
    # Hex-encode the label so it cannot contain the colon that separates it from the text.
    prefix = F.concat(
        F.coalesce(F.hex(_language_label(docs)), F.lit("")), F.lit(":")
    ).cast("binary")
    make_evaluator = partial(_make_language_evaluator, references, limits)
    return with_computed_columns(
        docs, VERDICT_FIELDS, make_evaluator, F.concat(prefix, text_bytes())
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return the rows that ``with_quality_verdicts`` marks as ``kept``, with columns unchanged."""
    row_col = unique_column_name(docs, "row")
    verdicts = with_quality_verdicts(
        docs.withColumn(row_col, F.struct("*")), references, limits
    )
    return verdicts.filter("kept").select(f"{row_col}.*")


def _language_label(docs: DataFrame) -> Column:
    """Return the ``lang`` label, or null if it is undetermined or the column is missing."""
    lang = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    return F.when(~lang.rlike(_UNDETERMINED_LANG_PATTERN), lang)


def _select_reference_languages(
    text_counts: Mapping[str | None, int], min_texts: int
) -> dict[str | None, bool]:
    """Map each language with enough distinct texts for a reference to whether it is shared."""
    total = sum(text_counts.values())
    eligible = {
        lang: count
        for lang, count in text_counts.items()
        if count >= min_texts and (lang is not None or 2 * count > total)
    }
    threshold = max(SHARED_MIN_SHARE * total, SHARED_MIN_TEXTS)
    shared = {
        lang: lang is not None and count >= threshold
        for lang, count in eligible.items()
    }
    if any(shared.values()):
        return shared
    max_count = max(eligible.values(), default=0)
    return {lang: count == max_count for lang, count in eligible.items()}


def _normalize_counts(counts: ArrayLike) -> np.ndarray:
    totals = np.sum(counts, axis=-1, keepdims=True)
    return counts / np.where(totals, totals, 1)


def _word_histogram(
    counts: Counter, total: int, common_words: Sequence[str]
) -> np.ndarray:
    common_counts = [counts.get(word, 0) for word in common_words]
    return np.array([*common_counts, total - sum(common_counts)])


def _iter_long_texts(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[list[tuple[str | None, bytes, list[str]]]]:
    """Yield chunks of (lang, text, words) for texts with at least ``min_words`` words."""
    for batch in batches:
        for chunk in byte_slices(batch["text"]):
            texts = batch["text"][chunk].to_pylist()
            rows = zip(batch["lang"][chunk].to_pylist(), texts, map(plain_words, texts))
            yield [row for row in rows if len(row[2]) >= min_words]


def _count_document_frequencies(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    counts: dict[str | None, Counter] = defaultdict(Counter)

    def flush() -> Iterator[dict]:
        while counts:
            lang, freqs = counts.popitem()
            yield {
                "lang": [lang] * len(freqs),
                "word": list(freqs),
                "docs": list(freqs.values()),
            }

    for rows in _iter_long_texts(batches, min_words):
        for lang, _, words in rows:
            counts[lang].update(set(words))
        if sum(map(len, counts.values())) > _WORDS_PER_FLUSH:
            yield from flush()
    yield from flush()


def _find_common_words(
    texts: DataFrame, top_n: int, min_words: int, min_texts: int
) -> dict[str | None, list[str]]:
    partial_counts = map_batches(
        texts,
        partial(_count_document_frequencies, min_words),
        "lang string, word string, docs bigint",
    )
    totals = partial_counts.groupBy("lang", "word").agg(F.sum("docs").alias("docs"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("docs"), "word")
    )
    ranked = totals.filter(F.col("docs") >= min_texts).select(
        "lang", "word", rank.alias("place")
    )
    top_words = ranked.filter(F.col("place") <= top_n).orderBy("place")
    vocabulary = defaultdict(list)
    for lang, word, _ in top_words.take(MAX_LANGUAGES * top_n + 1):
        vocabulary[lang].append(word)
    if len(vocabulary) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} frequent values; is it a language label?"
        )
    return dict(vocabulary)


def _compute_text_profiles(
    vocabulary: Mapping[str | None, list[str]],
    min_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    def to_fixed_point(counts: np.ndarray) -> np.ndarray:
        return (counts * _SHARE_UNITS // max(counts.sum(), 1)).astype(np.int32)

    for rows in _iter_long_texts(batches, min_words):
        rows = [row for row in rows if row[0] in vocabulary]
        yield {
            "lang": [lang for lang, _, _ in rows],
            "digest": [xxh64_digest(text) for _, text, _ in rows],
            "classes": [to_fixed_point(class_counts(text)) for _, text, _ in rows],
            "words": [
                to_fixed_point(
                    _word_histogram(Counter(words), len(words), vocabulary[lang])
                )
                for lang, _, words in rows
            ],
        }


def _make_language_evaluator(
    references: Sequence[LanguageReference], limits: QualityLimits
) -> Callable[[bytes], tuple]:
    """Build an evaluator of ``<hex label>:<text>`` using the shared and the label's references."""
    default_evaluator = _QualityEvaluator(
        [ref for ref in references if ref.shared], limits
    )
    evaluators = {
        (lang or "")
        .encode()
        .hex()
        .upper(): _QualityEvaluator(
            [ref for ref in references if ref.shared or ref.lang == lang], limits
        )
        for lang in {ref.lang for ref in references if not ref.shared}
    }

    def evaluate(labelled_text: bytes) -> tuple:
        label, _, text = labelled_text.partition(b":")
        return evaluators.get(label.decode(), default_evaluator)(text)

    return evaluate


class _QualityEvaluator:
    """Computes the ``VERDICT_FIELDS`` of a text.

    References are stored as matrix rows, padded to the same width.
    """

    def __init__(
        self, references: Sequence[LanguageReference], limits: QualityLimits
    ) -> None:
        self._limits = limits
        self._langs = [reference.lang for reference in references]
        self._class_shares = np.array(
            [reference.class_shares for reference in references]
        )
        n_bins = max(
            (len(reference.word_shares) for reference in references), default=1
        )
        self._word_shares = np.zeros((len(references), n_bins))
        self._words = []
        for row, reference in zip(self._word_shares, references):
            padding = n_bins - len(reference.word_shares)
            row[padding:] = reference.word_shares
            self._words += [*[None] * padding, *reference.words, None]

    def __call__(self, text: bytes) -> tuple:
        base, limits = base_counts(text), self._limits
        base_failed = (
            base.n_words < limits.min_words
            or 100 * base.n_repeat_words > limits.max_repeat_percent * base.n_words
        )
        if not self._langs:
            return (*base, base_failed, not base_failed, None, None, None)

        classes = class_counts(text)
        words = plain_words(text)
        class_distances = jensen_shannon_distance(classes, self._class_shares)
        word_distances = jensen_shannon_distance(
            self._word_histograms(words), self._word_shares
        )
        limit_ratios = np.hypot(
            limits.classes.usage(class_distances, classes.sum()),
            limits.words.usage(word_distances, len(words)),
        )
        best = limit_ratios.argmin()
        passed = not base_failed and bool(limit_ratios[best] <= 1)
        nearest = (self._langs[best], class_distances[best], word_distances[best])
        return (*base, base_failed, passed, *nearest)

    def _word_histograms(self, words: list[str]) -> np.ndarray:
        counts = np.fromiter(map(Counter(words).get, self._words, repeat(0)), np.int64)
        histograms = counts.reshape(self._word_shares.shape)
        histograms[:, -1] = len(words) - histograms.sum(axis=1)
        return histograms
