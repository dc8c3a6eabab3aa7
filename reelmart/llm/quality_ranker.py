"""A quality classifier trained on pairwise preferences with the Bradley-Terry (1952) model.

A document's strength is a weighted sum of its text features, and one document is preferred to
another with probability sigmoid(difference of strengths). The weights minimise the logistic loss
on the feature differences of preference pairs. Pairs do not determine an intercept, so the
decision threshold is set at a quantile of the strengths of the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import log1p

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.text_statistics import (
    CHARACTER_CLASSES,
    base_counts,
    class_counts,
    plain_words,
)
from reelmart.llm.workers import text_bytes, with_computed_columns
from reelmart.sources.scratch import materialize, release, scratch_scope

MAX_LABELLED = 20_000
MAX_PAIRS = 100_000
PAIRS_PER_DOCUMENT = 4
RIDGE = 0.01

FEATURE_COUNT = 2 * (8 + len(CHARACTER_CLASSES))

# Features lie in [0, 1], so the weights bound the number of distinct strengths after rounding.
_STRENGTH_DIGITS = 3
_NEWTON_STEPS = 50


def extract_text_features(text: bytes) -> np.ndarray:
    """Return length, repetition and composition features in [0, 1], then their square roots."""
    base = base_counts(text)
    classes = class_counts(text)
    words = plain_words(text)
    word_counts = Counter(words)
    n_words = max(base.n_words, 1)
    n_plain = max(len(words), 1)
    features = np.minimum(
        [
            log1p(base.n_words) / 20,
            base.word_chars / n_words / 30,
            base.n_symbols / max(base.word_chars, 1),
            base.n_dup_lines / (text.count(b"\n") + 1),
            base.n_repeat_words / n_words,
            len(word_counts) / n_plain,
            max(word_counts.values(), default=0) / n_plain,
            sum(count for word, count in word_counts.items() if len(word) <= 3)
            / n_plain,
            *classes / max(classes.sum(), 1),
        ],
        1,
    )
    return np.concatenate([features, np.sqrt(features)]).astype(np.float32)


def with_text_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed from the text alone."""

    def compute_row(text: bytes) -> tuple[np.ndarray]:
        return (extract_text_features(text),)

    return with_computed_columns(
        docs, "features array<float>", lambda: compute_row, text_bytes()
    )


def build_preference_pairs(
    labels: DataFrame,
    partners: int = PAIRS_PER_DOCUMENT,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Build (``winner``, ``loser``) id pairs from ``labels`` (``doc_id``, ``label`` 1 or 0).

    Each of up to ``max_labelled`` documents is paired with ``partners`` documents of the opposite
    label, selected by hash.
    """
    sample = _sample_labels(labels, max_labelled)
    row_index = F.row_number().over(Window.partitionBy("label").orderBy("doc_id")) - 1
    ranked = sample.withColumn("place", row_index)
    counts = Counter(dict(sample.groupBy("label").count().collect()))
    n_opposite = F.when(F.col("label") == 1, max(counts[0], 1)).otherwise(
        max(counts[1], 1)
    )
    indices = F.array(
        *(F.pmod(F.xxhash64("doc_id", F.lit(n)), n_opposite) for n in range(partners))
    )
    anchors = sample.select(
        F.col("doc_id").alias("seeker"),
        (1 - F.col("label")).alias("label"),
        F.explode(indices).alias("place"),
    )
    return anchors.join(ranked, ["label", "place"]).selectExpr(
        "if(label = 1, doc_id, seeker) AS winner",
        "if(label = 1, seeker, doc_id) AS loser",
    )


@scratch_scope()
def fit_weights(
    featured: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge: float = RIDGE,
) -> list[float]:
    """Fit Bradley-Terry weights on a sample of at most ``max_pairs`` distinct preference pairs.

    ``featured`` has ``doc_id`` and ``features``. The sampled ids (at most twice ``max_pairs``) are
    broadcast to avoid shuffling it. Pairs with an unknown or null id are ignored. If there are no
    pairs, all weights are zero.
    """
    sample = pairs.select("winner", "loser").dropna().distinct()
    sample = sample.orderBy(F.xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    sample = materialize(sample, "pairs")
    sampled_ids = sample.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    matched = featured.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    matched = materialize(
        matched.groupBy("doc_id").agg(F.min("features").alias("features")), "known"
    )
    differences = (
        sample.join(matched.toDF("winner", "better"), "winner")
        .join(matched.toDF("loser", "worse"), "loser")
        .selectExpr(
            "winner", "loser", "zip_with(better, worse, (b, w) -> b - w) AS difference"
        )
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])["difference"]
    )
    matrix = (
        differences.combine_chunks().flatten().to_numpy().reshape(-1, FEATURE_COUNT)
    )
    return _minimise_logistic_loss(matrix.astype(float), ridge).tolist()


def strength(weights: Sequence[float]) -> Column:
    """Return a document's strength: the rounded dot product of ``weights`` and ``features``."""
    terms = " + ".join(
        f"{weight!r}D * features[{index}]" for index, weight in enumerate(weights)
    )
    return F.round(F.expr(terms), _STRENGTH_DIGITS)


def score_by_preferences(
    docs: DataFrame, pairs: DataFrame, quantile: float, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Train on ``pairs`` (``winner``, ``loser``), score ``docs`` and threshold at ``quantile``.

    Returns one row per input row: ``doc_id``, ``strength``, ``score`` and ``predicted``. The score
    is the probability of being preferred to a document exactly at ``quantile``, and ``predicted``
    is 1 for scores of at least 0.5. Tied strengths are never split; the nearest threshold between
    distinct strengths is used.
    """
    featured = _materialize_features(docs)
    strengths = _materialize_strengths(
        featured, fit_weights(featured, pairs, max_pairs)
    )
    return _with_predictions(
        strengths, _threshold_at_quantile(_compute_strength_cdf(strengths), quantile)
    )


def score_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Score like ``score_by_preferences``, pairing at most ``max_labelled`` labelled documents.

    ``quantile`` defaults to the value that maximises accuracy on those labels. Null labels, labels
    of unknown ids and ids with conflicting labels are ignored. If either class is missing, there is
    nothing to learn and every score is 0.5.
    """
    featured = _materialize_features(docs)
    matched_labels = featured.select("doc_id").join(
        _drop_conflicting_labels(labels), "doc_id"
    )
    sample = materialize(_sample_labels(matched_labels, max_labelled), "label-sample")
    pairs = build_preference_pairs(sample, max_labelled=max_labelled)
    strengths = _materialize_strengths(
        featured, fit_weights(featured, pairs, PAIRS_PER_DOCUMENT * max_labelled)
    )
    cdf = _compute_strength_cdf(strengths)
    if quantile is None:
        labelled = strengths.join(F.broadcast(sample), "doc_id").distinct()
        quantile = _find_best_quantile(cdf, labelled)
    release(sample)
    return _with_predictions(strengths, _threshold_at_quantile(cdf, quantile))


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    label = F.col("label").try_cast("int")
    valid = labels.filter(F.isnotnull("doc_id") & label.isin(0, 1))
    bounds = valid.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return bounds.filter("label = highest").drop("highest")


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    return (
        _drop_conflicting_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )


def _materialize_features(docs: DataFrame) -> DataFrame:
    return materialize(
        with_text_features(docs).select("doc_id", "features"), "features"
    )


def _materialize_strengths(featured: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Materialize the strengths and release the materialized features."""
    strengths = featured.select("doc_id", strength(weights).alias("strength"))
    strengths = materialize(strengths, "strengths")
    release(featured)
    return strengths


def _minimise_logistic_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise mean(log(1 + exp(-differences @ w))) with Newton's method.

    The ridge penalty applies to the weights of the scaled features.
    """
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    scale = np.maximum(np.sqrt(np.square(differences).mean(axis=0)), 0.01)
    scaled = differences / scale
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = ridge * weights - scaled.T @ error_prob / len(scaled)
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def _compute_strength_cdf(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct strengths and the fraction of documents below each.

    The fractions have one extra entry at the end for the total.
    """
    table = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    cumulative_counts = np.cumulative_sum(
        table["count"].to_numpy(), include_initial=True
    )
    return table["strength"].to_numpy(), cumulative_counts / max(
        cumulative_counts[-1], 1
    )


def _find_best_quantile(
    cdf: tuple[np.ndarray, np.ndarray], labelled: DataFrame
) -> float:
    """Return the corpus quantile that maximises label accuracy, taking the middle one on ties."""
    values, quantiles = cdf
    gains = (
        labelled.groupBy("strength").agg(F.expr("sum(1 - 2 * label) AS gain")).toArrow()
    )
    gain = np.zeros(len(quantiles))
    gain[np.searchsorted(values, gains["strength"].to_numpy()) + 1] = gains[
        "gain"
    ].to_numpy()
    cumulative_gain = np.cumsum(gain)
    best_indices = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return float(quantiles[best_indices[len(best_indices) // 2]])


def _threshold_at_quantile(
    cdf: tuple[np.ndarray, np.ndarray], quantile: float
) -> float:
    """Return the midpoint of the two adjacent strengths at the split nearest to ``quantile``."""
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must be from 0 to 1")
    values, quantiles = cdf
    if len(values) < 2:
        return float(values.sum())
    split = np.abs(quantiles - quantile).argmin()
    return float(np.r_[values[0] - 1, values, values[-1] + 1][split : split + 2].mean())


def _with_predictions(strengths: DataFrame, threshold: float) -> DataFrame:
    score = 1 / (1 + F.exp(threshold - F.col("strength")))
    return strengths.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )
