"""A pair of Kneser-Ney bigram models, one per class, that back off to shared counts.

A word's probability is interpolated over three levels: per-class bigram counts, per-class
continuation counts, and counts shared by both classes. An n-gram keeps its discounted per-class
count only if its rate differs significantly between the classes; it then contributes one count to
the next level, as in standard Kneser-Ney. All other n-grams, including all rare ones, are pruned
and contribute their full counts to the next level
(Siivola, Hirsimäki and Virpioja, "On growing and pruning Kneser-Ney smoothed n-gram models",
2007). They end up about equally likely in both classes, so they add no noise to the comparison.

A long word is modelled as its stem followed by the word, so its inflections share statistics.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import Columns, sizes_to_offsets, map_slices
from martwright.llm.words import hash_stems_and_words
from martwright.storage import pinned

DISCOUNT = 0.75

# Special token IDs for text boundaries and out-of-vocabulary words; vocabulary IDs follow.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2

# Per-class counts are computed twice: over all examples, and excluding the held-out ones.
_COUNT_COLUMNS = ("negative", "positive", "trial_negative", "trial_positive")
_COUNT_SLICES = (slice(0, 2), slice(2, 4))

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class ClassModels:
    """Lookup tables for both models, with one column per class (negative first)."""

    words: pd.Index
    bigrams: pd.Index
    bigram_probability: np.ndarray
    backoff_weight: np.ndarray
    word_probability: np.ndarray

    def probabilities(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Return P(current | previous) per class for each pair of word IDs."""
        result = self.backoff_weight[previous] * self.word_probability[current]
        indices = self.bigrams.get_indexer(_bigram_keys(previous, current))
        result[indices >= 0] += self.bigram_probability[indices[indices >= 0]]
        return result

    def log_likelihoods(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's mean per-word log-probability by class, including the end token."""
        previous, current, offsets = _extract_bigram_ids(texts, self.words)
        totals = np.add.reduceat(
            np.log(self.probabilities(previous, current)), offsets[:-1]
        )
        return totals / np.diff(offsets)[:, None]


def fit_class_models(
    train_df: DataFrame, max_words: int, max_bigrams: int
) -> tuple[ClassModels, ClassModels]:
    """Fit models on all examples, plus trial models that hold out ``reserved`` rows for validation.

    ``train_df`` also needs ``text``, a boolean ``label`` and ``weight``. All n-grams are counted
    and scored in Spark, and only a bounded model is collected: the ``max_bigrams`` most
    discriminative bigrams and ``max_words`` words, discriminative ones first and then the most
    frequent. All other words map to one unknown token, treated like any non-discriminative word.
    """
    count_cols = [F.col(name) for name in _COUNT_COLUMNS]
    label = F.col("label")
    weight = F.col("weight")
    conditions = [
        ~label,
        label,
        ~label & ~F.col("reserved"),
        label & ~F.col("reserved"),
    ]
    weights = [F.when(condition, weight).otherwise(0.0) for condition in conditions]
    weighted_df = train_df.select("text", *weights).toDF("text", *_COUNT_COLUMNS)

    def max_bic_gain(totals: np.ndarray) -> Column:
        return F.greatest(
            *(
                _bic_gain(count_cols[cols], totals[cols].tolist(), F.log)
                for cols in _COUNT_SLICES
            )
        )

    with pinned(_count_by_key(weighted_df, _extract_word_hashes)) as word_counts:
        totals = _sum_counts(word_counts)
        frequency = count_cols[0] + count_cols[1]
        score = F.when(max_bic_gain(totals) > 0, frequency).otherwise(-1 / frequency)
        hashes, vocab_counts = _collect_top(
            word_counts.where(frequency > 1), score, max_words
        )
    unknown_counts = np.maximum(totals - vocab_counts.sum(axis=0), 0)
    vocabulary = pd.Index(hashes)
    counts = np.vstack([_sum_counts(weighted_df), unknown_counts, vocab_counts])

    def extract_bigrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        previous, current, offsets = _extract_bigram_ids(texts, vocabulary)
        is_known = (previous != _UNKNOWN) & (current >= _FIRST_WORD)
        return (
            _bigram_keys(previous, current)[is_known],
            sizes_to_offsets(is_known)[offsets],
        )

    score = max_bic_gain(counts.sum(axis=0))
    bigrams, bigram_counts = _collect_top(
        _count_by_key(weighted_df, extract_bigrams).where(score > 0), score, max_bigrams
    )
    full_models, trial_models = (
        _estimate_models(vocabulary, counts[:, cols], bigrams, bigram_counts[:, cols])
        for cols in _COUNT_SLICES
    )
    return full_models, trial_models


def _estimate_models(
    vocabulary: pd.Index,
    counts: np.ndarray,
    bigrams: np.ndarray,
    bigram_counts: np.ndarray,
) -> ClassModels:
    """Discount each level and assign the remaining probability mass to the next backoff level."""
    totals = counts.sum(axis=0).tolist()
    keep_mask = _bic_gain(bigram_counts.T, totals, np.log) > 0
    bigrams = bigrams[keep_mask]
    bigram_counts = bigram_counts[keep_mask]
    previous, current = np.divmod(bigrams, 2**32)
    bigram_probability = np.maximum(bigram_counts - DISCOUNT, 0) / np.maximum(
        counts[previous], 1
    )
    backoff_weight = np.ones_like(counts)
    continuations = counts.copy()
    np.subtract.at(backoff_weight, previous, bigram_probability)
    np.subtract.at(continuations, current, np.maximum(bigram_counts - 1, 0))

    is_discriminative = _bic_gain(counts.T, totals, np.log)[:, None] > 0
    is_discriminative[:_FIRST_WORD] = False
    discounted_counts = np.maximum(continuations - DISCOUNT, 0) * is_discriminative
    class_mass = discounted_counts / np.maximum(continuations.sum(axis=0), 1)
    backoff_counts = np.where(
        is_discriminative, np.minimum(continuations, 1), continuations
    )
    shared_counts = backoff_counts.sum(axis=1, keepdims=True) + DISCOUNT
    word_probability = (
        class_mass + (1 - class_mass.sum(axis=0)) * shared_counts / shared_counts.sum()
    )
    return ClassModels(
        vocabulary,
        pd.Index(bigrams),
        bigram_probability,
        backoff_weight,
        word_probability,
    )


def _bic_gain(
    counts: Sequence[Counts], totals: list[float], log: Callable[[Counts], Counts]
) -> Counts:
    """Return the BIC gain, which is positive if per-class rates fit better than a pooled rate."""
    epsilon, sample_size = 1e-9, max(sum(totals), 2.0)
    pooled_rate = (counts[0] + counts[1]) / sample_size
    gains = [
        n * log((n + epsilon) / (pooled_rate * total + epsilon))
        for n, total in zip(counts, totals)
    ]
    return 2 * (gains[0] + gains[1]) - math.log(sample_size)


def _count_by_key(
    weighted_df: DataFrame,
    extract_keys: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Sum weighted counts per ``key``; ``extract_keys`` returns the keys and per-text offsets."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        keys, offsets = extract_keys(batch["text"])
        codes, unique_keys = pd.factorize(keys)
        weights = {
            name: np.repeat(batch[name].to_numpy(), np.diff(offsets))
            for name in _COUNT_COLUMNS
        }
        return {"key": unique_keys} | {
            name: np.bincount(codes, weights[name]) for name in _COUNT_COLUMNS
        }

    schema = ", ".join(["key bigint", *(f"{name} double" for name in _COUNT_COLUMNS)])
    partial_counts = map_slices(weighted_df, count_batch, schema)
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _collect_top(
    counts: DataFrame, score: Column, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    top = counts.orderBy(score.desc(), "key").limit(limit).toArrow()
    return top["key"].to_numpy(), np.column_stack(
        [top[name].to_numpy() for name in _COUNT_COLUMNS]
    )


def _sum_counts(counts: DataFrame) -> np.ndarray:
    return np.array(
        counts.agg(*(F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS)).first()
    )


def _extract_word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    words = hash_stems_and_words(texts)
    return words.values.view(np.int64), words.bounds


def _extract_bigram_ids(
    texts: pa.StringArray, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous and current word IDs of every bigram, plus per-text offsets."""
    hashes, offsets = _extract_word_hashes(texts)
    word_ids = vocabulary.get_indexer(hashes) + _FIRST_WORD
    previous = np.insert(word_ids, offsets[:-1], _BOUNDARY)
    current = np.insert(word_ids, offsets[1:], _BOUNDARY)
    return previous, current, offsets + np.arange(len(offsets))


def _bigram_keys(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    return previous * 2**32 + current
