"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import Columns, map_texts
from martwright.llm.joins import join_lookup
from martwright.llm.kneser_ney import ClassModels, fit_class_models
from martwright.llm.words import shingles, hash_whitespace_tokens
from martwright.storage import pin, pinned

DEFAULT_THRESHOLD = 0.3

# One in N labelled texts is held out for calibration and scored by models trained on the rest.
CALIBRATION_MODULUS = 4

# The per-word log-likelihood ratio is scaled linearly up to this value and logarithmically beyond.
_GAIN_SCALE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Two class language models and a logistic calibration of their log-likelihood ratio."""

    languages: ClassModels
    slope: float
    intercept: float

    def score(self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and both per-word log-likelihoods per row.

        The score is between 0 and 1 and depends only on the document's full text. A null or empty
        text is scored on the end-of-text token alone.
        """
        scored = docs.select("doc_id", _likelihoods(self.languages).alias("of"))
        score = self._probability(F.col("of"))
        predicted = (score >= threshold).cast("int")
        return scored.select(
            "doc_id", score.alias("score"), predicted.alias("predicted"), "of.*"
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below the threshold, keeping all columns."""
        return docs.where(self._probability(_likelihoods(self.languages)) < threshold)

    def _probability(self, likelihoods: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * _contrast(likelihoods) + self.intercept)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_words: int = 500_000,
    max_bigrams: int = 500_000,
) -> ToxicityModel:
    """Fit a model on every document whose ``doc_id`` has a ``toxic`` of 0 or 1 in ``labels``.

    ``max_words`` and ``max_bigrams`` limit the model size, not which n-grams are counted.
    Duplicates and near-duplicates, grouped by minimum shingle hash, share a total weight of 1.
    Otherwise every rare word in a heavily duplicated toxic text would appear toxic.

    Null IDs and labels are ignored. A document with multiple labels is toxic if any label is toxic.
    Without toxic examples, every score is near 0.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = pin(
        labels_by_doc.agg((F.max(F.col("toxic").cast("int")) > 0).alias("label"))
    )
    labelled = join_lookup(docs.select("doc_id", "text"), doc_labels, "doc_id", "inner")
    min_hash = map_texts(F.col("text"), _min_shingle_hash, "hash bigint")["hash"].alias(
        "family"
    )
    with pinned(
        labelled.select(F.col("text").cast("string"), "label", min_hash)
    ) as texts:
        duplicate_counts = pin(
            texts.groupBy("family").count().where(F.col("count") > 1)
        )
        examples = join_lookup(texts, duplicate_counts, "family", "left").withColumns(
            {
                "weight": 1 / F.coalesce("count", F.lit(1)),
                "reserved": F.pmod(F.xxhash64("family"), F.lit(CALIBRATION_MODULUS))
                == 0,
            }
        )
        models, calibration_models = fit_class_models(examples, max_words, max_bigrams)
        return ToxicityModel(
            models, *_calibrate(calibration_models, examples.where("reserved"))
        )


def _min_shingle_hash(texts: pa.StringArray) -> Columns:
    return {"hash": shingles(hash_whitespace_tokens(texts), 5).least().view(np.int64)}


def _likelihoods(models: ClassModels) -> Column:
    def compute_likelihoods(texts: pa.StringArray) -> Columns:
        non_toxic, toxic = models.log_likelihoods(texts).T
        return {"toxic_log_likelihood": toxic, "ordinary_log_likelihood": non_toxic}

    schema = "toxic_log_likelihood double, ordinary_log_likelihood double"
    return map_texts(F.col("text"), compute_likelihoods, schema)


def _contrast(likelihoods: Column) -> Column:
    log_ratio = (
        likelihoods["toxic_log_likelihood"] - likelihoods["ordinary_log_likelihood"]
    )
    return F.asinh(log_ratio / _GAIN_SCALE)


def _calibrate(models: ClassModels, examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression to the scaled log-likelihood ratios, in bins of width 0.01.

    Returns the slope and intercept. The slope is initialized at and regularized towards 1, and the
    intercept towards a low base rate, so that small, single-class or perfectly separable samples
    still give a usable fit.
    """
    binned = F.round(_contrast(_likelihoods(models)), 2).alias("contrast")
    bins = (
        examples.select(binned, "label", "weight")
        .groupBy("contrast", "label")
        .sum("weight")
    )
    contrast, label, weight = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    features = np.column_stack([contrast, np.ones_like(contrast)])
    prior = np.array([1.0, -3.0])
    l2_penalty = 0.1 * np.eye(2)
    # The curvature of the logistic loss is at most 1/4, so this step size never overshoots.
    step_size = np.linalg.inv(features.T * weight @ features / 4 + l2_penalty)
    coefs = prior
    for _ in range(5_000):
        predicted = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weight * (predicted - label)) + l2_penalty @ (
            coefs - prior
        )
        coefs = coefs - step_size @ gradient
    return float(coefs[0]), float(coefs[1])
