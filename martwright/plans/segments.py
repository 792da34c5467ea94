"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.storage import pin

MEASURES = ("recency_days", "number_of_orders", "lifetime_value")
CUSTOMERS_PER_PARTITION = 100_000
MAX_SEEDS = 5

# Retry with another seed if a fit leaves more than this fraction of the variance unexplained.
TIGHT_FIT_THRESHOLD = 0.4

# Floating-point means vary slightly with row order; rounding to this precision keeps them stable.
SCALING_DECIMAL_PLACES = 9


def segment_customers(
    customers: DataFrame, as_of: date, segments: int = 5
) -> DataFrame:
    """Cluster the customers mart with k-means, excluding customers without a dated order.

    The features are the three MEASURES, log-transformed and scaled to mean 0 and variance 1. The
    ``segment`` assignments are deterministic, regardless of input order or partitioning.
    """
    recency = F.datediff(F.lit(as_of), "most_recent_order")
    rfm_df = pin(
        customers.where(F.col("most_recent_order").isNotNull()).select(
            "customer_id",
            F.greatest(recency, F.lit(0)).alias("recency_days"),
            "number_of_orders",
            F.zeroifnull("customer_lifetime_value").alias("lifetime_value"),
        )
    )
    count, scaled = _standardise_features(rfm_df)
    if not scaled:
        return rfm_df.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*scaled)).alias("features")
    # Initial centroids are sampled by position, so partitioning and order must be deterministic.
    num_partitions = math.ceil(count / CUSTOMERS_PER_PARTITION)
    sorted_df = rfm_df.repartition(num_partitions, "customer_id").sortWithinPartitions(
        *MEASURES
    )
    model = _fit_best_kmeans(
        sorted_df.select(features), segments, total_variance=count * len(scaled)
    )
    return model.transform(rfm_df.select("*", features)).drop("features")


def _standardise_features(rfm_df: DataFrame) -> tuple[int, list[Column]]:
    """Return the customer count and the scaled features, dropping those with zero variance."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    stat_exprs = (
        F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features
    )
    count, *feature_stats = rfm_df.agg(F.count("*"), *stat_exprs).first()
    scaled = []
    for feature, stats in zip(log_features, feature_stats):
        mean, stddev = (round(stat or 0.0, SCALING_DECIMAL_PLACES) for stat in stats)
        if stddev:
            scaled.append((feature - mean) / stddev)
    return count, scaled


def _fit_best_kmeans(
    features_df: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    """Fit k-means with up to MAX_SEEDS seeds and return the model with the lowest cost.

    Stops early if a fit has zero cost, or meets TIGHT_FIT_THRESHOLD with no empty clusters.
    """
    kmeans = KMeans(
        k=segments, initSteps=3, maxIter=50, tol=0.01, predictionCol="segment"
    )
    models = []
    for seed in range(MAX_SEEDS):
        models.append(kmeans.setSeed(seed).fit(features_df))
        summary = models[-1].summary
        all_nonempty = sum(size > 0 for size in summary.clusterSizes) == segments
        if summary.trainingCost <= total_variance * (
            TIGHT_FIT_THRESHOLD if all_nonempty else 0
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)
