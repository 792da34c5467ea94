"""Predict the probability that an order is returned."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import lookup_join
from martwright.plans.marts import PAYMENT_METHODS
from martwright.plans.money import convert_amount_to_cents
from martwright.storage import pin, pinned

RETURNED_STATUSES = ("returned", "return_pending")
KEPT_STATUS = "completed"
FEATURES = ("excess_return_rate", "log_paid", "unpaid", *PAYMENT_METHODS)

# Prior weight, in orders, for smoothing a customer's return rate towards the global rate.
PRIOR_ORDERS = 10


@dataclass(frozen=True)
class ReturnScores:
    """Holdout predictions (``order_id``, ``label``, ``score``) and their ROC AUC."""

    scores: DataFrame
    area_under_roc: float


def score_returns(orders: DataFrame, payments: DataFrame, cutoff: date) -> ReturnScores:
    """Fit a logistic regression on labeled orders before ``cutoff`` and score the remaining ones.

    The features are the amount paid, the payment methods and the customer's return rate across
    their other training orders. Refunds are excluded: they follow a return and would leak the label.

    The features are discretized, so identical examples are aggregated into weighted rows. The
    orders are read once, and the cost per training iteration is independent of the order count.
    """
    examples = pin(_build_labeled_examples(orders, payments, cutoff))
    with pinned(
        examples.where("is_training").groupBy("label", *FEATURES).count()
    ) as training:
        score = _fit_logistic_regression(training)
    scores = examples.where("NOT is_training").select(
        "order_id", "label", score.alias("score")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    )
    return ReturnScores(
        scores, evaluator.evaluate(scores.groupBy("score", "label").count())
    )


def _build_labeled_examples(
    orders: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Build the ``label``, FEATURES and ``is_training`` flag for orders with a known outcome."""
    status = F.col("status")
    label = F.col("label")
    is_training = F.col("is_training")
    labeled = orders.select(
        "order_id",
        "customer_id",
        F.when(status.isin(*RETURNED_STATUSES), 1)
        .when(status == KEPT_STATUS, 0)
        .alias("label"),
        (F.col("order_date") < F.lit(cutoff)).alias("is_training"),
    ).dropna(subset=["label", "is_training"])
    training = labeled.where(is_training)
    global_rate = training.agg(F.avg(label)).first()[0] or 0.0
    history = training.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum(label).alias("returns")
    )
    # Exclude each training order from its own customer history to avoid label leakage.
    other_orders = F.col("orders") - is_training.cast("int")
    other_returns = F.col("returns") - F.when(is_training, label).otherwise(0)
    excess_rate = (other_returns - global_rate * other_orders) / (
        other_orders + PRIOR_ORDERS
    )
    with_history = lookup_join(labeled, history, "customer_id")
    joined = with_history.join(_aggregate_charges(payments), "order_id", "left")
    return joined.select(
        "order_id",
        label,
        is_training,
        (F.rint(excess_rate * 100) / 100).alias("excess_return_rate"),
        (F.rint(F.log("cents") * 10) / 10).alias("log_paid"),
        F.isnull("cents").cast("int").alias("unpaid"),
        *PAYMENT_METHODS,
    ).fillna(0, subset=FEATURES)


def _aggregate_charges(payments: DataFrame) -> DataFrame:
    """Return each order's ``cents`` paid before refunds and a 0/1 flag per payment method."""
    method = F.col("payment_method")
    method_flags = (
        F.max((method == name).cast("int")).alias(name) for name in PAYMENT_METHODS
    )
    charges = convert_amount_to_cents(payments).where(F.col("cents") > 0)
    return charges.groupBy("order_id").agg(F.sum("cents").alias("cents"), *method_flags)


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit on count-weighted examples and return a probability expression over FEATURES."""
    label_counts = dict(training.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        return F.lit((label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2))
    # One partition is enough: each label and method combination has at most 201 return rate bins
    # times under 700 amount bins. A fixed row order makes the weights bitwise reproducible.
    sorted_df = training.coalesce(1).sortWithinPartitions("label", *FEATURES)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        sorted_df
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(vectors)
    weights = zip(FEATURES, model.coefficients.toArray().tolist())
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
