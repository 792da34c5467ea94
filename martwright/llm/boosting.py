"""Gradient-boosted trees trained with Spark aggregations and scored as a single SQL expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martwright.columns import quote, to_column
from martwright.storage import pinned


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: tree count, depth, bins per feature, learning rate and regularization."""

    trees: int = 10
    depth: int = 3
    bins: int = 16
    learning_rate: float = 0.5
    l2_penalty: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A binary decision tree rooted at node 1; node n routes to 2n if feature <= threshold."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, of_values: bool, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf ID if not ``of_values``."""
        if node not in self.splits:
            return f"{self.values[node]!r}D" if of_values else str(node)
        feature, threshold = self.splits[node]
        left = self.sql(of_values, 2 * node)
        right = self.sql(of_values, 2 * node + 1)
        return f"if({quote(feature)} <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are a base score plus one leaf value per tree."""

    base: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        terms = [f"{self.base!r}D", *(tree.sql(of_values=True) for tree in self.trees)]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train on all rows with logistic loss and a boolean label; features must not be null.

    Rows are pre-aggregated by their binned features. Each tree level then runs one aggregation
    and collects a histogram by node, feature and bin. Training stops early once no split exceeds
    the minimum gain. On empty input, the model always predicts 0.5.
    """
    feature_cols = [to_column(feature).cast("double") for feature in features]
    percentiles = [step / params.bins for step in range(params.bins + 1)]
    total, positives, *quantiles = train_df.agg(
        F.count("*"),
        F.count_if(label),
        *(F.percentile_approx(col, percentiles) for col in feature_cols),
    ).first()
    model = BoostedTrees(math.log((positives + 1) / (total - positives + 1)))
    if not total:
        return model

    binned_cols = map(_bin_feature, features, quantiles)
    count_exprs = F.count("*").alias("_rows"), F.count_if(label).alias("_positives")
    with pinned(train_df.groupBy(*binned_cols).agg(*count_exprs)) as bin_counts:
        for _ in range(params.trees):
            tree = _grow_tree(
                bin_counts.withColumn("_chance", model.probability()), features, params
            )
            if not tree.splits:
                break
            model = BoostedTrees(model.base, (*model.trees, tree))
    return model


def _bin_feature(feature: str, quantiles: list[float]) -> Column:
    """Map each value to its bin's upper threshold, which follows the same path in every tree.

    Thresholds are midpoints between quantiles, so unseen values bin with the nearest quantile.
    """
    thresholds = [(low + high) / 2 for low, high in pairwise(sorted(set(quantiles)))]
    cases = [
        F.when(to_column(feature) <= threshold, threshold) for threshold in thresholds
    ]
    return F.coalesce(*cases, F.lit(math.inf)).alias(feature)


def _grow_tree(
    bin_counts: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    probability = F.col("_chance")
    row_count = F.col("_rows")
    residual = (F.col("_positives") - row_count * probability).alias("residual")
    hessian = (row_count * probability * (1 - probability)).alias("curvature")
    bins = F.posexplode(F.array(*map(to_column, features))).alias("feature", "cut")
    tree = Tree()
    for level in range(params.depth):
        node = F.expr(tree.sql(of_values=False)).alias("node")
        histogram = (
            bin_counts.select(node, residual, hessian, bins)
            .where(F.col("node") >= 2**level)
            .groupBy("node", "feature", "cut")
            .sum("residual", "curvature")
        )
        best_splits = _find_best_splits(histogram.collect(), params)
        for parent, (
            _,
            feature,
            threshold,
            left_value,
            right_value,
        ) in best_splits.items():
            tree.splits[parent] = (features[feature], threshold)
            tree.values |= {2 * parent: left_value, 2 * parent + 1: right_value}
        if not best_splits:
            break
    return tree


def _find_best_splits(
    histogram: Iterable[Row], params: BoostingParams
) -> dict[int, tuple]:
    """Map each splittable node to its best (gain, feature, threshold, left value, right value)."""
    prefix_sums = defaultdict(lambda: [(-math.inf, 0.0, 0.0)])
    for node, feature, threshold, residual, hessian in sorted(histogram):
        _, residual_sum, hessian_sum = prefix_sums[node, feature][-1]
        prefix_sums[node, feature].append(
            (threshold, residual_sum + residual, hessian_sum + hessian)
        )

    best_splits = {}
    for (node, feature), (
        _,
        *candidates,
        (_, residual_sum, hessian_sum),
    ) in prefix_sums.items():
        parent_score = residual_sum**2 / (hessian_sum + params.l2_penalty)
        for threshold, residual, hessian in candidates:
            left = residual / (hessian + params.l2_penalty)
            right = (residual_sum - residual) / (
                hessian_sum - hessian + params.l2_penalty
            )
            # Round so that Spark's floating-point summation order does not affect tie-breaking.
            gain = round(
                left * residual + right * (residual_sum - residual) - parent_score, 4
            )
            if gain > best_splits.get(node, (params.min_gain,))[0]:
                rate = params.learning_rate
                best_splits[node] = (
                    gain,
                    feature,
                    threshold,
                    rate * left,
                    rate * right,
                )
    return best_splits
