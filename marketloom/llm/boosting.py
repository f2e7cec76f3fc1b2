"""Small gradient-boosted tree models (Friedman 2001) that compile to a single SQL scoring expression."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf that predicts `value`, or a split on `feature` <= `value`."""

    value: float
    feature: int | None = None
    low: "Tree | None" = None
    high: "Tree | None" = None

    def apply(self, features: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(features), self.value)
        return np.where(
            features[:, self.feature] <= self.value,
            self.low.apply(features),
            self.high.apply(features),
        )

    def sql(self, features_sql: str) -> str:
        if self.feature is None:
            return f"{self.value!r}D"
        return f"if({features_sql}[{self.feature}] <= {self.value!r}D, {self.low.sql(features_sql)}, {self.high.sql(features_sql)})"


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose summed predictions, scaled by `slope` and shifted by `intercept`, are log odds."""

    trees: tuple[Tree, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        depth: int,
        learning_rate: float = 0.4,
    ) -> "Ensemble":
        """Fit trees sequentially to minimise logistic loss; each leaf value is a damped Newton step."""
        bins = [np.unique(column, return_inverse=True) for column in features.T]
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    bins,
                    np.arange(len(labels)),
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            margins += trees[-1].apply(features)
        return cls(tuple(trees))

    def calibrated(self, margins: np.ndarray, labels: np.ndarray) -> "Ensemble":
        """Return a copy with slope and intercept fitted to held-out margins by Platt scaling (Platt 1999)."""
        design = np.stack([margins, np.ones(len(labels))], axis=1)
        positives = labels.sum()
        negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ coefficients)
            hessian = design.T @ (
                design * (probs * (1 - probs))[:, None]
            ) + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
        return Ensemble(self.trees, *coefficients.tolist())

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.apply(features) for tree in self.trees)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * margins + self.intercept)

    def sql(self, features_sql: str) -> str:
        """Return SQL for the predicted probability, given a SQL expression for the feature array."""
        margin = " + ".join(tree.sql(features_sql) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _leaf_gain(residual_sum: np.ndarray, weight_sum: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of a leaf with the given residual and weight sums."""
    return residual_sum**2 / (weight_sum + _L2_PENALTY)


def _grow_tree(
    bins: list,
    rows: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Fit a tree to the given rows. `bins` holds each feature's distinct values and every row's index into them."""
    residual_sum = residuals[rows].sum()
    weight_sum = weights[rows].sum()
    best_gain = _leaf_gain(residual_sum, weight_sum) + _MIN_SPLIT_GAIN
    best_split = None
    for feature, (values, codes) in enumerate(bins if depth and len(rows) else []):
        left_residual = np.bincount(codes[rows], residuals[rows], len(values)).cumsum()
        left_weight = np.bincount(codes[rows], weights[rows], len(values)).cumsum()
        gains = _leaf_gain(left_residual, left_weight) + _leaf_gain(
            residual_sum - left_residual, weight_sum - left_weight
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return Tree(float(learning_rate * residual_sum / (weight_sum + _L2_PENALTY)))
    feature, split_bin = best_split
    values, codes = bins[feature]
    is_left = codes[rows] <= split_bin
    left, right = (
        _grow_tree(bins, subset, residuals, weights, depth - 1, learning_rate)
        for subset in (rows[is_left], rows[~is_left])
    )
    return Tree(float(values[split_bin]), feature, left, right)
