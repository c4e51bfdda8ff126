"""Logistic regression on DataFrames."""

import math
from collections.abc import Sequence
from itertools import permutations
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

from cyclewatch.models.convergence import ConvergenceError

MAX_STEPS = 1000
NEWTON_TOLERANCE = 1e-6


class LogisticModel(NamedTuple):
    """A fitted logistic regression: an intercept and a weight for each feature column."""

    intercept: float
    weights: dict[str, float]

    def log_odds(self) -> Column:
        """Return the linear predictor."""
        terms = (
            col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        return 1 / (1 + exp(-self.log_odds()))


def _fit_base_rate(
    class_counts: dict[int, int], feature_cols: Sequence[str]
) -> LogisticModel:
    odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    return LogisticModel(math.log(odds), dict.fromkeys(feature_cols, 0.0))


def fit_penalised(
    rows: DataFrame, feature_cols: Sequence[str], label: str, penalty: float
) -> LogisticModel:
    """Fit an L2-regularised model with MLlib, falling back to the base rate if either class is missing.

    Coefficients are rounded to four decimal places. Further digits depend on task completion order, and
    would make scores differ between runs.
    """
    class_counts = dict(rows.groupBy(label).count().collect())
    if len(class_counts) < 2:
        return _fit_base_rate(class_counts, feature_cols)
    features = array_to_vector(array(*feature_cols).cast("array<double>"))
    training_df = rows.select(features.alias("features"), col(label).alias("label"))
    model = LogisticRegression(regParam=penalty, maxIter=MAX_STEPS).fit(training_df)
    if model.summary.totalIterations >= MAX_STEPS:
        raise ConvergenceError("penalised logistic regression", MAX_STEPS)
    weights = model.coefficients.toArray().round(4).tolist()
    return LogisticModel(round(model.intercept, 4), dict(zip(feature_cols, weights)))


def _newton_step(
    rows: DataFrame, feature_col: str, label: str, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log loss and the Newton step at `params` (intercept, slope) in a single aggregation."""
    x = col(feature_col).cast("double")
    sign = 2 * col(label) - 1
    margin = (
        LogisticModel(float(params[0]), {feature_col: float(params[1])}).log_odds()
        * sign
    )
    error_prob = 1 / (1 + exp(margin))
    residual = sign * error_prob
    curvature = error_prob * (1 - error_prob)
    loss = greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    total_loss, g0, g1, h0, h1, h2 = rows.agg(
        *map(
            F.sum,
            (loss, residual, residual * x, curvature, curvature * x, curvature * x * x),
        )
    ).first()
    return total_loss, np.linalg.solve([[h0, h1], [h1, h2]], [g0, g1])


def fit_maximum_likelihood(
    rows: DataFrame, feature_col: str, label: str
) -> LogisticModel:
    """Fit one feature by maximum likelihood, falling back to a penalised fit if there is no finite maximum.

    Uses Newton's method with step halving, because MLlib's optimiser stalls far from the maximum
    when a single feature value is extremely large.
    """
    class_ranges = (
        rows.groupBy(label)
        .agg(F.min(feature_col).alias("low"), F.max(feature_col).alias("high"))
        .collect()
    )
    classes_overlap = len(class_ranges) == 2 and all(
        a.low < b.high for a, b in permutations(class_ranges)
    )
    if not classes_overlap:
        return fit_penalised(rows, [feature_col], label, penalty=0.001)

    feature_scale = np.array(
        [1, max(max(-c.low, c.high) for c in class_ranges)], dtype=float
    )
    best_params = np.zeros(2)
    step = np.zeros(2)
    best_loss = math.inf
    for _ in range(MAX_STEPS):
        loss, next_step = _newton_step(rows, feature_col, label, best_params + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        best_params = best_params + step
        best_loss = loss
        step = next_step
        if (
            np.abs(step) <= NEWTON_TOLERANCE * (1 / feature_scale + np.abs(best_params))
        ).all():
            intercept, slope = (best_params + step).tolist()
            return LogisticModel(intercept, {feature_col: slope})
    raise ConvergenceError("logistic regression", MAX_STEPS)
