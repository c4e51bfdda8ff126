"""Unsupervised detection of persistent business-cycle regimes with a hidden Markov model.

All economies share the same regimes and transition probabilities. Each Baum-Welch iteration runs
forward-backward smoothing for every economy on the executors and sums a few dozen expected counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, posexplode, sort_array, struct

from cyclewatch.functions.dates import month_number
from cyclewatch.functions.statistics import clip, standardise, subtract_group_min
from cyclewatch.indicators import (
    JOBLESS_CLAIMS,
    INDUSTRIAL_PRODUCTION,
    RETAIL_SALES,
    SENTIMENT,
    UNEMPLOYMENT,
    names,
)
from cyclewatch.models.convergence import ConvergenceError
from cyclewatch.operators.align import ECONOMY_DATE_KEY
from cyclewatch.sources.scratch import materialize

# Whether each measure is procyclical (1) or countercyclical (-1). Only used to initialise and label the regimes.
DIRECTIONS = {
    INDUSTRIAL_PRODUCTION: 1,
    RETAIL_SALES: 1,
    SENTIMENT: 1,
    JOBLESS_CLAIMS: -1,
    UNEMPLOYMENT: -1,
}
MEASURES = tuple(DIRECTIONS)
REGIMES = ("contraction", "steady", "expansion")

# The fit has converged when an iteration improves the log-likelihood per month by less than this.
TOLERANCE = 1e-4
MAX_STEPS = 1000

_SIGNS = np.array(list(DIRECTIONS.values()))
_MONTHS_PER_PANEL = 200_000


class ExpectedCounts(NamedTuple):
    """Sufficient statistics, additive across economies. The last three fields are per regime and measure."""

    log_likelihood: np.ndarray
    starts: np.ndarray
    moves: np.ndarray
    weights: np.ndarray
    sums: np.ndarray
    squares: np.ndarray


class RegimeModel(NamedTuple):
    """HMM parameters: initial and transition probabilities, and Gaussian emissions for each regime."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def initial(cls) -> "RegimeModel":
        """Initialise with high self-transition probabilities and means evenly spaced from contraction to expansion."""
        n = len(REGIMES)
        means = np.outer(np.linspace(-1, 1, n), _SIGNS)
        return cls(
            np.full(n, 1 / n), 0.85 * np.eye(n) + 0.15 / n, means, np.ones_like(means)
        )

    @classmethod
    def estimate(cls, counts: ExpectedCounts) -> "RegimeModel":
        """Estimate parameters from expected counts (M-step), ordering regimes from contraction to expansion.

        One pseudo-observation per regime keeps probabilities and variances above zero.
        """
        start_counts, transition_counts, weights, sums, squares = (
            c.reshape(len(REGIMES), -1) for c in counts[1:]
        )
        means = sums / (weights + 1)
        variances = (squares + 1) / (weights + 1) - means**2
        order = np.argsort(means @ _SIGNS)
        start_counts = start_counts[order, 0] + 1
        transition_counts = transition_counts[np.ix_(order, order)] + 1
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        return cls(
            start_counts / start_counts.sum(),
            transitions,
            means[order],
            variances[order],
        )

    def smooth(self, economies: pd.DataFrame) -> tuple[np.ndarray, ExpectedCounts]:
        """Run vectorised forward-backward, returning posteriors by month and economy plus expected counts."""
        lengths = np.array([months[-1] + 1 for months in economies["month"]])
        panel = np.full((lengths.max(), len(economies), len(MEASURES)), np.nan)
        month_idx = np.concatenate(economies["month"].to_list())
        economy_idx = np.repeat(np.arange(len(economies)), economies["month"].map(len))
        for measure_idx, name in enumerate(names(MEASURES)):
            panel[month_idx, economy_idx, measure_idx] = np.concatenate(
                economies[name].to_list()
            )
        observed_mask = np.isfinite(panel).astype(float)
        x = np.nan_to_num(panel)

        constants = self.means**2 / self.variances + np.log(2 * np.pi * self.variances)
        quadratic_terms = (
            x**2 @ (1 / self.variances).T - 2 * x @ (self.means / self.variances).T
        )
        likelihood = (
            np.exp(-(quadratic_terms + observed_mask @ constants.T) / 2) + 1e-300
        )

        forward = np.empty_like(likelihood)
        scales = np.empty((*likelihood.shape[:2], 1))
        for t in range(len(panel)):
            joint = (
                forward[t - 1] @ self.transitions if t else self.start
            ) * likelihood[t]
            scales[t] = joint.sum(axis=1, keepdims=True)
            forward[t] = joint / scales[t]
        backward = np.ones_like(forward)
        scaled_likelihood = likelihood / scales
        for t in reversed(range(1, len(panel))):
            backward[t - 1] = (scaled_likelihood[t] * backward[t]) @ self.transitions.T

        backward *= (np.arange(len(panel))[:, None] < lengths)[..., None]
        posterior = forward * backward

        def sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.tensordot(left, right, axes=([0, 1], [0, 1]))

        transition_counts = self.transitions * sum_outer_products(
            forward[:-1], (scaled_likelihood * backward)[1:]
        )
        moments = (
            sum_outer_products(posterior, power) for power in (observed_mask, x, x**2)
        )
        return posterior, ExpectedCounts(
            np.log(scales).sum(), posterior[0].sum(axis=0), transition_counts, *moments
        )


def _build_sequences(dashboard: DataFrame) -> DataFrame:
    """Build one row per economy, with arrays of its months and standardised measures."""
    economy_window = Window.partitionBy("economy_id")
    measure_names = names(MEASURES)
    # Unemployment lags the cycle, but its rise over the past year does not.
    trailing_year_window = economy_window.orderBy("month").rangeBetween(-11, 0)
    unemployment_rise = col(UNEMPLOYMENT.name) - avg(UNEMPLOYMENT.name).over(
        trailing_year_window
    )
    fields = ["month", "observation_date", *measure_names]
    return (
        dashboard.withColumn("month", month_number("observation_date"))
        .withColumn(UNEMPLOYMENT.name, unemployment_rise)
        .withColumns(
            {name: subtract_group_min(name, economy_window) for name in measure_names}
        )
        .withColumns(
            {name: standardise(name, economy_window) for name in measure_names}
        )
        .withColumn("month", col("month") - F.min("month").over(economy_window))
        .withColumns({name: clip(col(name)) for name in measure_names})
        .groupBy("economy_id")
        .agg(sort_array(collect_list(struct(*fields))).alias("rows"))
        .select("economy_id", *(f"rows.{field}" for field in fields))
    )


def _split_into_panels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split batches to bound memory usage when each economy's sequence is padded to the longest one."""
    for batch in batches:
        chunk_size = max(
            1, _MONTHS_PER_PANEL // max(months[-1] + 1 for months in batch["month"])
        )
        yield from (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        )


def _compute_expected_counts(
    sequences: DataFrame, model: RegimeModel
) -> ExpectedCounts:
    def compute_partial_counts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for economies in _split_into_panels(batches):
            flat_counts = [np.ravel(stat) for stat in model.smooth(economies)[1]]
            yield pd.DataFrame({"part": ExpectedCounts._fields, "cells": flat_counts})

    partial_counts = sequences.mapInPandas(
        compute_partial_counts, "part string, cells array<double>"
    )
    totals = (
        partial_counts.select("part", posexplode("cells"))
        .groupBy("part", "pos")
        .sum("col")
        .collect()
    )
    return ExpectedCounts(
        *(
            np.array([n for name, _, n in sorted(totals) if name == f])
            for f in ExpectedCounts._fields
        )
    )


def _fit(sequences: DataFrame) -> RegimeModel:
    model = RegimeModel.initial()
    prev_log_likelihood = -np.inf
    if sequences.isEmpty():
        return model
    for _ in range(MAX_STEPS):
        counts = _compute_expected_counts(sequences, model)
        model = RegimeModel.estimate(counts)
        mean_log_likelihood = counts.log_likelihood.sum() / (
            counts.starts.sum() + counts.moves.sum()
        )
        if mean_log_likelihood - prev_log_likelihood < TOLERANCE:
            return model
        prev_log_likelihood = mean_log_likelihood
    raise ConvergenceError("regime model", MAX_STEPS)


def fit_regimes(dashboard: DataFrame) -> tuple[DataFrame, RegimeModel]:
    """Fit the model and return each month's most likely `regime` and posterior probabilities.

    Posteriors are conditioned on the economy's full history. `expected_months` is the expected
    duration of the most likely regime. Missing measures and months do not contribute to the likelihood.
    """
    sequences = materialize(_build_sequences(dashboard), "sequences")
    model = _fit(sequences.drop("observation_date"))
    probability_cols = [f"p_{regime}" for regime in REGIMES]

    def predict_regimes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for economies in _split_into_panels(batches):
            keys = economies[[*ECONOMY_DATE_KEY, "month"]].reset_index(drop=True)
            predictions = keys.explode(["observation_date", "month"])
            posterior = model.smooth(economies)[0][
                predictions.pop("month").astype(int), predictions.index
            ]
            predictions["regime"] = np.array(REGIMES)[posterior.argmax(axis=1)]
            predictions[probability_cols] = posterior.clip(0, 1)
            predictions["expected_months"] = 1 / (
                1 - model.transitions.diagonal()[posterior.argmax(axis=1)]
            )
            yield predictions

    numeric_fields = ", ".join(
        f"{name} double" for name in (*probability_cols, "expected_months")
    )
    schema = (
        f"economy_id bigint, observation_date date, regime string, {numeric_fields}"
    )
    return sequences.mapInPandas(predict_regimes, schema), model
