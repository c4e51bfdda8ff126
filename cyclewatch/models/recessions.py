"""Logistic regression models for recession, trained on data pooled across all economies."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, avg, col, stddev, try_divide, zeroifnull

from cyclewatch.functions.statistics import clip
from cyclewatch.functions.windows import date_ordered_window, cumulative_window
from cyclewatch.indicators import DASHBOARD_MEASURES
from cyclewatch.models.logistic import (
    LogisticModel,
    fit_maximum_likelihood,
    fit_penalised,
)
from cyclewatch.operators.align import ECONOMY_DATE_KEY
from cyclewatch.operators.cycles import get_known_outcomes
from cyclewatch.sources.scratch import materialize

WARNING_MONTHS = 12
WARNING_TRAINED_BEFORE = date(2020, 1, 1)
NOWCAST_TRAINED_BEFORE = date(2022, 1, 1)
NOWCAST_PENALTY = 0.01
RECENT_MONTHS = 6


def predict_recession_from_spread(
    spreads: DataFrame,
    recessions: DataFrame,
    training_cutoff: date = WARNING_TRAINED_BEFORE,
) -> tuple[DataFrame, LogisticModel]:
    """Score each monthly spread with the probability of recession twelve months later.

    Only outcomes dated before `training_cutoff` are used for training.
    """
    spreads = materialize(spreads, "spreads")
    outcomes = get_known_outcomes(recessions).filter(
        col("outcome_date") < training_cutoff
    )
    features_df = spreads.withColumn(
        "outcome_date", add_months("month_date", WARNING_MONTHS)
    )
    train_df = features_df.join(outcomes, ["economy_id", "outcome_date"]).select(
        "spread", "in_recession"
    )
    model = fit_maximum_likelihood(
        materialize(train_df, "examples"), "spread", "in_recession"
    )
    return spreads.withColumn("probability", model.probability()), model


def _build_nowcast_features(dashboard: DataFrame) -> DataFrame:
    """Compute clipped z-scores of each measure against its economy's expanding and rolling means.

    Both use the expanding standard deviation, which makes economies comparable without look-ahead
    bias. Missing scores are imputed as zero.
    """
    expanding_window = cumulative_window(date_ordered_window("economy_id"))
    rolling_window = date_ordered_window("economy_id").rowsBetween(1 - RECENT_MONTHS, 0)
    feature_cols = []
    for measure in DASHBOARD_MEASURES:
        value = col(measure.name).cast("double")
        for suffix, window in (("level", expanding_window), ("turn", rolling_window)):
            z_score = try_divide(
                value - avg(value).over(window), stddev(value).over(expanding_window)
            )
            feature_cols.append(zeroifnull(z_score).alias(f"{measure.name}_{suffix}"))
    features_df = dashboard.select(*ECONOMY_DATE_KEY, *feature_cols)
    return features_df.withColumns(
        {name: clip(col(name)) for name in features_df.columns[2:]}
    )


def nowcast(
    dashboard: DataFrame,
    recessions: DataFrame,
    training_cutoff: date = NOWCAST_TRAINED_BEFORE,
) -> tuple[DataFrame, LogisticModel]:
    """Train on the months before `training_cutoff` and predict recession probability for the rest."""
    features_df = _build_nowcast_features(dashboard)
    labels_df = recessions.select("economy_id", "month_date", "in_recession").toDF(
        *ECONOMY_DATE_KEY, "actual"
    )
    dataset = materialize(
        features_df.join(labels_df, ECONOMY_DATE_KEY, "left"), "symptoms"
    )
    is_before_cutoff = col("observation_date") < training_cutoff
    train_df = dataset.filter(is_before_cutoff & col("actual").isin(0, 1))
    model = fit_penalised(train_df, features_df.columns[2:], "actual", NOWCAST_PENALTY)
    predictions = dataset.filter(~is_before_cutoff).withColumn(
        "probability", model.probability()
    )
    return predictions.select(*ECONOMY_DATE_KEY, "probability", "actual"), model


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of `probability` over the rows whose `actual` label is 0 or 1."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="actual"
    )
    return evaluator.evaluate(predictions.filter(col("actual").isin(0, 1)))
