"""Test models against NumPy reference solutions and on held-out data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, year

from cyclewatch.indicators import names
from cyclewatch.models import (
    activity_index,
    clusters,
    forecast,
    logistic,
    policy_rule,
    recessions,
    regimes,
)
from cyclewatch.models.convergence import ConvergenceError
from cyclewatch.models.logistic import fit_maximum_likelihood
from cyclewatch.operators.cycles import monthly_spreads
from cyclewatch.operators.resample import monthly_means
from cyclewatch.plans.dashboards import dashboard_monthly
from cyclewatch.schemas import RECESSION_LABELS, SERIES_METADATA
from cyclewatch.sources.scratch import materialize
from tests.building import (
    catalog,
    feed,
    make_df,
    collect_sorted,
    month,
    make_monthly_dashboard,
    observations,
)
from tests.comparing import assert_same_rows


def table(rows):
    """Convert a DataFrame to pandas, casting decimals to floats and sorting by the first two columns."""
    double_casts = {
        name: col(name).cast("double")
        for name, dtype in rows.dtypes
        if dtype.startswith("decimal")
    }
    return (
        rows.withColumns(double_casts)
        .toArrow()
        .to_pandas()
        .sort_values(rows.columns[:2], ignore_index=True)
    )


def area_under_roc(scores, labels):
    positives, negatives = (scores[labels == label].to_numpy() for label in (1, 0))
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def fit_newton_logistic(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(2)
    for _ in range(100):
        p = (1 + np.tanh(design @ weights / 2)) / 2
        weights += np.linalg.solve(design.T * p * (1 - p) @ design, design.T @ (y - p))
    return weights


@pytest.fixture(scope="module")
def dashboard(spark, data_dir):
    return materialize(dashboard_monthly(spark, data_dir), "test")


def test_recession_probabilities_match_maximum_likelihood_fit_on_training_labels(
    inputs,
):
    spreads_df = monthly_spreads(inputs.observations, inputs.catalog)
    scored_df, _ = recessions.predict_recession_from_spread(
        spreads_df, inputs.recessions
    )
    train_labels_df = inputs.recessions.where(year("month_date") < 2020)
    shifted_labels_df = train_labels_df.withColumn(
        "month_date", add_months("month_date", -12)
    )
    scored_pdf = table(scored_df)
    train_pdf = scored_pdf.merge(table(shifted_labels_df).dropna())
    intercept, slope = fit_newton_logistic(
        train_pdf["spread"], train_pdf["in_recession"]
    )
    expected = 1 / (1 + np.exp(-intercept - slope * scored_pdf["spread"]))
    np.testing.assert_allclose(scored_pdf["probability"], expected, atol=1e-5)


@pytest.mark.parametrize("slip", [1e3, 1e10])
def test_logistic_fit_converges_with_extreme_outlier(slip):
    rng = np.random.default_rng(0)
    x = np.append(rng.normal(size=400), slip)
    y = (rng.logistic(size=401) > 1 + 2 * x).astype(int)
    model = fit_maximum_likelihood(make_df("x double, y int", zip(x, y)), "x", "y")
    np.testing.assert_allclose(
        [model.intercept, model.weights["x"]], fit_newton_logistic(x, y), atol=1e-5
    )


@pytest.mark.parametrize(
    "examples", [[], [(1, 0), (2, 0)], [(1, 0), (2, 1)], [(1, 0), (1, 1)]]
)
def test_logistic_fit_without_unique_optimum_returns_valid_probabilities(examples):
    model = fit_maximum_likelihood(make_df("x double, y int", examples), "x", "y")
    scores = collect_sorted(
        make_df("x double", zip([-1e9, 0, 1e9])).select(model.probability().alias("p"))
    )
    assert all(0 <= score <= 1 for score in scores)


def test_recession_nowcast_is_accurate_on_held_out_months_without_leakage(
    dashboard, inputs
):
    scored_df, _ = recessions.nowcast(dashboard, inputs.recessions)
    scored_pdf = table(scored_df)
    auc = area_under_roc(scored_pdf["probability"], scored_pdf["actual"])
    assert auc >= 0.8 and recessions.area_under_roc(scored_df) == pytest.approx(
        auc, abs=0.005
    )

    through_2023 = year("observation_date") <= 2023
    train_labels_df = inputs.recessions.where(year("month_date") < 2022)
    truncated_scored_df, _ = recessions.nowcast(
        dashboard.where(through_2023), train_labels_df
    )
    assert collect_sorted(truncated_scored_df.drop("actual")) == collect_sorted(
        scored_df.where(through_2023).drop("actual")
    )


def test_recession_nowcast_learns_synthetic_signal_and_scores_months_with_missing_features():
    recession_flags = np.tile([0] * 9 + [1] * 3, 9)
    economies = {
        1: {"consumer_sentiment": 80.0 - 20 * recession_flags},
        2: {"housing_starts": [5] * len(recession_flags)},
    }
    labels = [
        (1, month(n, 2015), flag if n % 7 else None)
        for n, flag in enumerate(recession_flags)
    ]
    scored_pdf = table(
        recessions.nowcast(
            make_monthly_dashboard(economies), make_df(RECESSION_LABELS, labels)
        )[0]
    )
    assert len(scored_pdf) == 48 and scored_pdf["probability"].between(0, 1).all()
    assert area_under_roc(scored_pdf["probability"], scored_pdf["actual"]) == 1


def test_forecasts_extrapolate_simple_patterns_and_ignore_held_out_months():
    observations_df = observations(
        2019,
        constant=[5] * 72 + [999],
        line=range(72),
        sparse=[n if n % 2 else None for n in range(72)],
        too_short=[None] * 37 + [1] * 35,
        stopped=[1] * 71,
    )
    forecast_pdf = table(forecast.forecast_months(monthly_means(observations_df)))
    assert forecast_pdf["series_id"].unique().tolist() == ["constant", "line", "sparse"]
    np.testing.assert_allclose(forecast_pdf["forecast"], [5] * 6 + [*range(72, 78)] * 2)
    assert (
        forecast_pdf["forecast"]
        .between(forecast_pdf["lower_bound"], forecast_pdf["upper_bound"])
        .all()
    )
    assert forecast_pdf["actual"].dropna().tolist() == [999]


def test_policy_rules_match_least_squares(dashboard):
    fitted_pdf = table(policy_rule.fit_policy_rules(dashboard)).set_index("economy_id")
    by_economy = (
        table(dashboard)
        .dropna(subset=names(policy_rule.MEASURES))
        .groupby("economy_id")
    )
    assert fitted_pdf["n_months"].to_dict() == {
        key: n for key, n in by_economy.size().items() if n >= 24
    }
    for economy_id, row in fitted_pdf.dropna().iterrows():
        rate, *predictors = (
            by_economy.get_group(economy_id)[names(policy_rule.MEASURES)].to_numpy().T
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(
            np.column_stack([np.ones(len(rate)), *predictors]), rate
        )
        r_squared = 1 - rss / rate.var() / len(rate)
        np.testing.assert_allclose(row.iloc[1:], [*coefficients, r_squared], atol=1e-9)


def test_degenerate_policy_rules():
    x, z = np.random.default_rng(0).normal(size=(2, 24)).round(4)
    perturbed = 3 * x + np.eye(24)[0] / 10_000
    collinear = (x, x, 0.1 + 3 * x)
    constant_input = (x, [0.1] * 24, z)
    constant_rate = ([0.3] * 24, x, z)
    nearly_collinear = (1 + x + 2 * perturbed, x, perturbed)
    too_short = (x[1:], x, z)
    cases = [collinear, constant_input, constant_rate, nearly_collinear, too_short]
    columns = names(policy_rule.MEASURES)
    dashboard_df = make_monthly_dashboard(
        {n: dict(zip(columns, case)) for n, case in enumerate(cases)}
    )
    assert [
        row[2:] for row in collect_sorted(policy_rule.fit_policy_rules(dashboard_df))
    ] == [
        (None, None, None, None),
        (None, None, None, None),
        (pytest.approx(0.3), 0, 0, None),
        pytest.approx((1, 1, 2, 1), abs=1e-7),
    ]


def test_clusters_converge_and_are_independent_of_partitioning(many_tasks):
    features = np.random.default_rng(0).normal(size=(300, 4)) * [1, 50, 0, 3]
    measures = names(clusters.FEATURES.values())
    dashboard_df = make_monthly_dashboard(
        {n: dict(zip(measures, row[:, None])) for n, row in enumerate(features)}
    )
    clustered_df = clusters.cluster_economies(dashboard_df)
    assert_same_rows(
        clustered_df,
        clusters.cluster_economies(dashboard_df.repartition(3, "economy_id")),
    )

    clustered_pdf = table(clustered_df)
    means = clustered_pdf[list(clusters.FEATURES)]
    points = ((means - means.mean()) / means.std()).fillna(0)
    centroids = points.groupby(clustered_pdf["cluster"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert clustered_pdf["cluster"].unique().tolist() == [1, 2, 3, 4]
    np.testing.assert_allclose(
        clustered_pdf["distance"],
        distances[clustered_pdf.index, clustered_pdf["cluster"] - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) + 1 == clustered_pdf["cluster"]).mean() >= 0.99


def test_cluster_count_does_not_exceed_distinct_points():
    levels = {1: [0.1] * 3, 2: [7], 3: [0.1], 4: [7], 5: [0.05, 0.15]}
    measures = names(clusters.FEATURES.values())
    dashboard_df = make_monthly_dashboard(
        {n: dict.fromkeys(measures, values) for n, values in levels.items()}
    )
    assert collect_sorted(clusters.cluster_economies(dashboard_df), "cluster") == [
        1,
        2,
        1,
        2,
        1,
    ]


def test_activity_index_matches_first_principal_component(dashboard):
    columns = names(activity_index.MEASURES)
    zero_variance_df = make_monthly_dashboard(
        {-1: dict.fromkeys(columns, range(30)) | {columns[0]: [0.1] * 30}}
    )
    index_df, weights = activity_index.fit_activity_index(
        dashboard.unionByName(zero_variance_df)
    )
    by_economy = table(dashboard).dropna(subset=columns).groupby("economy_id")
    eligible_pdf = by_economy.filter(
        lambda group: len(group) >= 24 and group[columns].nunique().min() > 1
    )
    z_scores = eligible_pdf.groupby("economy_id")[columns].transform(
        lambda s: (s - s.mean()) / s.std()
    )
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
    first_component = components[0] * np.sign(components[0, 1])
    index_pdf = table(index_df)
    np.testing.assert_allclose(list(weights.values()), first_component)
    np.testing.assert_allclose(
        index_pdf["activity_index"], z_scores @ first_component, atol=1e-9
    )
    np.testing.assert_allclose(
        index_pdf["explained_share"],
        singular_values[0] ** 2 / (singular_values**2).sum(),
    )


def test_regime_probabilities_match_sum_over_all_paths():
    model = regimes.RegimeModel.initial()
    features = np.random.default_rng(0).normal(size=(4, len(regimes.MEASURES)))
    features[2], features[0, 1] = np.nan, np.nan

    def make_economy(months):
        return {
            "month": np.array(months),
            **dict(zip(names(regimes.MEASURES), features[[0, 1, 3]].T)),
        }

    posterior, _ = model.smooth(
        pd.DataFrame([make_economy([0, 1, 3]), make_economy([0, 5, 9])])
    )
    expected = np.zeros((4, 3))
    for path in map(list, product(range(3), repeat=4)):
        path_prior = (
            model.start[path[0]] * model.transitions[path[:-1], path[1:]].prod()
        )
        expected[range(4), path] += path_prior * np.exp(
            -np.nansum((features - model.means[path]) ** 2) / 2
        )
    np.testing.assert_allclose(posterior[:4, 0], expected / expected[0].sum())
    assert not posterior[4:, 0].any()


def test_fitted_regimes_are_persistent_and_detect_recessions_without_labels(
    dashboard, inputs
):
    regimes_df, model = regimes.fit_regimes(dashboard)
    regimes_pdf = table(regimes_df)
    assert (
        len(regimes_pdf) == dashboard.count()
        and model.transitions.diagonal().min() > 0.85
    )
    np.testing.assert_allclose(regimes_pdf.filter(like="p_").sum(axis=1), 1)
    labelled_pdf = regimes_pdf.merge(
        table(inputs.recessions).rename(columns={"month_date": "observation_date"})
    )
    assert (
        area_under_roc(labelled_pdf["p_contraction"], labelled_pdf["in_recession"])
        > 0.8
    )


def test_recovers_synthetic_regimes_with_missing_features_and_months():
    rng = np.random.default_rng(0)
    states = np.repeat([1, 0, 1, 2, 1, 0, 2], 12)

    def sample_readings():
        return 5 * states + rng.normal(size=len(states))

    economies = {
        n: {
            "industrial_prod_yoy": sample_readings(),
            "consumer_sentiment": sample_readings(),
        }
        for n in range(4)
    }
    economies[4] = {
        "industrial_prod_yoy": 1e5 + sample_readings(),
        "consumer_sentiment": [70] * len(states),
    }
    dashboard_df = make_monthly_dashboard(economies).where(
        F.month("observation_date") != 6
    )
    regimes_pdf = table(regimes.fit_regimes(dashboard_df)[0])
    expected = [
        regimes.REGIMES[states[12 * (day.year - 2015)]]
        for day in regimes_pdf["observation_date"]
    ]
    assert (
        len(regimes_pdf) == 5 * 7 * 11
        and (regimes_pdf["regime"] == expected).mean() > 0.98
    )


def test_fits_raise_convergence_error_at_iteration_limit(dashboard, monkeypatch):
    train_df = make_df("x double, y int", [(1, 0), (2, 1), (3, 0), (4, 1), (5, 1)])
    for module in (logistic, regimes, clusters):
        monkeypatch.setattr(module, "MAX_STEPS", 1)
    monkeypatch.setattr(clusters, "UNSETTLED_SHARE", -1)
    for fit in (
        lambda: fit_maximum_likelihood(train_df, "x", "y"),
        lambda: logistic.fit_penalised(train_df, ["x"], "y", 0.001),
        lambda: regimes.fit_regimes(dashboard),
        lambda: clusters.cluster_economies(dashboard),
    ):
        with pytest.raises(ConvergenceError):
            fit()
