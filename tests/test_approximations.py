"""Tests that approximate jobs stay within their error bounds of the exact results."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, year

from cyclewatch.operators import neighbors
from cyclewatch.operators.sketches import QUANTILES, feed_coverage
from cyclewatch.plans import comparisons
from cyclewatch.plans.series import resample_monthly
from cyclewatch.schemas import MEAN
from tests.awkward import write_edge_case_inputs
from tests.building import feed, collect_sorted, month
from tests.comparing import query


@pytest.fixture(scope="module", params=["awkward", "large"])
def folder(request, data_root, tmp_path_factory):
    """Return an input directory: small groups with ties and extremes, or enough rows to force sketch compression."""
    if request.param == "awkward":
        return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def pooled(folder):
    sql = """
        SELECT indicator, year(observation_date) AS year, value::DOUBLE AS value
        FROM observations JOIN series_catalog USING (series_id)
    """
    return query(folder, sql).to_pandas().dropna()


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, folder, pooled
):
    estimates = comparisons.approx_indicator_quantiles(spark, folder).collect()
    groups = pooled.groupby(["indicator", "year"])["value"]
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group((row.indicator, row.year)).to_numpy()
        assert row.n_values == len(values)
        for name, probability in QUANTILES.items():
            estimate = float(row[name])
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= probability
                <= (values <= estimate).mean() + 0.005
            )


def test_pooled_percentiles_are_monotonic_and_within_tolerance(spark, folder, pooled):
    percentiles_df = comparisons.approx_pooled_percentile(spark, folder)
    percentiles_pdf = (
        percentiles_df.withColumn("value", col("value").cast("double"))
        .toArrow()
        .to_pandas()
    )
    assert len(percentiles_pdf) == len(pooled)
    for _, group in percentiles_pdf.sort_values("value").groupby("indicator"):
        lower_bound = (group["value"].rank(method="min") - 1) / len(group) * 100
        upper_bound = group["value"].rank(method="max") / len(group) * 100
        assert (
            group["pooled_percentile"]
            .between(lower_bound - 0.3, upper_bound + 0.3)
            .all()
        )
        assert group["pooled_percentile"].is_monotonic_increasing
        assert group.groupby("value")["pooled_percentile"].nunique().eq(1).all()


def check_neighbors(monthly_df):
    actual_pdf = (
        neighbors.find_similar_series(monthly_df)
        .toArrow()
        .to_pandas()
        .sort_values(["series_id", "position"])
    )
    recent_df = monthly_df.where(year("month_date").between(2022, 2024))
    means_pdf = (
        recent_df.withColumn("value", col("value").cast("double")).toArrow().to_pandas()
    )
    wide_pdf = means_pdf.pivot(
        index="series_id", columns="month_date", values="value"
    ).dropna()
    wide_pdf = wide_pdf[wide_pdf.nunique(axis=1) > 1]
    exact_correlations = np.corrcoef(wide_pdf)
    np.fill_diagonal(exact_correlations, -np.inf)
    k = min(5, len(wide_pdf) - 1)

    assert actual_pdf["series_id"].to_list() == wide_pdf.index.repeat(k).to_list()
    assert not actual_pdf.duplicated(["series_id", "neighbor_id"]).any()
    pair_indices = tuple(
        wide_pdf.index.get_indexer(actual_pdf[column])
        for column in ("series_id", "neighbor_id")
    )
    np.testing.assert_allclose(
        actual_pdf["correlation"], exact_correlations[pair_indices], rtol=0, atol=1e-9
    )
    correlations = actual_pdf["correlation"].to_numpy().reshape(-1, k)
    assert (np.diff(correlations) <= 0).all()
    correlation_gap = np.sort(exact_correlations)[:, -k:].mean(
        axis=1
    ) - correlations.mean(axis=1)
    assert (correlation_gap <= 0.02).mean() >= 0.9


def test_neighbor_accuracy_on_stored_series(spark, folder):
    check_neighbors(resample_monthly(spark, folder))


def make_monthly_df(spark, series_values):
    wide_pdf = pd.DataFrame(
        series_values.round(4), columns=[month(n, 2022) for n in range(36)]
    )
    long_pdf = wide_pdf.assign(series_id=wide_pdf.index.astype(str)).melt(
        "series_id", var_name="month_date"
    )
    return spark.createDataFrame(pa.table(long_pdf)).withColumn(
        "value", col("value").cast(MEAN)
    )


@pytest.mark.parametrize("unrelated, copies", [(3, 0), (3000, 1500)])
def test_neighbor_accuracy_on_random_and_duplicate_series(spark, unrelated, copies):
    series_values = np.random.default_rng(0).normal(size=(unrelated, 36))
    check_neighbors(
        make_monthly_df(spark, np.vstack([series_values, series_values[[0] * copies]]))
    )


def test_comparisons_per_series_scale_sublinearly(spark, monkeypatch, caplog):
    monkeypatch.setattr(neighbors, "CELL_SERIES", 64)
    rng = np.random.default_rng(0)
    for n_blocs in (30, 300):
        cycles = rng.normal(size=(n_blocs, 36)).repeat(30, axis=0)
        with caplog.at_level("INFO", "cyclewatch"):
            check_neighbors(
                make_monthly_df(
                    spark, (cycles + rng.normal(size=cycles.shape) / 2).cumsum(axis=1)
                )
            )
    small_run_comparisons, large_run_comparisons = (
        int(count) for count in re.findall(r"(\d+) comparisons per series", caplog.text)
    )
    assert (
        large_run_comparisons < 9000 / 8
        and large_run_comparisons < 5 * small_run_comparisons
    )


def test_empty_feed_returns_overall_coverage_row():
    assert collect_sorted(feed_coverage(feed((None, "2020-01-01", "1")))) == [
        ("all", None, 0, 0, 0)
    ]
