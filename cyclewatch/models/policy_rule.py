"""Estimate how each economy's policy rate responds to inflation and unemployment."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_r2, regr_slope, struct, when

from cyclewatch.functions.statistics import subtract_group_min
from cyclewatch.indicators import INFLATION, POLICY_RATE, UNEMPLOYMENT, names

MEASURES = (POLICY_RATE, INFLATION, UNEMPLOYMENT)
MIN_MONTHS = 24


def _is_non_collinear(window: WindowSpec) -> Column:
    """Check, using exact arithmetic, whether a row's predictors lie off the line through the min and max points."""
    # Inflation has at most six integer digits, and the narrower decimal type keeps the products exact.
    point = struct(
        col("inflation").cast("decimal(14,8)").alias("x"), col("slack").alias("y")
    )
    low = F.min(point).over(window)
    high = F.max(point).over(window)
    return (point.x - low.x) * (high.y - low.y) != (point.y - low.y) * (high.x - low.x)


def fit_policy_rules(dashboard: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Fit an OLS regression per economy, returning null coefficients if the solution is not unique.

    The rate and unemployment are each regressed on inflation, then the rate residuals are regressed
    on the unemployment residuals. This stays accurate when the normal equations are nearly singular.
    """
    economy_window = Window.partitionBy("economy_id")
    regression_stats = (
        dashboard.select("economy_id", *names(MEASURES))
        .toDF("economy_id", "rate", "inflation", "slack")
        .dropna()
        .withColumns(
            {
                "y": subtract_group_min("rate", economy_window),
                "x": subtract_group_min("inflation", economy_window),
                "z": subtract_group_min("slack", economy_window),
                "off_line": _is_non_collinear(economy_window),
            }
        )
        .withColumns(
            {f"{v}_on_x": regr_slope(v, "x").over(economy_window) for v in "yz"}
        )
        .withColumns({f"{v}_rest": col(v) - col(f"{v}_on_x") * col("x") for v in "yz"})
        .groupBy("economy_id")
        .agg(
            count("*").alias("n_months"),
            F.max("off_line").alias("unique"),
            (F.min("rate") < F.max("rate")).alias("rate_moves"),
            F.max("y_on_x").alias("y_on_x"),
            F.max("z_on_x").alias("z_on_x"),
            *(
                avg(col(name).cast("double")).alias(name)
                for name in ("rate", "inflation", "slack")
            ),
            regr_slope("y_rest", "z_rest").alias("y_on_z"),
            (regr_r2("y", "x") + regr_r2("y", "z_rest")).alias("explained"),
        )
    )
    unemployment_coef = when(col("unique"), col("y_on_z"))
    inflation_coef = col("y_on_x") - unemployment_coef * col("z_on_x")
    intercept = (
        col("rate")
        - inflation_coef * col("inflation")
        - unemployment_coef * col("slack")
    )
    return regression_stats.filter(col("n_months") >= min_months).select(
        "economy_id",
        "n_months",
        intercept.alias("intercept"),
        inflation_coef.alias("inflation_coef"),
        unemployment_coef.alias("unemployment_coef"),
        when(col("unique") & col("rate_moves"), col("explained")).alias("r_squared"),
    )
