"""Composite index of economic activity: the first principal component of five measures."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, zeroifnull

from cyclewatch.functions.statistics import standardise, subtract_group_min
from cyclewatch.indicators import (
    GDP_GROWTH,
    INDUSTRIAL_PRODUCTION,
    RETAIL_SALES,
    SENTIMENT,
    UNEMPLOYMENT,
    names,
)
from cyclewatch.operators.align import ECONOMY_DATE_KEY
from cyclewatch.sources.scratch import materialize

MEASURES = (GDP_GROWTH, INDUSTRIAL_PRODUCTION, RETAIL_SALES, SENTIMENT, UNEMPLOYMENT)
MIN_MONTHS = 24


def fit_activity_index(
    dashboard: DataFrame, min_months: int = MIN_MONTHS
) -> tuple[DataFrame, dict[str, float]]:
    """Return the index for each month with all five measures, and the PCA weights pooled across economies.

    Measures are standardised within each economy, so economies with a constant measure are excluded.
    The weights have unit norm, with industrial production positive. Only a 5 x 5 matrix is collected.
    """
    columns = names(MEASURES)
    economy_window = Window.partitionBy("economy_id")
    z_scores = materialize(
        dashboard.select(*ECONOMY_DATE_KEY, *columns)
        .dropna()
        .withColumns(
            {name: subtract_group_min(name, economy_window) for name in columns}
        )
        .withColumns({name: standardise(name, economy_window) for name in columns})
        .withColumn("n_months", count("*").over(economy_window))
        .filter(col("n_months") >= min_months)
        .dropna(),
        "scores",
    )
    cross_products = (
        zeroifnull(F.sum(col(a) * col(b))) for a, b in product(columns, repeat=2)
    )
    eigenvalues, components = np.linalg.eigh(
        np.reshape(z_scores.agg(*cross_products).first(), (len(columns), -1))
    )
    first_component = components[:, -1] * np.copysign(
        1, components[MEASURES.index(INDUSTRIAL_PRODUCTION), -1]
    )
    weights = dict(zip(columns, first_component.tolist()))
    index = z_scores.select(
        *ECONOMY_DATE_KEY,
        sum(col(name) * weight for name, weight in weights.items()).alias(
            "activity_index"
        ),
        try_divide(lit(eigenvalues[-1]), lit(eigenvalues.sum())).alias(
            "explained_share"
        ),
    )
    return index, weights
