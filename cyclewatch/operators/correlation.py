"""Rolling and lead-lag correlations between the measures of an economy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from cyclewatch.functions.dates import month_number
from cyclewatch.functions.statistics import (
    split_decimal,
    paired_offsets,
    pearson,
    array_pearson,
)
from cyclewatch.indicators import (
    GDP_GROWTH,
    INDUSTRIAL_PRODUCTION,
    YIELD_SPREAD,
    UNEMPLOYMENT,
    Measure,
)
from cyclewatch.operators.align import ECONOMY_DATE_KEY
from cyclewatch.operators.reports import RELATIONSHIPS, Relationship

ROLLING_MONTHS = 36
MIN_ROLLING_MONTHS = 12
MAX_LEAD_MONTHS = 24
LEAD_TARGET_MEASURES = (GDP_GROWTH, INDUSTRIAL_PRODUCTION, UNEMPLOYMENT)


def _trailing_months_window(months: int) -> WindowSpec:
    """Return a window over the current and `months` preceding calendar months. Requires a numeric `month` column."""
    return Window.partitionBy("economy_id").orderBy("month").rangeBetween(-months, 0)


def rolling(
    dashboard: DataFrame,
    months: int = ROLLING_MONTHS,
    min_months: int = MIN_ROLLING_MONTHS,
) -> DataFrame:
    """Compute the correlation of each pair in `RELATIONSHIPS` over trailing calendar months.

    The correlation is null when fewer than `min_months` months have both values.
    """
    window = _trailing_months_window(months - 1)

    def collect_points(pair: Relationship) -> Column:
        x, y = pair.x.name, pair.y.name
        point = when(
            isnotnull(x) & isnotnull(y), concat(split_decimal(x), split_decimal(y))
        )
        return struct(
            lit(pair.name).alias("relationship"),
            collect_list(point).over(window).alias("points"),
        )

    n_months = size("points").cast("long")
    correlation = when(n_months >= min_months, array_pearson(col("points")))
    return (
        dashboard.withColumn("month", month_number("observation_date"))
        .withColumn("spans", array(*map(collect_points, RELATIONSHIPS)))
        .select(*ECONOMY_DATE_KEY, inline("spans"))
        .select(
            *ECONOMY_DATE_KEY,
            "relationship",
            n_months.alias("n_months"),
            correlation.alias("correlation"),
        )
    )


def lead_lag(
    dashboard: DataFrame,
    leader: Measure = YIELD_SPREAD,
    targets: Sequence[Measure] = LEAD_TARGET_MEASURES,
    max_lead: int = MAX_LEAD_MONTHS,
) -> DataFrame:
    """Correlate `leader` with each target 0 to `max_lead` months later, per economy."""
    monthly_df = dashboard.select(
        "economy_id",
        month_number("observation_date").alias("month"),
        col(leader.name).alias("leader"),
        *(target.name for target in targets),
    )
    # Collect the leader's trailing values on each row to avoid a self-join and its shuffles.
    leader_history = collect_list(struct("month", "leader")).over(
        _trailing_months_window(max_lead)
    )
    pairs = (
        monthly_df.withColumn("past", map_from_entries(leader_history))
        .withColumn("lead_months", explode(sequence(lit(0), lit(max_lead))))
        .withColumn(
            "earlier", try_element_at("past", col("month") - col("lead_months"))
        )
    )
    lead_window = Window.partitionBy("economy_id", "lead_months")
    offsets = {}
    for name, *_ in targets:
        offsets[f"before_{name}"], offsets[name] = paired_offsets(
            "earlier", name, lead_window
        )
    results = [
        struct(
            lit(target.name).alias("target"),
            col("lead_months"),
            count(target.name).alias("n_months"),
            pearson(f"before_{target.name}", target.name).alias("correlation"),
        )
        for target in targets
    ]
    by_lead = (
        pairs.withColumns(offsets)
        .groupBy("economy_id", "lead_months")
        .agg(array(*results).alias("results"))
    )
    return by_lead.select("economy_id", inline("results"))
