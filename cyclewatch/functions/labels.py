"""Rule sets that map metrics to signals and grades."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class RuleSet(NamedTuple):
    """An ordered mapping of labels to SQL conditions. The first matching condition determines the label.

    A comparison with null never matches, so a row with missing inputs usually gets the default.
    """

    rules: dict[str, str]
    default: str

    def sql(self) -> str:
        """Return the label as a SQL CASE expression for use in views."""
        cases = " ".join(
            f"WHEN {condition} THEN {sql_string_literal(label)}"
            for label, condition in self.rules.items()
        )
        return f"CASE {cases} ELSE {sql_string_literal(self.default)} END"

    def label(self) -> Column:
        """Return the label as a column expression."""
        return expr(self.sql())


# The published labels and their thresholds. The emoji are part of the labels.

SNAPSHOT_STATUS = RuleSet(
    {
        "Significantly Above Normal": "z_score > 1.5",
        "Above Normal": "z_score > 0.5",
        "Significantly Below Normal": "z_score < -1.5",
        "Below Normal": "z_score < -0.5",
    },
    default="Normal Range",
)
CURVE_SIGNAL = RuleSet(
    {
        "🔴 INVERTED - Recession Signal": "value < 0",
        "🟡 WARNING - Flat Curve": "value < 0.25",
        "🟢 NORMAL": "value < 0.75",
    },
    default="🟢 STEEP - Growth Signal",
)
INFLATION_STATUS = RuleSet(
    {
        "🔴 High Inflation": "inflation_yoy > 4",
        "🟡 Above Target": "inflation_yoy > 2.5",
        "🟢 Near Target": "inflation_yoy >= 1.5",
    },
    default="🔵 Low Inflation",
)
LABOR_GRADE = RuleSet(
    {
        "🟢 Strong": "unemployment_rate < 4 AND jobless_claims < 250000",
        "🟡 Moderate": "unemployment_rate < 5 AND jobless_claims < 300000",
    },
    default="🔴 Weak",
)
CONSUMER_GRADE = RuleSet(
    {
        "🟢 Confident": "consumer_sentiment > 80 AND retail_sales_yoy > 3",
        "🟡 Cautious": "consumer_sentiment > 60 AND retail_sales_yoy > 0",
    },
    default="🔴 Pessimistic",
)
CYCLE_PHASE = RuleSet(
    {
        "EXPANSION": "gdp_growth_yoy > 2 AND unemployment_rate < 4.5 AND inflation_yoy < 3",
        "LATE CYCLE": "gdp_growth_yoy > 0 AND gdp_growth_yoy < 1.5 AND yield_curve_spread < 0.5",
        "RECESSION": "gdp_growth_yoy < 0 OR unemployment_rate > 6",
        "EARLY RECOVERY": "gdp_growth_yoy > 3 AND unemployment_rate > 5",
    },
    default="MID CYCLE",
)
INVERSE_STRENGTH = RuleSet(
    {
        "Strong Negative": "correlation < -0.5",
        "Moderate Negative": "correlation < -0.2",
        "Weak": "correlation < 0.2",
    },
    default="Positive",
)
DIRECT_STRENGTH = RuleSet({"Strong Positive": "correlation > 0.5"}, default="Moderate")
