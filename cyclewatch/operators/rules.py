"""Label readings using a user-defined rules table."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cyclewatch.schemas import METRIC_NUMBERS, READING_KEY

UNLABELLED = "unlabelled"

# Up to this many rules are inlined into one CASE expression, which avoids a join and a shuffle.
MAX_INLINE_RULES = 200


def _rule_matches(
    value: Column, rule_indicator: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    return (
        (rule_indicator.isNull() | (rule_indicator == col("indicator")))
        & value.isNotNull()
        & (lower_bound.isNull() | (value >= lower_bound))
        & (upper_bound.isNull() | (value < upper_bound))
    )


def _match_inline(readings_df: DataFrame, rules: list[Row]) -> DataFrame:
    sorted_rules = sorted(rules, key=lambda rule: (rule.priority, rule.rule_id))
    first_match = when(lit(False), 0)
    for rank, rule in enumerate(sorted_rules):
        literals = (
            lit(value) for value in (rule.indicator, rule.lower_bound, rule.upper_bound)
        )
        first_match = first_match.when(_rule_matches(col(rule.metric), *literals), rank)
    rule_fields = (
        lit([rule[field] for rule in sorted_rules])
        .cast(f"array<{data_type}>")[col("rank")]
        .alias(field)
        for field, data_type in (("rule_id", "bigint"), ("label", "string"))
    )
    # The `inline` generator makes codegen put the CASE in its own method. Combined with the metrics'
    # arithmetic, the method would be too large for the JVM to compile, making the job three times slower.
    matched_df = readings_df.select(
        inline(array(struct(*READING_KEY, first_match.alias("rank"))))
    )
    return matched_df.withColumn("winner", struct(*rule_fields))


def _match_by_join(readings_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    # Join each metric value to the rules for its indicator and to the global rules (null scope).
    scopes = array_distinct(array("indicator", lit(None)))
    unpivoted_df = readings_df.unpivot(
        [*READING_KEY, "indicator"], METRIC_NUMBERS, "name", "number"
    )
    keys_match = (col("name") == col("metric")) & col("scope").eqNullSafe(
        col("only_for")
    )
    rule_condition = _rule_matches(
        *map(col, ("number", "only_for", "lower_bound", "upper_bound"))
    )
    matched_rule = when(
        col("rule_id").isNotNull(), struct("priority", "rule_id", "label")
    )
    return (
        unpivoted_df.withColumn("scope", explode(scopes))
        .join(
            rules_df.withColumnRenamed("indicator", "only_for"),
            keys_match & rule_condition,
            "left",
        )
        .groupBy(*READING_KEY)
        .agg(F.min(matched_rule).alias("winner"))
    )


def apply_rules(
    metrics: DataFrame,
    catalog: DataFrame,
    rules_df: DataFrame,
    inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Return the `rule_id` and `label` of each reading's first matching rule, ordered by priority and id.

    A rule matches if it applies to all series or to the reading's indicator, and its metric
    lies in [lower_bound, upper_bound). A null bound means unbounded; unknown metrics never match.
    """
    readings_df = metrics.join(
        catalog.select("series_id", "indicator"), "series_id", "left"
    )
    valid_rules_df = rules_df.filter(col("metric").isin(METRIC_NUMBERS))
    collected_rules = valid_rules_df.take(inline_rules + 1)
    if len(collected_rules) <= inline_rules:
        matched_df = _match_inline(readings_df, collected_rules)
    else:
        matched_df = _match_by_join(readings_df, valid_rules_df)
    label = coalesce("winner.label", lit(UNLABELLED))
    return matched_df.select(*READING_KEY, "winner.rule_id", label.alias("label"))
