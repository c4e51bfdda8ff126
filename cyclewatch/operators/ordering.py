"""Distributed row numbering, ranking and top-N operators that avoid single-partition sorts of large tables."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    from_json,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from cyclewatch.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_position(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add `position`, a global 1-based row number in the given order.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding
    ones. The sorted rows are materialized so that both passes see the same partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("position", monotonically_increasing_id()),
        "sorted",
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn("position", offset + col("position") % 2**_ROW_BITS)


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tiebreak: str
) -> DataFrame:
    """Add `group_size`, and the lowest and highest ascending rank of tied rows as `first_rank` and `last_rank`.

    Unlike a ranking window, this distributes each group over many tasks, and `tiebreak` distributes
    equal values as well. The group and value columns must not be null.
    """
    numbered = with_position(df, *group_cols, value_col, tiebreak)
    group_stats = numbered.groupBy(*group_cols).agg(
        (F.min("position") - 1).alias("before"), count("*").alias("group_size")
    )
    position_ranges = numbered.groupBy(*group_cols, value_col).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    ties = position_ranges.filter(col("first") < col("last"))
    return (
        numbered.join(group_stats, list(group_cols))
        .join(ties, [*group_cols, value_col], "left")
        .select(
            *df.columns,
            "group_size",
            (coalesce("first", "position") - col("before")).alias("first_rank"),
            (coalesce("last", "position") - col("before")).alias("last_rank"),
        )
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `running_<name>` for each of `sum_cols`, for groups of any size. Group columns must not be null.

    A group's totals are computed within each range partition, then offset by its preceding partitions' totals.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_cols).withColumn("slice", spark_partition_id()),
        "sorted",
    )
    local_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sorted_df.groupBy(*group_cols, "slice").agg(
        struct(
            *(
                F.sum(F.sum(name)).over(preceding_window).alias(name)
                for name in sum_cols
            )
        ).alias("carried")
    )
    totals = {
        f"running_{name}": F.sum(name).over(local_window)
        + zeroifnull(col("carried")[name])
        for name in sum_cols
    }
    return (
        sorted_df.join(offsets, [*group_cols, "slice"])
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows of each group in the given order, for groups of any size.

    Spark also applies the limit within each task before the shuffle (a partial WindowGroupLimit), so a
    skewed group is reduced map-side as in a partial aggregation. This is faster than `max` over structs.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    )
    return ranked.filter(col("place") <= n).drop("place")


def sample_rows(
    df: DataFrame, key_col: str, n: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of `n` rows out of `total_rows`, selected by a hash of their key.

    The prefilter keeps only about `2 * n` rows. Without it, every task would send its own top rows to
    a single partition.
    """
    key_hash = xxhash64(key_col, lit(seed))
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= (2 * n + 20) / max(total_rows, 1))
        .orderBy(key_hash)
        .limit(n)
    )


def latest_n_per_group(df: DataFrame, n: int, *group_cols: str) -> DataFrame:
    """Return the `n` latest rows of each group."""
    return top_n_per_group(df, group_cols, [desc("observation_date")], n)


def latest_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest row of each group without sorting. Dates must be unique within a group."""
    value_cols = [name for name in df.columns if name not in group_cols]
    return df.groupBy(*group_cols).agg(
        *(max_by(name, "observation_date").alias(name) for name in value_cols)
    )
