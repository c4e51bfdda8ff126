"""Pairwise correlations within a group, such as the series of an economy or the economies of a bloc.

Members are hashed into blocks, and each pair of a group's blocks is a *tile* that one task computes
with NumPy. A typical group fits in a single tile; a large one is split into many tiles of similar size.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cyclewatch.functions.dates import month_number
from cyclewatch.functions.statistics import PARTS_PER_UNIT, split_decimal
from cyclewatch.indicators import INDUSTRIAL_PRODUCTION, Measure
from cyclewatch.operators.align import filter_by_anchor, join_catalog
from cyclewatch.operators.components import connected_components
from cyclewatch.sources.scratch import materialize

BLOCK_MEMBERS = 256
MIN_LINK_MONTHS = 36
MIN_LINK_CORRELATION = 0.5

_CELLS_PER_STEP = 100_000


def _map_tiles(
    points: DataFrame,
    tile_func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    block_members: int,
) -> DataFrame:
    """Apply `tile_func` to each tile of `points`, which has `group`, `member`, `month` and decimal `number` columns."""
    member_series = materialize(
        points.withColumn("number", split_decimal("number"))
        .groupBy("group", "member")
        .agg(collect_list(struct("month", "number")).alias("points"))
        .select(
            "group", "member", "points.month", flatten("points.number").alias("number")
        ),
        "profiles",
    )
    block_counts = member_series.groupBy("group").agg(
        ceil(F.count("*") / block_members).alias("blocks")
    )
    tile_key = ["group", "low", "high"]
    return (
        member_series.join(block_counts, "group")
        .withColumn("block", pmod(xxhash64("member"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        # Tiles are small but compute-intensive, so their partitions must not be coalesced.
        .repartition(points.sparkSession.sparkContext.defaultParallelism, *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(tile_func, schema)
    )


def _correlate_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the pairwise-complete count and Pearson correlation of each row pair (NaN if undefined).

    Each input is a pair of matrices holding the two components produced by `split_decimal`.
    """
    overlap_mask = ~np.isnan(x[0] + y[0])
    count = overlap_mask.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        # Shift by the first overlapping value so constant rows are exactly zero and large values keep precision.
        integer, fraction = values - np.take_along_axis(
            values, overlap_mask.argmax(axis=1)[None, :, None], axis=2
        )
        offsets = np.where(overlap_mask, integer * PARTS_PER_UNIT + fraction, 0)
        return (
            offsets - (offsets.sum(axis=1) / np.maximum(count, 1))[:, None]
        ) * overlap_mask

    dx, dy = demean(x), demean(y)
    scale = np.sqrt((dx * dx).sum(axis=1) * (dy * dy).sum(axis=1))
    return np.stack([count, (dx * dy).sum(axis=1) / np.where(scale > 0, scale, np.nan)])


def _correlate_tile(
    tile: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, overlapping month count and correlation of each pair in the tile."""
    months = np.unique(np.concatenate(tile["month"].to_list()))
    values = np.full((2, len(tile), len(months)), np.nan)
    for row_idx, (row_months, row_values) in enumerate(
        zip(tile["month"], tile["number"])
    ):
        values[:, row_idx, months.searchsorted(row_months)] = row_values.reshape(
            -1, 2
        ).T

    blocks = tile["block"].to_numpy()
    pair_mask = (
        np.add.outer(blocks, blocks) == tile["low"].iloc[0] + tile["high"].iloc[0]
    )
    a, b = np.nonzero(np.triu(pair_mask, 1))
    chunks = np.array_split(
        np.arange(len(a)), len(a) * len(months) // _CELLS_PER_STEP + 1
    )
    counts, correlations = np.hstack(
        [_correlate_rows(values[:, a[idx]], values[:, b[idx]]) for idx in chunks]
    )
    return a, b, counts.astype(np.int64), correlations.clip(-1, 1)


def correlate_series(
    monthly_df: DataFrame, catalog: DataFrame, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Compute pairwise correlations between each economy's series over their overlapping months."""

    def correlate_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("member")
        a, b, counts, correlations = _correlate_tile(tile)
        ids = tile["member"].to_numpy()
        columns = {
            "economy_id": tile["group"].iloc[0],
            "series_a": ids[a],
            "series_b": ids[b],
            "n_months": counts,
            "correlation": correlations,
        }
        return pd.DataFrame(columns)[counts > 0]

    points = join_catalog(monthly_df, catalog).select(
        "economy_id", "series_id", month_number("month_date"), "value"
    )
    schema = "economy_id bigint, series_a string, series_b string, n_months bigint, correlation double"
    return _map_tiles(
        points.toDF("group", "member", "month", "number"),
        correlate_pairs,
        schema,
        block_members,
    )


def _min_reachable_ids(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum id reachable from each id, given edges between row indices `a` and `b`."""
    min_ids = ids.copy()
    while (min_ids[a] != min_ids[b]).any():
        np.minimum.at(min_ids, a, min_ids[b])
        np.minimum.at(min_ids, b, min_ids[a])
    return min_ids


def group_economies(
    dashboard: DataFrame,
    economies: DataFrame,
    measure: Measure = INDUSTRIAL_PRODUCTION,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Group each bloc's economies into the connected components of their correlation graph.

    Tiles do not emit their edges, since the graph is dense when a whole bloc is correlated. They emit
    each member's degree and minimum reachable id instead, which yields the same components.
    """

    def find_local_components(tile: pd.DataFrame) -> pd.DataFrame:
        a, b, counts, correlations = _correlate_tile(tile)
        is_edge = (counts >= MIN_LINK_MONTHS) & (
            correlations.round(12) > MIN_LINK_CORRELATION
        )
        a = a[is_edge]
        b = b[is_edge]
        ids = tile["member"].to_numpy()
        degrees = np.bincount(np.concatenate([a, b]), minlength=len(ids))
        return pd.DataFrame(
            {
                "economy_id": ids,
                "reaches": _min_reachable_ids(ids, a, b),
                "links": degrees,
            }
        )

    points = (
        filter_by_anchor(dashboard, measure)
        .join(economies.where(col("bloc_id").isNotNull()), "economy_id")
        .select("bloc_id", "economy_id", month_number("observation_date"), measure.name)
        .toDF("group", "member", "month", "number")
    )
    schema = "economy_id bigint, reaches bigint, links bigint"
    local_components = materialize(
        _map_tiles(points, find_local_components, schema, block_members), "links"
    )
    roots = connected_components(local_components.select("economy_id", "reaches")).toDF(
        "economy_id", "root"
    )
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        economies.join(roots, "economy_id", "left")
        .withColumn("group_id", coalesce("root", "economy_id"))
        .join(
            local_components.groupBy("economy_id").agg(F.sum("links").alias("n_links")),
            "economy_id",
            "left",
        )
        .join(group_sizes, "group_id", "left")
        .select("economy_id", "group_id", "group_size", "n_links")
        .fillna({"group_size": 1, "n_links": 0})
    )
