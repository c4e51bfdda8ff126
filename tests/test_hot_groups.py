"""Tests that skew-handling strategies give the same results as processing each group without splitting it."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, rank, row_number

from cyclewatch.operators import comovement, ordering
from cyclewatch.operators.components import connected_components
from cyclewatch.operators.feed import ingest_subset
from cyclewatch.operators.selection import filter_by_indicators
from cyclewatch.plans.definitions import load_sql_definition
from cyclewatch.plans.series import resample_monthly
from cyclewatch.schemas import ECONOMIES, RAW_OBSERVATIONS
from tests.building import make_df, collect_sorted, make_monthly_dashboard
from tests.comparing import assert_same_rows, query

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def lopsided():
    """Return a skewed DataFrame with most rows in one group and most scores tied."""
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aaaabc"), rng.choice([0, 0, rng.randrange(-200, 200)]))
        for n in range(2000)
    ]
    return make_df("id int, team string, score long", rows)


def test_positions_match_global_row_number(lopsided):
    sort_cols = [desc("score"), "id"]
    expected_df = lopsided.withColumn(
        "position", row_number().over(Window.orderBy(*sort_cols)).cast("long")
    )
    assert_same_rows(ordering.with_position(lopsided, *sort_cols), expected_df)


def test_ranks_match_window_rank(lopsided):
    team_window = Window.partitionBy("team")
    expected_df = lopsided.select(
        "*",
        count("*").over(team_window).alias("group_size"),
        rank().over(team_window.orderBy("score")).cast("long").alias("first_rank"),
        count("*").over(team_window.orderBy("score")).alias("last_rank"),
    )
    assert_same_rows(
        ordering.with_ranks(lopsided, ["team"], "score", tiebreak="id"), expected_df
    )


def test_running_totals_match_window_sum(lopsided):
    running_total = F.sum("score").over(Window.partitionBy("team").orderBy("id"))
    expected_df = lopsided.withColumn("running_score", running_total)
    assert_same_rows(
        ordering.with_running_totals(lopsided, ["team"], ["id"], ["score"]), expected_df
    )


def test_ingest_subset_matches_with_and_without_broadcast(inputs):
    spread_catalog_df = filter_by_indicators(inputs.catalog, ["T10Y2Y"])
    assert_same_rows(
        ingest_subset(inputs.feed, spread_catalog_df, broadcast_bytes=1),
        ingest_subset(inputs.feed, spread_catalog_df),
    )


def test_blockwise_correlation_matrix_matches_reference_sql(spark, inputs, data_dir):
    blockwise_df = comovement.correlate_series(
        resample_monthly(spark, data_dir), inputs.catalog, block_members=3
    )
    assert_same_rows(
        blockwise_df, query(data_dir, load_sql_definition("correlation_matrix"))
    )


@pytest.mark.parametrize("block_members", [2, 256])
def test_correlated_economies_are_grouped_transitively(block_members):
    sine_waves = [np.sin(np.arange(48) * np.pi * k / 24) for k in range(1, 12)]
    chain = {
        economy_id: sum(sine_waves[n : n + 3])
        for n, economy_id in enumerate([5, 3, 8, 2, 7, 4, 6])
    }
    isolated = {
        10: np.ones(48),
        11: chain[5][:35],
        12: chain[5],
        13: chain[5],
        14: -chain[5],
    }
    growth_by_economy = chain | isolated
    dashboard_df = make_monthly_dashboard(
        {
            key: {"industrial_prod_yoy": values}
            for key, values in growth_by_economy.items()
        }
    )
    bloc_by_economy = dict.fromkeys([*chain, 10, 11, 14, 15], 1) | {12: None, 13: 2}
    economies_df = make_df(
        ECONOMIES, [(key, "", bloc) for key, bloc in bloc_by_economy.items()]
    )
    groups = collect_sorted(
        comovement.group_economies(
            dashboard_df, economies_df, block_members=block_members
        )
    )
    assert groups[:7] == [
        (key, 2, 7, 1 if key in (5, 6) else 2) for key in sorted(chain)
    ]
    assert groups[7:] == [(key, key, 1, 0) for key in range(10, 16)]


def test_connected_components_on_path_and_star_graphs():
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((250, node) for node in range(200, 300)),
        (400, 400),
    ]
    roots = dict(collect_sorted(connected_components(make_df("a long, b long", edges))))
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 300), 200
    )
