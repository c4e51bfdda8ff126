import numpy as np
import pytest

from cyclewatch.llm.top_k import build_index, quantize, search
from tests.llm.corpora import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def clustered(rng):
    return np.repeat(rng.integers(-1000, 1000, (12, 8)), 50, axis=0) + rng.integers(
        -20, 20, (600, 8)
    )


@pytest.mark.parametrize(
    "make",
    [
        clustered,
        lambda rng: rng.integers(-60, 60, (600, 32)) * rng.integers(0, 9, (600, 1)),
        lambda rng: np.vstack([rng.integers(-1, 2, (400, 3)), np.ones((200, 3), int)]),
        lambda rng: 2**29 + rng.integers(-3, 3, (100, 4)),
    ],
    ids=[
        "clustered",
        "unequal lengths",
        "ties and a hot vector",
        "beyond double precision",
    ],
)
def test_search_matches_brute_force(spark, make):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.permutation(make(rng)).tolist()))
    result_df = search(
        build_index(table(spark, rows, VECTORS_SCHEMA), page_rows=16),
        table(spark, rows[::20], VECTORS_SCHEMA),
        5,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows, rows[::20], 5
    )


def test_score_bounds_prune_most_rings_for_clustered_vectors(spark):
    vectors = clustered(np.random.default_rng(2))
    rings = build_index(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), page_rows=16
    ).rings
    sixth_best_scores = np.sort(vectors @ vectors.T)[:, [-6]]
    assert (rings.score_bounds(vectors.astype(float)) >= sixth_best_scores).mean() < 0.2


def test_search_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [(1, [3, 4]), (2, [0, 0]), (3, []), (4, [1, 1, 7]), (5, [9, 1])]
    rows = [
        *valid_rows,
        (1, [3, 4]),
        (5, [2, 2]),
        (6, None),
        (7, [1, None]),
        (None, [5, 5]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    index = build_index(vectors_df)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert sorted(
        map(tuple, search(index, vectors_df, 9).collect())
    ) == brute_force_top_k(valid_rows, valid_rows, 9)
    assert (
        search(index, empty_df, 5).collect()
        == search(build_index(empty_df), vectors_df, 5).collect()
        == []
    )


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = table(
        spark, [(1, [2**62]), (2, [-(2**62)]), (3, [2**40]), (4, [1])], VECTORS_SCHEMA
    )
    results = (
        search(build_index(vectors_df), vectors_df.filter("vec_id = 1"), 3)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in results] == [
        (3, 2**63 - 1),
        (4, 2**62),
        (2, 1 - 2**63),
    ]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [float("nan")], [1.0, float("-inf")], [None], None]
    float_df = table(spark, enumerate(vectors), "vec_id long, vector array<float>")
    quantized = float_df.orderBy("vec_id").select(quantize("vector", 256)).collect()
    assert [row[0] for row in quantized] == [[128, -1, 0], None, None, None, None]
    with pytest.raises(TypeError):
        build_index(float_df)
