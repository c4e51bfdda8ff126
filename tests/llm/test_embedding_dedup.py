import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from cyclewatch.llm import embedding_dedup
from cyclewatch.llm.embedding_dedup import find_near_duplicate_vectors
from cyclewatch.llm.nn_descent import SearchParams, NeighbourGraph
from tests.llm.corpora import (
    collect_by_id,
    find_connected_components,
    table,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(rng, cluster_sizes, noise):
    centres = rng.standard_normal((len(cluster_sizes), 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return np.repeat(centres, cluster_sizes, axis=0) + noise * rng.standard_normal(
        (sum(cluster_sizes), 32)
    )


def brute_force_dedup(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return {
        n: (adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    }


def make_embeddings(spark, vectors, labels):
    return table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )


def test_matches_brute_force_across_cluster_sizes(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_POINTS", 50)
    rng = np.random.default_rng(1)
    vector_groups = [
        generate_clustered_vectors(rng, [1] * 500 + [2] * 80 + [30, 60], 0.015),
        generate_clustered_vectors(rng, [500], 0.021),
        generate_clustered_vectors(rng, [400], 0.011),
        generate_clustered_vectors(rng, [300], 0.001),
        np.repeat(generate_clustered_vectors(rng, [4], 0.01), 50, axis=0),
    ]
    vectors = rng.permutation(np.vstack(vector_groups))
    labels = rng.integers(0, 2, len(vectors))
    result_df = find_near_duplicate_vectors(make_embeddings(spark, vectors, labels))
    assert collect_by_id(result_df.drop("audited_recall")) == brute_force_dedup(
        vectors, labels
    )
    assert result_df.first().audited_recall == 1


def test_nn_descent_improves_tree_recall_and_grows_saturated_neighbour_lists(spark):
    vectors = generate_clustered_vectors(np.random.default_rng(2), [10] * 12, 0.015)
    rows = [(n, 0, vector, 1) for n, vector in enumerate(vectors.tolist())]
    points_df = table(
        spark, rows, "id long, space long, vector array<double>, weight long"
    )
    graph = NeighbourGraph(
        points_df, 0.98, SearchParams(neighbours=4, trees=2, leaf_size=4)
    )

    def compute_recall():
        return graph.lists.agg(F.sum("links")).first()[0] / (120 * 9)

    graph.plant()
    assert compute_recall() < 0.6
    graph.descend()
    assert compute_recall() > 0.95
    assert graph.lists.agg(F.max(size("neighbours"))).first()[0] > 8


def test_raises_when_recall_audit_fails(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 2)
    vectors = generate_clustered_vectors(np.random.default_rng(3), [2] * 20, 0.01)
    with pytest.raises(RuntimeError, match="Recall is still 0.000"):
        find_near_duplicate_vectors(
            make_embeddings(spark, vectors, np.zeros(40, int)),
            effort=SearchParams(leaf_size=1),
        )


def test_recall_audit_samples_until_it_finds_a_rare_duplicate_pair(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    monkeypatch.setattr(embedding_dedup, "AUDITED_POINTS", 10)
    vectors = generate_clustered_vectors(np.random.default_rng(4), [1] * 58 + [2], 0.01)
    with pytest.raises(RuntimeError, match="Recall is still 0.000"):
        find_near_duplicate_vectors(
            make_embeddings(spark, vectors, np.zeros(60, int)),
            effort=SearchParams(leaf_size=1),
        )


def test_recall_is_null_without_duplicates(spark):
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, np.eye(8), np.zeros(8, int))
    )
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert collect_by_id(result_df) == {n: (0, n, True, None) for n in range(8)}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300, 1e-300], 0),
        (4, [1.0, 1.0, 0.0], 0),
        (5, [1.0, 1.0], 1),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0], None),
        (None, [1.0, 1.0], 0),
        *((vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2, 8)),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    )
    expected = {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {
        n: (0, n, True) for n in range(4, 20)
    }
    assert collect_by_id(result_df.drop("audited_recall")) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
