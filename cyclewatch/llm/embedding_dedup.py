"""Cluster near-duplicate vectors by cosine similarity, using a neighbour graph with audited recall.

Exact duplicates are collapsed into one weighted point, and NN-descent finds the links between points
(`nn_descent`). Saturated points, which have more links than the largest neighbour list holds, are counted
exactly in tiles. Recall is then estimated by comparing a sample of points against all rows, and the search
continues with more trees until it reaches the target.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from cyclewatch.llm.arrays import flat_map_batches
from cyclewatch.llm.nn_descent import SearchParams, NeighbourGraph, normalise_vectors
from cyclewatch.llm.shuffles import salted_left_join, checkpoint_and_clean_shuffles
from cyclewatch.llm.tables import is_finite_vector
from cyclewatch.operators.components import connected_components
from cyclewatch.operators.ordering import top_n_per_group

AUDITED_POINTS = 2048
AUDIT_SAMPLE_SIZE = 200
MAX_ATTEMPTS = 6
_TILE_POINTS = 1024
_LINK_COUNTS_SCHEMA = "id long, n_links long"


def _fingerprint_embeddings(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and give each linkable vector a `fingerprint` shared by its exact duplicates."""
    vectors = embeddings.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    vectors = top_n_per_group(
        vectors.dropna(subset="vec_id"), ["vec_id"], [desc("vector"), desc("label")]
    )
    can_link = (
        isnotnull("label")
        & is_finite_vector("vector")
        & exists("vector", lambda x: x != 0)
    )
    space = xxhash64("label", size("vector"))
    fingerprint = when(
        can_link, array(space, xxhash64("vector"), xxhash64(space, "vector"))
    )
    return vectors.select(
        "vec_id", "vector", space.alias("space"), fingerprint.alias("fingerprint")
    )


def _get_neighbour_links(
    points: DataFrame, neighbour_lists: DataFrame, threshold: float
) -> DataFrame:
    """Return the links with at least one unsaturated endpoint, whose neighbour list has capacity for them."""
    unsaturated = neighbour_lists.filter("links > 0 AND NOT crowded").join(
        points.select("id", col("weight").alias("own")), "id"
    )
    links = unsaturated.select("id", "own", inline("neighbours")).filter(
        col("cosine") >= threshold
    )
    symmetric_links = links.select("id", "neighbour", "weight").union(
        links.select("neighbour", "id", "own")
    )
    return symmetric_links.distinct().select("id", col("weight").alias("n_links"))


def _count_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = normalise_vectors(tile["vector"])
    weights = tile["weight"].to_numpy()
    parts = tile["part"].to_numpy()
    left = np.flatnonzero(parts == parts.min())
    right = np.flatnonzero(parts == parts.max())
    is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if parts.min() == parts.max():
        is_linked = np.triu(is_linked, 1)
    counts = np.zeros(len(tile), np.int64)
    counts[left] += is_linked @ weights[right]
    counts[right] += weights[left] @ is_linked
    return pa.table({"id": tile["id"], "n_links": counts})


def _count_saturated_links(crowded: DataFrame, threshold: float) -> DataFrame:
    """Compute exact link counts among the saturated points of each component, identified by `root`.

    Points within half the threshold angle of a chosen centre form a core. They are all pairwise linked
    and need no comparison, so a tight cluster of near-duplicates takes linear time. The remaining points
    are compared in tiles of bounded size.
    """

    @arrow_udf("boolean")
    def in_core(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        cosines = (normalise_vectors(vectors) * normalise_vectors(centres)).sum(axis=1)
        return pa.array(cosines > math.sqrt((1 + threshold) / 2) + 1e-12)

    centres = crowded.groupBy("root").agg(min_by("vector", "id").alias("centre"))
    members = salted_left_join(crowded, centres, ["root"], "id").withColumn(
        "core", in_core("vector", "centre")
    )
    members = checkpoint_and_clean_shuffles(members.drop("centre"), "crowds")
    is_core = col("core")
    component_stats = members.groupBy("root").agg(
        F.sum(when(is_core, col("weight"))).alias("core_weight"),
        ceil(count_if(is_core) / _TILE_POINTS).alias("core_parts"),
        ceil(count_if(~is_core) / _TILE_POINTS).alias("rim_parts"),
    )
    members = salted_left_join(members, component_stats, ["root"], "id")
    core_link_counts = members.filter(is_core).select(
        "id", col("core_weight") - col("weight")
    )

    n_outer_parts = col("rim_parts")
    id_hash = xxhash64("id")
    part = when(is_core, n_outer_parts + pmod(id_hash, "core_parts")).otherwise(
        pmod(id_hash, n_outer_parts)
    )
    parts_to_compare = sequence(
        lit(0), n_outer_parts + when(is_core, 0).otherwise(col("core_parts")) - 1
    )
    tiles = (
        members.filter(n_outer_parts > 0)
        .select(
            "root",
            "id",
            "vector",
            "weight",
            part.alias("part"),
            explode(parts_to_compare).alias("other"),
        )
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .groupBy("root", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: _count_links_in_tile(tile, threshold), _LINK_COUNTS_SCHEMA
    ).union(core_link_counts)


def _aggregate_links(
    points: DataFrame, graph: NeighbourGraph, threshold: float
) -> DataFrame:
    """Return each linked point's total neighbour weight (`n_links`) and its component's `root`."""
    roots = connected_components(graph.ties).toDF("id", "root")

    def with_root(df: DataFrame) -> DataFrame:
        return df.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))

    links = _get_neighbour_links(points, graph.lists, threshold)
    saturated_ids = graph.lists.filter("crowded").select("id")
    if not saturated_ids.isEmpty():
        links = links.union(
            _count_saturated_links(
                checkpoint_and_clean_shuffles(
                    points.join(with_root(saturated_ids), "id"), "crowded"
                ),
                threshold,
            )
        )
    return checkpoint_and_clean_shuffles(
        with_root(links.groupBy("id").agg(F.sum("n_links").alias("n_links"))), "links"
    )


def _count_links_brute_force(
    points: pa.RecordBatch, probes: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    probe_vectors = normalise_vectors(probes["vector"])
    counts = np.zeros(len(probes), np.int64)
    probe_ids, probe_spaces = (
        probes[name].to_numpy()[:, None] for name in ("id", "space")
    )
    n_dims = probe_vectors.shape[1]
    for start in range(0, len(points), _TILE_POINTS):
        tile = points.slice(start, _TILE_POINTS)
        is_linked = (
            probe_vectors @ normalise_vectors(tile["vector"], n_dims)[:, :n_dims].T
            >= threshold
        )
        is_linked &= (probe_spaces == tile["space"].to_numpy()) & (
            probe_ids != tile["id"].to_numpy()
        )
        counts += is_linked @ tile["weight"].to_numpy()
    yield pa.record_batch({"id": probe_ids[:, 0], "n_links": counts}).filter(counts > 0)


def _compare_with_brute_force(
    points: DataFrame, sample: DataFrame, link_counts: DataFrame, threshold: float
) -> list[Row]:
    """Return the found and expected (brute-force) link counts for each sampled point that has true links."""
    sample_table = sample.toArrow()
    if not len(sample_table):
        return []
    probes = points.sparkSession.sparkContext.broadcast(sample_table)
    exact_counts = flat_map_batches(
        points,
        lambda batch: _count_links_brute_force(batch, probes.value, threshold),
        _LINK_COUNTS_SCHEMA,
    )
    comparison = (
        exact_counts.groupBy("id")
        .agg(F.sum("n_links").alias("due"))
        .join(link_counts, "id", "left")
    )
    rows = comparison.select(zeroifnull("n_links"), "due").collect()
    probes.destroy()
    return rows


def _estimate_recall(
    points: DataFrame, link_counts: DataFrame, threshold: float, attempt: int
) -> float | None:
    """Estimate recall against brute force on a fresh sample, as the lower of the per-link and per-point averages.

    Blocks are added to the sample until it contains `AUDIT_SAMPLE_SIZE` linked points, or all points.
    Returns None if no point has a link, since recall is then undefined.
    """
    n_blocks = math.ceil(points.count() / AUDITED_POINTS)
    comparisons = []
    for block in range(n_blocks):
        sample = points.filter(
            pmod(xxhash64("id", lit(attempt)), lit(n_blocks)) == block
        )
        comparisons += _compare_with_brute_force(points, sample, link_counts, threshold)
        if len(comparisons) >= AUDIT_SAMPLE_SIZE:
            break
    if not comparisons:
        return None
    found, expected = np.array(comparisons).T
    return round(
        float(min(found.sum() / expected.sum(), (found / expected).mean(), 1)), 6
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    min_recall: float = 0.97,
    effort: SearchParams = SearchParams(),
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` vectors have a cosine similarity of at least `threshold`.

    Returns one row per `vec_id` with the number of other vectors linked to it (`n_links`), the minimum id in
    its connected component (`component_id`), whether it has that id (`kept`), and the `audited_recall` of
    the whole search. There are no false positives. Raises RuntimeError if recall is still below `min_recall`
    after `MAX_ATTEMPTS` doublings of the tree count. The audit samples about `AUDITED_POINTS` points at a time
    until it has seen `AUDIT_SAMPLE_SIZE` linked points or all points, so it takes quadratic time when links
    are very rare. Recall is null if the audit shows that no two distinct vectors are linked.

    A vector is never linked if its label is null, or if it is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths are never linked to each other. Rows with a null id are ignored,
    and duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vectors = checkpoint_and_clean_shuffles(
        _fingerprint_embeddings(embeddings), "vectors"
    )
    by_fingerprint = vectors.dropna(subset="fingerprint").groupBy(
        "fingerprint", "space"
    )
    distinct_vectors = by_fingerprint.agg(
        F.min("vec_id").alias("id"),
        first("vector").alias("vector"),
        count("*").alias("weight"),
    )
    distinct_vectors = checkpoint_and_clean_shuffles(distinct_vectors, "points")
    points = distinct_vectors.drop("fingerprint")

    graph = NeighbourGraph(points, threshold, effort)
    for attempt in range(MAX_ATTEMPTS):
        graph.plant()
        graph.descend()
        link_counts = _aggregate_links(points, graph, threshold)
        recall = _estimate_recall(points, link_counts, threshold, attempt)
        if recall is None or recall >= min_recall:
            break
    else:
        raise RuntimeError(f"Recall is still {recall:.3f}; search with more effort")

    n_links = zeroifnull("n_links") + col("weight") - 1
    linked_points = distinct_vectors.join(link_counts, "id", "left").filter(n_links > 0)
    linked_points = linked_points.select(
        "fingerprint", n_links.alias("n_links"), coalesce("root", "id").alias("root")
    )
    component_id = coalesce("root", "vec_id")
    return salted_left_join(
        vectors.select("vec_id", "fingerprint"),
        linked_points,
        ["fingerprint"],
        "vec_id",
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )
