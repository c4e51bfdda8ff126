"""Build a nearest-neighbour graph by NN-descent (Dong, Charikar and Li, 2011), with adaptive list sizes.

Points are rows of `id`, `space`, `vector` and `weight`; only points in the same space are compared. They are
compared within buckets of bounded size (the `meeting` column), each of which yields candidate neighbours for
its members. The initial buckets are the leaves of random-projection trees. After that, each point defines a
bucket of its neighbours and reverse neighbours, which is the local join step of NN-descent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from cyclewatch.llm.arrays import (
    flat_map_batches,
    label_connected_components,
    find_run_starts,
    to_matrix,
)
from cyclewatch.llm.shuffles import checkpoint_and_clean_shuffles
from cyclewatch.operators.ordering import top_n_per_group, with_position

_CODE_BITS = 62
_GROUP_ROWS = 8192
_CANDIDATES_SCHEMA = "id long, cosine double, neighbour long, weight long"


def normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int = 0
) -> np.ndarray:
    """L2-normalise non-zero vectors as float64. They are rescaled first so that squaring cannot overflow."""
    matrix = to_matrix(vectors, width).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class SearchParams:
    """Parameters that trade search cost against recall.

    A neighbour list starts with a capacity of `neighbours`, which doubles whenever the list fills with links,
    up to `max_neighbours`. Each iteration samples up to `introduced` neighbours per point for the local join,
    and as many reverse neighbours.
    """

    neighbours: int = 8
    max_neighbours: int = 64
    introduced: int = 4
    trees: int = 6
    leaf_size: int = 256


def _compute_tree_codes(
    points: pa.RecordBatch, trees: range
) -> Iterator[pa.RecordBatch]:
    """Yield an integer code per point and tree, with one sign bit for each of the tree's random hyperplanes."""
    unit_vectors = normalise_vectors(points["vector"])
    for tree in trees:
        planes = np.random.default_rng(tree).standard_normal(
            (unit_vectors.shape[1], _CODE_BITS)
        )
        codes = (unit_vectors @ planes > 0) @ (1 << np.arange(_CODE_BITS))
        columns = {
            "id": points["id"],
            "space": points["space"],
            "tree": np.full(len(unit_vectors), tree),
            "code": codes,
        }
        yield pa.record_batch(columns)


def _compare(members: pa.Table, threshold: float, effort: SearchParams) -> pa.Table:
    """Compute pairwise cosine similarities within each bucket, batching buckets of equal size.

    Returns each member's nearest candidates above its `floor`. Rows with a null cosine map members to the
    root of their connected component, so a link that does not fit in a list still merges two components.
    """
    members = members.sort_by([("meeting", "ascending"), ("id", "ascending")])
    ids, spaces, weights, floors = (
        members[name].to_numpy() for name in ("id", "space", "weight", "floor")
    )
    unit_vectors = normalise_vectors(members["vector"])
    starts = find_run_starts(members["meeting"].to_numpy())
    sizes = np.diff(starts, append=len(ids))
    edge_tables = []

    def build_edges(
        src: np.ndarray, dst: np.ndarray, cosines: np.ndarray | pa.Array
    ) -> pa.Table:
        return pa.table(
            {
                "id": ids[src],
                "cosine": cosines,
                "neighbour": ids[dst],
                "weight": weights[dst],
            }
        )

    for size in np.unique(sizes):
        indices = starts[sizes == size, None] + np.arange(size)
        cosines = unit_vectors[indices] @ unit_vectors[indices].swapaxes(1, 2)
        cosines[
            (spaces[indices][:, :, None] != spaces[indices][:, None, :])
            | np.eye(size, dtype=bool)
        ] = -np.inf
        is_link = cosines >= threshold
        top_k = np.clip(
            is_link.sum(axis=2, keepdims=True) + 1,
            effort.neighbours,
            effort.max_neighbours,
        )
        cutoffs = np.take_along_axis(
            np.sort(cosines), np.maximum(size - top_k, 0), axis=2
        )
        bucket, src, dst = np.nonzero(
            (cosines >= cutoffs) & (cosines > floors[indices][:, :, None])
        )
        edge_tables.append(
            build_edges(
                indices[bucket, src], indices[bucket, dst], cosines[bucket, src, dst]
            )
        )

        bucket, src, dst = np.nonzero(np.triu(is_link))
        roots = label_connected_components(
            len(ids), indices[bucket, src], indices[bucket, dst]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        edge_tables.append(
            build_edges(
                non_roots, roots[non_roots], pa.nulls(len(non_roots), pa.float64())
            )
        )
    return pa.concat_tables(edge_tables)


class NeighbourGraph:
    """The NN-descent search state. A *link* is a neighbour whose cosine similarity meets the threshold.

    `lists` holds each point's `neighbours`, the number of `links` among them, and a `crowded` flag for lists
    saturated at maximum capacity. `ties` is an edge list with the same connected components as all links seen.
    """

    def __init__(self, points: DataFrame, threshold: float, effort: SearchParams):
        self._points = points
        self._threshold = threshold
        self._effort = effort
        self._point_count = points.count()
        self._rounds = count()
        self._trees = 0
        self.lists = self._merged(
            points.select(
                inline(lit(None).cast(f"array<struct<{_CANDIDATES_SCHEMA}>>"))
            ).limit(0)
        )
        self.ties = self.lists.select("id", explode("ties"))

    def plant(self) -> None:
        """Add random-projection trees, doubling the total, and compare the points within each new leaf.

        Sorting by code orders a tree's points from left to right. Splitting that order into equal chunks
        bounds the leaf size, even when no hyperplane separates a large cluster of near-duplicates.
        """
        trees = range(self._trees, max(2 * self._trees, self._effort.trees))
        self._trees = trees.stop
        schema = "id long, space long, tree long, code long"
        codes = checkpoint_and_clean_shuffles(
            flat_map_batches(
                self._points, lambda batch: _compute_tree_codes(batch, trees), schema
            ),
            "codes",
        )
        ranked = with_position(codes, "space", "tree", "code", "id")
        self._meet(
            ranked.select("id", F.floor(col("position") / self._effort.leaf_size)),
            len(trees),
        )

    def descend(self) -> None:
        """Run local joins until an iteration adds no link to any neighbour list."""
        previous_count = -1
        link_count = self._link_count()
        while link_count > previous_count:
            edges = self.lists.select("id", inline("neighbours"))
            tiebreaker = xxhash64("id", "neighbour", lit(next(self._rounds)))
            order = [least("cosine", lit(self._threshold)).desc(), tiebreaker]
            for endpoint in ("id", "neighbour"):
                edges = top_n_per_group(
                    edges, [endpoint], order, self._effort.introduced
                )
            endpoints = explode(array("id", "neighbour"))
            assignments = (
                edges.withColumn("member", endpoints)
                .withColumn("host", endpoints)
                .select("member", "host")
            )
            self._meet(assignments, 2 * self._effort.introduced + 1)
            previous_count = link_count
            link_count = self._link_count()

    def _link_count(self) -> int:
        return self.lists.agg(zeroifnull(F.sum("links"))).first()[0]

    def _meet(self, assignments: DataFrame, buckets_per_point: int) -> None:
        threshold, effort = self._threshold, self._effort
        members = (
            assignments.toDF("id", "meeting")
            .groupBy("id")
            .agg(collect_set("meeting").alias("meeting"))
            .join(self._points, "id")
            .join(self.lists.select("id", "floor"), "id", "left")
            .select(
                "id",
                "space",
                "vector",
                "weight",
                "floor",
                explode("meeting").alias("meeting"),
            )
            .fillna({"floor": -np.inf})
        )
        group_key = pmod(
            xxhash64("meeting"),
            lit(self._point_count * buckets_per_point // _GROUP_ROWS + 1),
        )
        groups = members.withColumn("group", group_key).groupBy("group")
        candidates = groups.applyInArrow(
            lambda table: _compare(table, threshold, effort), _CANDIDATES_SCHEMA
        )
        existing_edges = self.lists.select("id", inline("neighbours"))
        self.lists = checkpoint_and_clean_shuffles(
            self._merged(candidates.union(existing_edges)), "neighbours"
        )
        self.ties = self.ties.union(self.lists.select("id", explode("ties")))

    def _room(self, link_count: Column) -> Column:
        doublings = F.floor(
            log2(greatest(2 * link_count / self._effort.neighbours, lit(1))) + 1e-9
        )
        return least(
            self._effort.neighbours * F.pow(2, doublings),
            lit(self._effort.max_neighbours),
        ).cast("int")

    def _merged(self, candidates: DataFrame) -> DataFrame:
        """Merge candidates into neighbour lists. Input per point is bounded, as it is in few buckets of bounded size."""
        pairs = candidates.repartition("id").groupBy("id", "neighbour", "weight")
        pairs = pairs.agg(
            F.max("cosine").alias("cosine"), bool_or(isnull("cosine")).alias("tie")
        )
        candidate = when(isnotnull("cosine"), struct("cosine", "neighbour", "weight"))
        neighbour_lists = pairs.groupBy("id").agg(
            sort_array(collect_list(candidate), asc=False).alias("nearest"),
            least(
                count_if(col("cosine") >= self._threshold),
                lit(self._effort.max_neighbours),
            ).alias("links"),
            collect_list(when(col("tie"), col("neighbour"))).alias("ties"),
        )
        capacity = self._room(col("links"))
        is_saturated = col("links") == self._effort.max_neighbours
        floor = when(is_saturated, np.inf).otherwise(
            try_element_at("nearest", capacity)["cosine"]
        )
        columns = {
            "neighbours": F.slice("nearest", 1, capacity),
            "floor": floor,
            "crowded": is_saturated,
        }
        return neighbour_lists.withColumns(columns).drop("nearest")
