"""Exact top-k inner-product search over a pivot-distance index (based on iDistance; Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance to that pivot. Sorted by that key, the vectors form
rings around each pivot, which are stored as pages of bounded size. For a query `q` and a vector `x` assigned
to pivot `p`, the triangle inequality gives `|q - x| >= ||q - p| - |x - p||`, and so an upper bound on
`q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2` for a whole ring. A query probes rings in descending order of that
bound, with more rings each round, and stops when no remaining ring can reach its k-th best score.

Pruning effectiveness depends on the data. Clustered vectors need only a few rings. For uniformly
distributed high-dimensional vectors nothing is pruned, and every query scans every page, in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cyclewatch.llm.arrays import flat_map_batches, iter_run_slices, to_matrix
from cyclewatch.llm.shuffles import broadcast_object, checkpoint_and_clean_shuffles
from cyclewatch.llm.tables import is_finite_vector
from cyclewatch.operators.ordering import sample_rows, top_n_per_group, with_position

PAGE_ROWS = 1024
# Limits on the data that is collected and broadcast: the pivots, their sample and the ring directory.
MAX_PIVOTS = 1024
MAX_RINGS = 65_536
SAMPLE_PER_PIVOT = 16

_FITTING_PASSES = 4
_FIRST_RINGS, _GROWTH = 2, 16
_QUERY_BLOCK_SIZE = 512
_BOUNDS_PER_BATCH = 2**22
_NO_SCORE = -(2**63)
# Bounds are computed in doubles, so widen them by this fraction of the squared norms to allow for rounding.
_BOUND_EPSILON = 1e-6

_PENDING_QUERY_SCHEMA = "query_id long, vector array<long>, floor long"
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Returns null if any component is null or non-finite."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(scale * x.cast("double"))),
    )


def _filter_and_deduplicate(vectors: DataFrame) -> DataFrame:
    if vectors.schema["vector"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError("Exact scores need vectors of integers; see `quantize`")
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return top_n_per_group(valid_vectors, ["vec_id"], [desc("vector")])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            - 2 * (vectors @ pivots.T)
            + _squared_norms(pivots),
            0,
        )
    )


def _fit_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Seed pivots by farthest-first traversal, then refine them with k-means iterations on the sample."""
    pivots = []
    min_sq_distances = np.full(len(sample), np.inf)
    while len(pivots) < pivot_count and min_sq_distances.max(initial=0) > 0:
        pivots.append(sample[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norms(sample - pivots[-1])
        )
    pivots = np.array(pivots).reshape(len(pivots), sample.shape[1])
    for _ in range(_FITTING_PASSES if len(sample) else 0):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _keys(batch: pa.RecordBatch, pivots: np.ndarray) -> pa.RecordBatch:
    vectors = to_matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
    nearest = _pairwise_distances(vectors, pivots).argmin(axis=1)
    keys = {
        "pivot": nearest,
        "distance": np.sqrt(_squared_norms(vectors - pivots[nearest])),
        "square": _squared_norms(vectors),
    }
    return pa.record_batch(
        {"vec_id": batch["vec_id"], "vector": batch["vector"], **keys}
    )


@dataclass(frozen=True)
class RingDirectory:
    """Per-ring metadata: pivot, inner and outer radius, maximum squared norm, and first and last page."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray
    first_page: np.ndarray
    last_page: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and ring."""
        query_sq_norms = _squared_norms(queries)[:, None]
        pivot_distances = _pairwise_distances(queries, self.pivots)[:, self.pivot]
        min_distance = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        triangle_bound = (query_sq_norms + self.square - min_distance**2) / 2
        # Tighter when norms differ: q.x = q.p + q.(x - p), and the last term is at most |q| |x - p|.
        pivot_bound = (queries @ self.pivots.T)[:, self.pivot] + np.sqrt(
            query_sq_norms
        ) * self.outer
        tolerance = _BOUND_EPSILON * (
            query_sq_norms + self.square + _squared_norms(self.pivots)[self.pivot]
        )
        return np.maximum(
            np.minimum(triangle_bound, pivot_bound) + tolerance, _NO_SCORE
        )


@dataclass(frozen=True)
class PivotIndex:
    """A ring directory and its checkpointed `pages`, with columns `pivot`, `page` and `members`."""

    rings: RingDirectory
    pages: DataFrame


def build_index(vectors: DataFrame, page_rows: int = PAGE_ROWS) -> PivotIndex:
    """Index every row of `vec_id` and `vector` (an integer array). Sampling is only used to fit the pivots.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the vector
    that sorts last. Other columns are ignored. Identical vectors are split across pages like any others.
    """
    valid_vectors = checkpoint_and_clean_shuffles(
        _filter_and_deduplicate(vectors), "vectors"
    )
    vector_count, dim = valid_vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    pivot_count = min(math.isqrt(vector_count) // 2 + 1, MAX_PIVOTS)
    sample = sample_rows(
        valid_vectors, "vec_id", SAMPLE_PER_PIVOT * pivot_count, vector_count
    ).toArrow()
    pivots = _fit_pivots(
        to_matrix(sample["vector"], dim).astype(np.float64), pivot_count
    )

    keyed_vectors = valid_vectors.mapInArrow(
        lambda batches: (_keys(batch, pivots) for batch in batches),
        "vec_id long, vector array<long>, pivot long, distance double, square double",
    )
    ranked_vectors = with_position(keyed_vectors, "pivot", "distance", "vec_id")
    pages = ranked_vectors.groupBy(
        "pivot", floor(col("position") / page_rows).alias("page")
    ).agg(
        sort_array(collect_list(struct("vec_id", "vector"))).alias("members"),
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("square").alias("square"),
    )
    pages = checkpoint_and_clean_shuffles(pages, "pivot-index")
    pages_per_ring = vector_count // page_rows // MAX_RINGS + 1
    rings = pages.groupBy(
        "pivot", floor(col("page") / pages_per_ring).alias("ring")
    ).agg(F.min("inner"), F.max("outer"), F.max("square"), F.min("page"), F.max("page"))
    directory = (
        rings.toArrow()
        .sort_by([("pivot", "ascending"), ("ring", "ascending")])
        .drop_columns("ring")
    )
    columns = (column.to_numpy() for column in directory.columns)
    return PivotIndex(
        RingDirectory(pivots, *columns), pages.select("pivot", "page", "members")
    )


def _iter_query_blocks(
    queries: pa.RecordBatch, rings: RingDirectory
) -> Iterator[tuple]:
    """Yield each block of queries with its vectors and their score bounds for all rings."""
    dim = rings.pivots.shape[1]
    block_size = min(_QUERY_BLOCK_SIZE, _BOUNDS_PER_BATCH // len(rings.pivot))
    for start in range(0, len(queries), block_size):
        block = queries.slice(start, block_size)
        vectors = to_matrix(block["vector"], dim)[:, :dim]
        yield block, vectors, rings.score_bounds(vectors.astype(np.float64))


def _route_queries_to_rings(
    queries: pa.RecordBatch, rings: RingDirectory, ring_ranks: slice
) -> Iterator[pa.RecordBatch]:
    """Yield one probe per ring and query block, for the rings ranked in `ring_ranks` that are not pruned."""
    for block, vectors, bounds in _iter_query_blocks(queries, rings):
        thresholds = block["floor"].to_numpy()
        packed = np.column_stack([block["query_id"].to_numpy(), thresholds, vectors])
        in_round = np.zeros(bounds.shape, bool)
        np.put_along_axis(
            in_round,
            np.argsort(-bounds, axis=1, kind="stable")[:, ring_ranks],
            True,
            axis=1,
        )
        ring_indices, rows = np.nonzero((in_round & (bounds >= thresholds[:, None])).T)
        for run in iter_run_slices(ring_indices):
            ring = ring_indices[run.start]
            probe = {
                name: getattr(rings, name)[[ring]]
                for name in ("pivot", "first_page", "last_page")
            }
            yield pa.record_batch({**probe, "queries": [packed[rows[run]].tobytes()]})


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 path when every partial sum fits exactly."""
    max_magnitude = math.sqrt(
        _squared_norms(queries).max() * _squared_norms(vectors).max()
    )
    if max_magnitude < 2**52:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    if max_magnitude < 2**62:
        return queries @ vectors.T
    return (
        (queries.astype(object) @ vectors.T.astype(object))
        .clip(_NO_SCORE + 1, -_NO_SCORE - 1)
        .astype(np.int64)
    )


def _search_pages(probes: pa.RecordBatch, dim: int, k: int) -> Iterator[pa.RecordBatch]:
    for packed, members in zip(probes["queries"], probes["members"]):
        queries = np.frombuffer(packed.as_py(), np.int64).reshape(-1, 2 + dim)
        query_ids = queries[:, :1]
        thresholds = np.maximum(queries[:, 1:2], _NO_SCORE + 1)
        vec_ids, vectors = members.values.flatten()
        scores = _inner_products(queries[:, 2:], to_matrix(vectors, dim))
        scores[query_ids == vec_ids.to_numpy()] = _NO_SCORE

        candidate_rows = np.flatnonzero((scores >= thresholds).any(axis=1))
        top_indices = np.argsort(~scores[candidate_rows], axis=1, kind="stable")[:, :k]
        rows = np.repeat(candidate_rows, top_indices.shape[1])
        columns = top_indices.ravel()
        candidates = {
            "query_id": query_ids[rows, 0],
            "vec_id": vec_ids.take(columns),
            "score": scores[rows, columns],
        }
        yield pa.record_batch(candidates).filter(
            candidates["score"] >= thresholds[rows, 0]
        )


def _filter_pending_queries(
    queries: pa.RecordBatch, rings: RingDirectory, n_probed: int
) -> Iterator[pa.RecordBatch]:
    """Yield the queries whose next ring could still reach their k-th best score."""
    for block, _, bounds in _iter_query_blocks(queries, rings):
        yield block.filter(
            -np.partition(-bounds, n_probed, axis=1)[:, n_probed]
            >= block["floor"].to_numpy()
        )


def search(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find the top k indexed vectors by inner product for each query (`vec_id`, `vector`), excluding its own id.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties are broken by the lowest id, and a query
    with fewer than k candidates returns them all. Vectors of unequal length are zero-padded, and scores
    saturate at the 64-bit limits. Queries with nulls or duplicate ids are handled as in `build_index`. An empty
    index or query set returns no rows. The query set can be any size, as it is never collected or broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    rings = broadcast_object(spark, index.rings)
    ring_count = len(index.rings.pivot)
    dim = index.rings.pivots.shape[1]
    order = [desc("score"), "vec_id"]
    top_k = spark.range(0).selectExpr("id AS query_id", "id AS vec_id", "id AS score")

    def probe_rings(pending: DataFrame, ring_ranks: slice) -> DataFrame:
        schema = "pivot long, first_page long, last_page long, queries binary"
        probes = flat_map_batches(
            pending,
            lambda batch: _route_queries_to_rings(batch, rings.value, ring_ranks),
            schema,
        )
        page_probes = probes.withColumn(
            "page", explode(sequence("first_page", "last_page"))
        )
        # Spark estimates the probes to be as small as the queries, and would broadcast them without the hint.
        joined = page_probes.join(index.pages.hint("merge"), ["pivot", "page"]).select(
            "queries", "members"
        )
        return flat_map_batches(
            joined, lambda batch: _search_pages(batch, dim, k), _RESULT_SCHEMA
        )

    def update_pending(pending: DataFrame, n_probed: int) -> DataFrame:
        thresholds = top_k.groupBy("query_id").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        updated = (
            pending.drop("floor")
            .join(thresholds, "query_id", "left")
            .fillna({"floor": _NO_SCORE})
        )
        return flat_map_batches(
            updated,
            lambda batch: _filter_pending_queries(batch, rings.value, n_probed),
            _PENDING_QUERY_SCHEMA,
        )

    pending = (
        _filter_and_deduplicate(queries)
        .toDF("query_id", "vector")
        .withColumn("floor", lit(_NO_SCORE))
    )
    ring_ranks = slice(0, _FIRST_RINGS)
    while ring_ranks.start < ring_count:
        if ring_ranks.start:
            pending = checkpoint_and_clean_shuffles(
                update_pending(pending, ring_ranks.start), "waiting-queries"
            )
            if pending.isEmpty():
                break
        top_k = checkpoint_and_clean_shuffles(
            top_n_per_group(
                probe_rings(pending, ring_ranks).union(top_k), ["query_id"], order, k
            ),
            "top-k",
        )
        ring_ranks = slice(ring_ranks.stop, ring_ranks.stop * _GROWTH)
    rank = row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
