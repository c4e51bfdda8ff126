"""Find the most correlated series by approximate nearest neighbour search, without comparing all pairs.

Once two series are centred and scaled to unit length, their correlation is their dot product. Series are
sorted by their residual k-means cluster codes and split into fixed-size *cells*, within which all pairs
are compared. Refinement rounds, as in NN-descent, then compare the neighbours of each series whose
neighbour list just improved with one another. Both kinds of round cost a fixed number of comparisons per
series. The search stops when the results for a sample of series are close enough to the exact ones.
"""

import logging
import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cyclewatch.functions.dates import month_number
from cyclewatch.operators.ordering import sample_rows, top_n_per_group, with_position
from cyclewatch.sources.scratch import materialize

log = logging.getLogger(__name__)

FIRST_MONTH = date(2022, 1, 1)
MONTHS = 36
NEIGHBORS = 5
CELL_SERIES = 1024

# The search converges when TARGET_SHARE of the sampled series are within TARGET_SHORTFALL of their
# best possible mean correlation.
SAMPLE_SERIES = 1024
TARGET_SHARE = 0.95
TARGET_SHORTFALL = 0.015
MAX_ROUNDS = 100

# Keep this many extra candidates per series, since near misses help to discover better neighbours.
_EXTRA_NEIGHBORS = 11
_PARTITIONINGS_PER_ROUND = 3
_CENTRES_PER_LEVEL = 8
_PAIR_SCHEMA = "series_id string, neighbor_id string, correlation double"


def _build_series_vectors(
    monthly: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Build a `shape` vector for each non-constant series that covers every month in the range."""
    month_index = month_number("month_date") - month_number(lit(first_month))
    values = sort_array(collect_list(struct("month_date", "value")))["value"]
    collected = (
        monthly.filter(month_index.between(0, num_months - 1))
        .groupBy("series_id")
        .agg(values.alias("all"))
    )
    complete = collected.filter(
        (size("all") == num_months) & (array_min("all") < array_max("all"))
    )
    vector = transform("all", lambda value: (value - col("all")[0]).cast("double"))
    return complete.select("series_id", vector.alias("shape"))


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    centred = values - values.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _top_k_pairs(
    ids: pa.Array,
    candidate_ids: pa.Array,
    scores: np.ndarray,
    count: int,
    thresholds: np.ndarray,
) -> pa.RecordBatch:
    """Return each row's `count` highest-scoring pairs, keeping only those above the row's threshold."""
    top_indices = np.argpartition(scores, -min(count, len(candidate_ids)), axis=1)[
        :, -count:
    ]
    rows, positions = np.nonzero(
        np.take_along_axis(scores, top_indices, 1) > thresholds[:, None]
    )
    columns = top_indices[rows, positions]
    pairs = {
        "series_id": ids.take(rows),
        "neighbor_id": candidate_ids.take(columns),
        "correlation": scores[rows, columns],
    }
    return pa.record_batch(pairs)


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_residual_kmeans(sample: np.ndarray, depth: int, seed: int) -> list[np.ndarray]:
    """Fit `depth` levels of k-means centres, each on the residuals of the previous levels."""
    rng, levels = np.random.default_rng(seed), []
    for _ in range(depth):
        centres = rng.permutation(sample)[:_CENTRES_PER_LEVEL]
        for _ in range(3):
            labels = _nearest_centres(sample, centres)
            centres = np.array(
                [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        levels.append(centres)
        sample = sample - centres[_nearest_centres(sample, centres)]
    return levels


class _NeighborSearch:
    """Iterative neighbour search. `lists` holds each series' best pairs so far, with new ones flagged `fresh`."""

    def __init__(self, vectors: DataFrame, num_series: int, count: int):
        self.shapes = vectors
        self.total = num_series
        self.count = count
        self.sample = sample_rows(
            vectors, "series_id", SAMPLE_SERIES, num_series
        ).toArrow()
        self.comparisons = vectors.sparkSession.sparkContext.accumulator(0)
        self.length = count + _EXTRA_NEIGHBORS
        self.lists = None

    def run(self) -> DataFrame:
        exact_means = materialize(self._exact_means(), "exact-neighbors")
        stalled = True
        for round_index in range(MAX_ROUNDS):
            self._compare(self._cells(round_index) if stalled else self._circles())
            if self._share_close_to(exact_means) >= TARGET_SHARE:
                log.info(
                    "Made %d comparisons per series in %d rounds",
                    self.comparisons.value / self.total,
                    round_index + 1,
                )
                return self.lists.filter(col("position") <= self.count)
            stalled = self.lists.filter("fresh").count() < self.total
        raise RuntimeError(
            f"The search for similar series was still too inexact after {MAX_ROUNDS} rounds"
        )

    def _cells(self, round_index: int) -> DataFrame:
        """Assign every series to a cell (`group`) in each of several newly fitted partitionings."""
        depth = (
            math.ceil(math.log(max(self.total / CELL_SERIES, 1), _CENTRES_PER_LEVEL))
            + 1
        )
        seeds = range(
            round_index * _PARTITIONINGS_PER_ROUND,
            (round_index + 1) * _PARTITIONINGS_PER_ROUND,
        )
        quantizers = [
            _fit_residual_kmeans(_unit_vectors(self.sample["shape"]), depth, seed)
            for seed in seeds
        ]

        @arrow_udf("array<bigint>")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            unit_vectors = _unit_vectors(vectors)
            codes = np.zeros((len(vectors), len(quantizers)), np.int64)
            for code, levels in zip(codes.T, quantizers):
                residuals = unit_vectors
                for centres in levels:
                    labels = _nearest_centres(residuals, centres)
                    code[:], residuals = (
                        code * _CENTRES_PER_LEVEL + labels,
                        residuals - centres[labels],
                    )
            return pa.ListArray.from_arrays(
                np.arange(0, codes.size + 1, len(quantizers)), codes.ravel()
            )

        encoded = self.shapes.select(
            "series_id", posexplode(encode_vectors("shape")).alias("division", "path")
        )
        numbered = with_position(
            encoded,
            "division",
            "path",
            xxhash64("series_id", "division", lit(round_index)),
        )
        num_cells = math.ceil(self.total / CELL_SERIES)
        return numbered.select(
            "series_id",
            floor((col("position") - 1) / self.total * num_cells).alias("group"),
        )

    def _circles(self) -> DataFrame:
        """Build a candidate `group` per series with a new pair, from its neighbours and closest reverse neighbours."""
        reverse_neighbors = top_n_per_group(
            self.lists, ["neighbor_id"], [desc("correlation"), "series_id"], self.length
        )
        members = self.lists.select("neighbor_id", "series_id", "fresh").union(
            reverse_neighbors.select("series_id", "neighbor_id", "fresh")
        )
        has_new_pair = F.max("fresh").over(Window.partitionBy("group"))
        members = members.toDF("series_id", "group", "fresh").withColumn(
            "fresh", has_new_pair
        )
        return members.filter("fresh").select("series_id", "group").distinct()

    def _compare(self, members: DataFrame) -> None:
        max_neighbors = self.length
        comparisons = self.comparisons

        def score_group(group: pa.ListScalar) -> pa.RecordBatch:
            ids, vectors, thresholds = group.values.flatten()
            unit_vectors = _unit_vectors(vectors)
            scores = (unit_vectors @ unit_vectors.T).clip(-1, 1)
            np.fill_diagonal(scores, -np.inf)
            comparisons.add(scores.size)
            return _top_k_pairs(ids, ids, scores, max_neighbors, thresholds.to_numpy())

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.concat_batches(map(score_group, batch["members"]))
                for batch in batches
            )

        series_state = self.shapes.withColumn("floor", lit(-math.inf))
        if self.lists is not None:
            thresholds = self.lists.filter(col("position") == max_neighbors).select(
                "series_id", "correlation"
            )
            series_state = series_state.join(
                thresholds, "series_id", "left"
            ).withColumn("floor", coalesce("correlation", "floor"))
        member = struct("series_id", "shape", "floor")
        groups = (
            members.join(series_state, "series_id")
            .repartition("group")
            .groupBy("group")
        )
        pairs = groups.agg(
            sort_array(collect_list(member)).alias("members")
        ).mapInArrow(score_batches, _PAIR_SCHEMA)
        pairs = pairs.withColumn("fresh", lit(True))
        if self.lists is not None:
            pairs = pairs.union(self.lists.drop("position"))

        merged = pairs.groupBy("series_id", "neighbor_id").agg(
            F.max("correlation").alias("correlation"), F.min("fresh").alias("fresh")
        )
        # Break ties by hash so that one of many identical series does not become a hub in every neighbour list.
        rank_window = Window.partitionBy("series_id").orderBy(
            desc("correlation"), xxhash64("series_id", "neighbor_id")
        )
        ranked = merged.withColumn("position", row_number().over(rank_window))
        self.lists = materialize(
            ranked.filter(col("position") <= max_neighbors), "neighbors"
        )

    def _exact_means(self) -> DataFrame:
        """Compute each sampled series' `best` possible mean correlation in one brute-force pass over all series."""
        ids = self.sample["series_id"].combine_chunks()
        sample_vectors = _unit_vectors(self.sample["shape"])
        count = self.count

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(CELL_SERIES):
                    scores = sample_vectors @ _unit_vectors(chunk["shape"]).T
                    self_indices = (
                        pc.index_in(ids, chunk["series_id"]).fill_null(-1).to_numpy()
                    )
                    scores[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
                    yield _top_k_pairs(
                        ids,
                        chunk["series_id"],
                        scores,
                        count,
                        np.full(len(ids), -np.inf),
                    )

        top_pairs = top_n_per_group(
            self.shapes.mapInArrow(score_batches, _PAIR_SCHEMA),
            ["series_id"],
            [desc("correlation")],
            count,
        )
        return top_pairs.groupBy("series_id").agg(avg("correlation").alias("best"))

    def _share_close_to(self, exact_means: DataFrame) -> float:
        sample_pairs = self.lists.filter(col("position") <= self.count).join(
            exact_means, "series_id"
        )
        shortfalls = sample_pairs.groupBy("series_id").agg(
            avg(col("best") - col("correlation")).alias("shortfall")
        )
        return shortfalls.agg(
            coalesce(avg((col("shortfall") <= TARGET_SHORTFALL).cast("int")), lit(1))
        ).first()[0]


def find_similar_series(
    monthly: DataFrame,
    first_month: date = FIRST_MONTH,
    num_months: int = MONTHS,
    count: int = NEIGHBORS,
) -> DataFrame:
    """Return the `count` most correlated neighbours of each non-constant series with a mean for every month.

    The correlations are exact; the choice of neighbours is approximate.
    """
    if not 0 < count < CELL_SERIES // 2:
        raise ValueError(
            f"`count` must be positive and below {CELL_SERIES // 2}, the size of the smallest cell"
        )
    vectors = materialize(
        _build_series_vectors(monthly, first_month, num_months), "shapes"
    )
    if num_series := vectors.count():
        neighbors = _NeighborSearch(vectors, num_series, count).run()
    else:
        neighbors = monthly.sparkSession.createDataFrame(
            [], f"{_PAIR_SCHEMA}, position int"
        )
    return neighbors.select("series_id", "position", "neighbor_id", "correlation")
