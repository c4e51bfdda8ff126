"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Two documents from the same duplicate cluster never share a sequence, and each sequence has a per-source
limit. Pieces are hash-partitioned into shards of bounded size, which spreads skewed sources and clusters
evenly, and each shard is packed independently.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cyclewatch.llm.words import split_words
from cyclewatch.operators.ordering import top_n_per_group
from cyclewatch.sources.scratch import materialize

DEFAULT_CAPACITY = 2048
MAX_PER_SOURCE = 2
PIECES_PER_SHARD = 16_384
_SKEW_THRESHOLD = 0.2
# A shard is worth repacking if more than this fraction of its bin capacity is unused.
_WASTE_THRESHOLD = 0.02


@dataclass
class _Bin:
    """A sequence being packed. Its bitmasks mark the sources and clusters that it no longer accepts."""

    number: int
    room: int
    closed_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


@dataclass
class _BinBucket:
    """Bins with equal remaining capacity. The bitmasks mark sources and clusters that all are known to reject."""

    bins: list[_Bin] = field(default_factory=list)
    closed_sources: int = -1
    clusters: int = -1

    def put(self, bin_: _Bin) -> None:
        self.bins.append(bin_)
        self.closed_sources &= bin_.closed_sources
        self.clusters &= bin_.clusters

    def take(self, source_bit: int, cluster_bit: int) -> _Bin | None:
        closed_sources = clusters = -1
        for index in reversed(range(len(self.bins))):
            bin_ = self.bins[index]
            if not (bin_.closed_sources & source_bit or bin_.clusters & cluster_bit):
                return self.bins.pop(index)
            closed_sources = closed_sources & bin_.closed_sources
            clusters = clusters & bin_.clusters
        self.closed_sources, self.clusters = closed_sources, clusters
        return None


class _OpenBins:
    """Partially filled bins, sorted by remaining capacity."""

    def __init__(self):
        self._rooms: list[int] = []
        self._shelves: dict[int, _BinBucket] = {}

    def put(self, bin_: _Bin) -> None:
        if bin_.room not in self._shelves:
            insort(self._rooms, bin_.room)
            self._shelves[bin_.room] = _BinBucket()
        self._shelves[bin_.room].put(bin_)

    def take_tightest(
        self, size: int, source_bit: int, cluster_bit: int
    ) -> _Bin | None:
        """Remove and return the fullest bin that fits `size` and accepts the source and cluster, if any."""
        for index in range(bisect_left(self._rooms, size), len(self._rooms)):
            bucket = self._shelves[self._rooms[index]]
            if bucket.closed_sources & source_bit or bucket.clusters & cluster_bit:
                continue
            if bin_ := bucket.take(source_bit, cluster_bit):
                if not bucket.bins:
                    del self._shelves[self._rooms.pop(index)]
                return bin_
        return None


def _assign_conflict_bits(values: Iterable, count_threshold: float) -> dict:
    """Assign a bit to each non-null value that occurs more than `count_threshold` times, most frequent first."""
    counts = Counter(value for value in values if value is not None).most_common()
    return {
        value: 1 << rank
        for rank, (value, count) in enumerate(counts)
        if count > count_threshold
    }


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    max_per_source: int,
) -> list[tuple[int, int]]:
    """Pack pieces by best fit in the given order, and return the bin number and offset of each."""
    source_bits = _assign_conflict_bits(sources, max_per_source)
    cluster_bits = _assign_conflict_bits(clusters, 1)
    open_bins = _OpenBins()
    bin_count = 0
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit = source_bits.get(source, 0)
        cluster_bit = cluster_bits.get(cluster, 0)
        bin_ = open_bins.take_tightest(size, source_bit, cluster_bit)
        if bin_ is None:
            bin_ = _Bin(bin_count, capacity)
            bin_count = bin_count + 1
        placements.append((bin_.number, capacity - bin_.room))
        bin_.room -= size
        if bin_.room:
            bin_.clusters |= cluster_bit
            bin_.pieces_by_source[source] += 1
            if bin_.pieces_by_source[source] == max_per_source:
                bin_.closed_sources |= source_bit
            open_bins.put(bin_)
    return placements


def _sort_most_constrained_first(
    pieces: pa.Table, capacity: int, max_per_source: int, all_copies: bool
) -> pa.Table:
    """Sort pieces longest first, prioritising skewed sources and clusters that must span many bins.

    If packed last, their short pieces would find most bins full or conflicting, and open nearly empty ones.
    With `all_copies`, every cluster of two or more pieces is prioritised.
    """
    bin_threshold = max(
        _SKEW_THRESHOLD * pc.sum(pieces["n_tokens"]).as_py() / capacity, 1
    )

    def flag_skewed(column: str, count_threshold: float) -> list[bool]:
        values = pieces[column].to_pylist()
        hot_keys = _assign_conflict_bits(values, count_threshold)
        return [value in hot_keys for value in values]

    source_mask = flag_skewed("source", max_per_source * bin_threshold)
    cluster_mask = flag_skewed("cluster", 1 if all_copies else bin_threshold)
    flagged = pieces.append_column("crowded", pc.or_(source_mask, cluster_mask))
    order = [
        ("crowded", "descending"),
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    return flagged.sort_by(order).drop_columns("crowded")


def _assign_bins(
    pieces: pa.Table, capacity: int, max_per_source: int, all_copies: bool
) -> pa.Table:
    pieces = _sort_most_constrained_first(pieces, capacity, max_per_source, all_copies)
    columns = (pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
    bin_numbers, offsets = zip(*pack_best_fit(*columns, capacity, max_per_source))
    base_bin_id = pieces["shard"][0].as_py() << 32
    placed = pieces.drop_columns("shard").append_column(
        "bin_id", pa.array([base_bin_id + n for n in bin_numbers])
    )
    return placed.append_column("offset", pa.array(offsets))


def _count_bins(placed: pa.Table) -> int:
    return pc.count_distinct(placed["bin_id"]).as_py()


def _pack_shard(pieces: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    """Pack one shard. Short duplicates packed last each open a bin, so retry with duplicates first if waste is high."""
    placed = _assign_bins(pieces, capacity, max_per_source, all_copies=False)
    if pc.sum(pieces["n_tokens"]).as_py() >= (
        1 - _WASTE_THRESHOLD
    ) * capacity * _count_bins(placed):
        return placed
    return min(
        placed,
        _assign_bins(pieces, capacity, max_per_source, all_copies=True),
        key=_count_bins,
    )


def pack_sequences(
    documents: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents, given as `doc_id`, `n_tokens`, `source` and `cluster`, into bins of `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), its `n_tokens`, `source`, `cluster`, `bin_id`
    and the `offset` in that bin. A document is split only if it exceeds `capacity`, into full pieces and a
    remainder. A bin holds at most `max_per_source` pieces per source, and one per cluster.

    A null source or cluster never conflicts. Pieces of equal length are packed in id order, and ties between
    bins go to the most recently filled. A document with a zero, null or negative token count gets one row
    with 0 tokens and no bin. Rows with a null id are dropped, and the rest are deduplicated by id, keeping
    the highest token count. Other columns are ignored, and an empty input returns no rows.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("`capacity`, `per_source` and `shard_pieces` must be positive")
    token_count = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    doc_sizes = documents.select("doc_id", token_count, "source", "cluster").dropna(
        subset="doc_id"
    )
    doc_sizes = materialize(
        top_n_per_group(doc_sizes, ["doc_id"], [desc("n_tokens"), "cluster", "source"]),
        "packing",
    )

    piece_count = greatest(ceil(col("n_tokens") / capacity), lit(1))
    (total_pieces,) = doc_sizes.agg(zeroifnull(F.sum(piece_count))).first()
    pieces = doc_sizes.withColumn(
        "piece", explode(sequence(lit(0), piece_count - 1))
    ).select(
        "doc_id",
        "piece",
        least(col("n_tokens") - col("piece") * capacity, lit(capacity)).alias(
            "n_tokens"
        ),
        "source",
        "cluster",
    )
    null_long = lit(None).cast("long")
    empty_pieces = pieces.filter("n_tokens = 0").withColumns(
        {"bin_id": null_long, "offset": null_long}
    )
    shard_key = pmod(xxhash64("doc_id", "piece"), lit(total_pieces // shard_pieces + 1))
    shards = (
        pieces.filter("n_tokens > 0").withColumn("shard", shard_key).groupBy("shard")
    )
    return shards.applyInArrow(
        lambda table: _pack_shard(table, capacity, max_per_source), empty_pieces.schema
    ).union(empty_pieces)


def with_tokens_and_cluster(documents: DataFrame) -> DataFrame:
    """Add `n_tokens`, the word count, and `cluster`, a hash shared by texts with the same word sequence."""
    word_stats = transform(
        array(split_words("text")),
        lambda words: struct(
            F.size(words).alias("n_tokens"), xxhash64(words).alias("cluster")
        ),
    )
    return documents.drop("n_tokens", "cluster").select("*", inline(word_stats))


def pack_texts(
    documents: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
) -> DataFrame:
    """Apply `with_tokens_and_cluster` and `pack_sequences`, and add the `text` of each piece.

    Concatenating a document's pieces restores its text. A document with no words gets one row with null text.
    """
    with_counts = with_tokens_and_cluster(
        documents.select("doc_id", "source", "text").dropna(subset="doc_id")
    )
    deduplicated = top_n_per_group(
        with_counts, ["doc_id"], [desc("n_tokens"), "cluster", "text"]
    )
    pieces = regexp_extract_all("text", lit(rf"\G\s*+(?:\S++\s*+){{1,{capacity}}}+"), 0)
    piece_texts = deduplicated.select(
        "doc_id", posexplode(pieces).alias("piece", "text")
    )
    return pack_sequences(with_counts, capacity, max_per_source).join(
        piece_texts, ["doc_id", "piece"], "left"
    )
