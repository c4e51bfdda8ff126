"""Exact Jaccard similarity join on word shingles, using rarest-first prefix filtering.

1. Sort each document's shingles by document frequency. Most documents then have only unique shingles in
   their prefix and can be pruned.
2. Group documents with the same set size and the same shared shingles into an equivalence class with one
   representative, since they are equally similar to any other document. This covers exact duplicates and
   filled-in templates.
3. Partition the classes into cells of bounded size, co-locating most similar classes.
4. Join cells on their prefix shingles and shuffle the sets that contain them. Each pair of sets is thus
   filtered and verified in at most one bounded tile.
5. Return link counts and a spanning forest from each tile, never pairs. Merge the forests into components.

Counting all links in a large cluster of distinct near-duplicates takes quadratic time. Computing only the
components does not: each cell is first compared only with the next cell that contains a given shingle, and
a second pass compares only sets from different components.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    mode,
    struct,
    to_json,
    when,
    zeroifnull,
)

from cyclewatch.llm.arrays import (
    lengths_to_offsets,
    label_connected_components,
    ranges,
    find_run_starts,
    iter_run_slices,
)
from cyclewatch.llm.blocks import DocumentBlock, BlockedCorpus, DuplicateHashCounter
from cyclewatch.llm.prefix_filter import PrefixIndex, find_similar_sets
from cyclewatch.llm.shuffles import salted_left_join, checkpoint_and_clean_shuffles
from cyclewatch.llm.words import HashedWords
from cyclewatch.operators.components import connected_components
from cyclewatch.operators.ordering import top_n_per_group, with_running_totals

SHINGLES_PER_CELL = 2**19
SETS_PER_CELL = 1024
# This batch size bounds memory usage and does not affect the result.
_POSTINGS_PER_BATCH = 2**20

# A set element packs a shingle's hash into the low bits and its log-scaled frequency into the high byte.
_HASH_BITS = 56
_STEPS_PER_DOUBLING = 8

_SETS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "class": pa.binary(),
        "sketch": pa.binary(),
        "shared": pa.binary(),
    }
)
_SETS_SCHEMA = "doc_id long, n_shingles long, n_shared long, class binary, sketch binary, shared binary"
_LINK_COUNTS_SCHEMA = "doc_id long, root long, n_links long"


def _build_shingle_sets(
    words: HashedWords, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the offsets delimiting the texts."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - length + 1, 1), 0)
    starts = ranges(words.bounds[:-1], counts)
    text_indices = words.text_of[starts]
    hashes = words.gram_hashes(starts, np.minimum(words.counts, length)[text_indices])
    for text_slice in iter_run_slices(text_indices):
        hashes[text_slice].sort()
    distinct = find_run_starts(text_indices, hashes)
    return hashes[distinct], np.searchsorted(
        text_indices[distinct], np.arange(len(counts) + 1)
    )


def _sort_shingles_by_frequency(
    block: DocumentBlock,
    answers: pa.Table,
    census: DuplicateHashCounter,
    length: int,
    threshold: Fraction,
) -> pa.Table:
    """Return one row per document, with a `class` if it shares enough shingles to reach the threshold."""
    hashes, bounds = _build_shingle_sets(block.words, length)
    shared_indices, hash_counts = census.look_up(answers, hashes)
    log_frequency = (np.log2(hash_counts["count"]) * _STEPS_PER_DOUBLING).astype(
        np.uint64
    )
    elements = log_frequency << _HASH_BITS | hashes[shared_indices] % 2**_HASH_BITS
    shared_bounds = pairwise(np.searchsorted(shared_indices, bounds).tolist())

    rows, seen_classes = [], set()
    for doc_id, size, (start, end) in zip(
        block.ids.tolist(), np.diff(bounds).tolist(), shared_bounds
    ):
        row = {"doc_id": doc_id, "n_shingles": size, "n_shared": end - start}
        min_overlap = -(-threshold.numerator * size // threshold.denominator)
        if 0 < min_overlap <= end - start:
            shared = np.sort(elements[start:end])
            row["class"] = blake2b(
                shared, digest_size=16, salt=size.to_bytes(8, "big")
            ).digest()
            # Similar sets usually have the same minimum hashes among their most frequent shingles.
            row["sketch"] = (
                np.sort(shared[-min_overlap:] % 2**_HASH_BITS)[:3]
                .astype(">u8")
                .tobytes()
            )
            if row["class"] not in seen_classes:
                seen_classes.add(row["class"])
                row["shared"] = shared.tobytes()
        rows.append(row)
    return pa.Table.from_pylist(rows, _SETS_ARROW_SCHEMA)


def _assign_classes_to_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Return one row per class with its minimum `doc_id`, document count (`copies`) and assigned `cell`."""
    min_columns = (
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "n_shared")
    )
    classes = (
        sets.dropna(subset="class")
        .groupBy("class", "sketch")
        .agg(*min_columns, count("*").alias("copies"))
    )
    with_load = classes.withColumn(
        "load", greatest("n_shared", lit(SHINGLES_PER_CELL // cell_sets))
    )
    with_running_load = with_running_totals(
        with_load, [], ["sketch", "doc_id"], ["load"]
    )
    return with_running_load.withColumn(
        "cell", floor((col("running_load") - col("load")) / SHINGLES_PER_CELL)
    )


def _cells(classes: DataFrame, sets: DataFrame, part: str) -> DataFrame:
    """Partition the representatives' sets by cell. Sets with the same `part` are not paired across cells."""
    representatives = classes.select(
        "doc_id", "cell", col(part).alias("part"), "copies", "n_shingles"
    )
    return representatives.join(
        sets.select("doc_id", "shared").dropna(), "doc_id"
    ).repartition("cell")


def _build_prefix_postings(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one posting per prefix shingle in a cell, with the minimum size and maximum reach of its sets.

    `part` is the part those sets have in common, or null if they span several. One row per part would make
    the join pair up all unrelated documents that share a line, rather than just their cells.
    """
    index = PrefixIndex(cell, threshold)
    starts = find_run_starts(index.posted_element)
    parts = cell["part"].to_numpy()[index.posted_set]
    is_mixed = np.minimum.reduceat(parts, starts) < np.maximum.reduceat(parts, starts)
    return pa.table(
        {
            "shingle": index.posted_element[starts].view(np.int64),
            "cell": np.full(len(starts), cell["cell"][0].as_py()),
            "part": pa.array(parts[starts], mask=is_mixed),
            "size": np.minimum.reduceat(index.posted_size, starts),
            "reach": np.maximum.reduceat(index.reach, starts),
        }
    )


def _pair_with_next_posting(holdings: DataFrame) -> DataFrame:
    return holdings.withColumn(
        "other", lead("own").over(Window.partitionBy("shingle").orderBy("own.cell"))
    )


def _pair_across_components(holdings: DataFrame) -> DataFrame:
    """Pair a shingle's postings unless their sets are all in one part. The most common part is never self-joined."""
    shingle_window = Window.partitionBy("shingle")
    n_cells = count("*").over(shingle_window)
    n_single_part = count("own.part").over(shingle_window)
    spans_parts = (n_single_part < n_cells) | (
        F.min("own.part").over(shingle_window) < F.max("own.part").over(shingle_window)
    )
    candidates = holdings.withColumn("contested", (n_cells > 1) & spans_parts).filter(
        "contested"
    )
    is_main = coalesce(
        col("own.part") == mode("own.part", deterministic=True).over(shingle_window),
        lit(False),
    )
    flagged = candidates.select("shingle", "own", is_main.alias("is_main"))
    pairs = flagged.filter("NOT is_main").join(
        flagged.toDF("shingle", "other", "with_main"), "shingle"
    )
    return pairs.filter(
        "with_main OR (own.cell < other.cell AND (own.part = other.part) IS NOT TRUE)"
    )


def _find_cross_cell_probes(
    cell: pa.Table, candidates: pa.Table | pa.RecordBatchReader, threshold: Fraction
) -> pa.Table:
    """Return one row per set that has candidate matches in other cells, listing those cells in `others`."""
    index = PrefixIndex(cell, threshold)
    parts = cell["part"].to_numpy()
    batch_size = _POSTINGS_PER_BATCH // len(cell) + 1
    reader = pa.RecordBatchReader.from_stream(candidates)
    masks_by_cell = {}
    for batch in (
        rows.slice(start, batch_size)
        for rows in reader
        for start in range(0, len(rows), batch_size)
    ):
        postings, counts = index.postings_of(
            batch["shingle"].to_numpy().view(np.uint64)
        )
        other_cell, part, size, reach = batch["other"].flatten()
        cell_ids, other_cell = np.unique(other_cell, return_inverse=True)
        fields = (other_cell, part.is_null(), part.fill_null(0), size, reach)
        other_cell, is_mixed, part, size, reach = (
            np.repeat(np.asarray(field), counts) for field in fields
        )
        rows = index.posted_set[postings]
        is_candidate = (
            (size <= index.reach[postings])
            & (index.sizes[rows] <= reach)
            & (is_mixed | (parts[rows] != part))
        )
        batch_masks = np.zeros((len(cell_ids), len(cell)), bool)
        batch_masks[other_cell[is_candidate], rows[is_candidate]] = True
        for cell_id, mask in zip(cell_ids.tolist(), batch_masks):
            masks_by_cell[cell_id] = mask | masks_by_cell.get(cell_id, False)
    probe_matrix = np.array(list(masks_by_cell.values()), bool).reshape(-1, len(cell)).T
    counts = probe_matrix.sum(axis=1)
    target_cells = pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        np.fromiter(masks_by_cell, np.int64)[probe_matrix.nonzero()[1]],
    )
    return (
        cell.drop_columns("part")
        .append_column("others", target_cells)
        .filter(counts > 0)
    )


def _stream_cross_cell_probes(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Apply `_find_cross_cell_probes` to a stream in which each cell's sets precede its candidate postings.

    The number of candidates per cell grows with the corpus, so they are streamed rather than held in memory.
    """

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[run]
                for run in iter_run_slices(
                    batch["cell"].to_numpy(), np.asarray(batch["shingle"].is_valid())
                )
            )

    for (_, is_candidate_group), group in groupby(
        split_batches(), lambda rows: (rows["cell"][0], rows["shingle"][0].is_valid)
    ):
        if not is_candidate_group:
            sets = pa.Table.from_batches(group)
            continue
        candidates = pa.RecordBatchReader.from_batches(sets.schema, group)
        yield from _find_cross_cell_probes(
            sets.drop_columns(["shingle", "other"]), candidates, threshold
        ).to_batches()


def _count_links(tile: pa.Table, threshold: Fraction, between_cells: bool) -> pa.Table:
    """Return the link count and tile-local component `root` of each set with links in the tile."""
    tile = tile.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
    split = pc.index(tile["cell"], tile["cell"][-1]).as_py()
    matches = []
    if split or not between_cells:
        index = PrefixIndex(tile[split:], threshold)
        matches = list(
            find_similar_sets(
                PrefixIndex(tile[:split], threshold) if split else index, index
            )
        )
    left = np.repeat(
        [row for row, _ in matches], [len(neighbours) for _, neighbours in matches]
    ).astype(np.int64)
    right = split + np.concatenate(
        [left[:0], *(neighbours for _, neighbours in matches)]
    )

    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = ids[label_connected_components(len(tile), left, right)]
    return pa.table(
        {"doc_id": ids, "root": roots, "n_links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _count_links_within_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    tiles = cells.groupBy("cell")
    return tiles.applyInArrow(
        lambda cell: _count_links(cell, threshold, between_cells=False),
        _LINK_COUNTS_SCHEMA,
    )


def _count_links_between_cells(
    cells: DataFrame,
    threshold: Fraction,
    pair_postings: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count cross-cell links, using one tile per pair of cells that `pair_postings` matches on a prefix shingle."""
    postings = cells.groupBy("cell").applyInArrow(
        lambda cell: _build_prefix_postings(cell, threshold),
        "shingle long, cell long, part long, size long, reach long",
    )
    pairs = pair_postings(
        postings.select("shingle", struct("cell", "part", "size", "reach").alias("own"))
    )
    compatible_pairs = pairs.filter(
        "own.cell <> other.cell AND own.size <= other.reach AND other.size <= own.reach"
    )
    both_directions = array(
        struct("own.cell", "other"), struct("other.cell", col("own").alias("other"))
    )
    candidates = compatible_pairs.select("shingle", inline(both_directions))
    sets_and_candidates = cells.unionByName(
        candidates, allowMissingColumns=True
    ).repartition("cell")
    probes = sets_and_candidates.sortWithinPartitions(
        "cell", asc_nulls_first("other.cell")
    ).mapInArrow(
        lambda batches: _stream_cross_cell_probes(batches, threshold),
        "doc_id long, cell long, copies long, n_shingles long, shared binary, others array<long>",
    )
    probes = probes.withColumn("other", explode("others")).drop("others")
    tiles = probes.withColumns(
        {"low": least("cell", "other"), "high": greatest("cell", "other")}
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _count_links(tile, threshold, between_cells=True),
        _LINK_COUNTS_SCHEMA,
    )


def _with_roots(classes: DataFrame, link_counts: DataFrame) -> DataFrame:
    roots = connected_components(link_counts.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    return classes.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with its set size (`n_shingles`), the minimum id in its connected component
    (`component_id`) and, if `count_links` is set, the number of directly linked documents (`n_links`).
    The result is exact, assuming no 56-bit hash collisions between two documents' shingles.

    Texts are never truncated. A text shorter than `shingle_words` forms a single shingle; a null or blank
    text has none and is never linked. The threshold is inclusive. Rows with a null id are ignored, and
    duplicate ids are resolved by keeping the greatest text. Other columns are ignored, and empty input
    returns no rows. `cell_sets` bounds the number of sets per task and does not affect the result.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    blocks = BlockedCorpus(documents)
    hash_counter = DuplicateHashCounter(blocks.count, np.uint32)
    hash_counts = hash_counter.take(
        blocks, lambda block: _build_shingle_sets(block.words, shingle_words)[:1]
    )
    sort_shingles = partial(
        _sort_shingles_by_frequency,
        census=hash_counter,
        length=shingle_words,
        threshold=exact_threshold,
    )
    sets = checkpoint_and_clean_shuffles(
        blocks.apply(sort_shingles, _SETS_SCHEMA, hash_counts), "shingle-sets"
    )

    classes = checkpoint_and_clean_shuffles(
        _assign_classes_to_cells(sets, cell_sets), "shingle-classes"
    )
    cells = _cells(classes, sets, "cell")
    pair_postings = _pair_across_components if count_links else _pair_with_next_posting
    link_counts = checkpoint_and_clean_shuffles(
        _count_links_within_cells(cells, exact_threshold).union(
            _count_links_between_cells(cells, exact_threshold, pair_postings)
        ),
        "shingle-links",
    )
    if not count_links:
        cross_component_counts = _count_links_between_cells(
            _cells(_with_roots(classes, link_counts), sets, "root"),
            exact_threshold,
            _pair_across_components,
        )
        link_counts = link_counts.union(
            checkpoint_and_clean_shuffles(cross_component_counts, "shingle-links")
        )

    union_size = 2 * col("n_shingles") - col("n_shared")
    is_linked_within_class = (
        exact_threshold.denominator * col("n_shared")
        >= exact_threshold.numerator * union_size
    )
    n_links = zeroifnull("outside") + when(
        is_linked_within_class, col("copies") - 1
    ).otherwise(0)
    linked_classes = (
        _with_roots(classes, link_counts)
        .join(
            link_counts.groupBy("doc_id").agg(F.sum("n_links").alias("outside")),
            "doc_id",
            "left",
        )
        .select("class", "root", n_links.alias("n_links"))
        .filter("n_links > 0")
    )
    components = salted_left_join(
        sets.select("doc_id", "n_shingles", "class"),
        linked_classes,
        ["class"],
        "doc_id",
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each of the `jaccard_components`, preserving all columns.

    Null and blank texts are never treated as duplicates. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping one row with the greatest text.
    """
    components = jaccard_components(
        documents, threshold, shingle_words, count_links=False
    )
    representative_ids = components.filter("doc_id = component_id").select("doc_id")
    rows = documents.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    deduplicated = top_n_per_group(
        rows.join(representative_ids, "doc_id", "left_semi"),
        ["doc_id"],
        [desc("text"), to_json("rest")],
    )
    return deduplicated.select("text", "rest.*").to(documents.schema)
