"""Compare the spans left unresolved by a document's initial matches with all earlier candidate sources.

Seeds here are all n-grams of `words_per_edit - 1` words; every passage within the tolerance preserves
some of them. A span is a range of text in which repeated seeds are dense enough to form a passage.
Source spans are deduplicated, then compared with the unresolved spans whose seeds they contain, in tiles
of bounded size. The number of tiles is quadratic in the word count of those spans.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cyclewatch.llm.arrays import (
    lengths_to_offsets,
    find,
    from_binary,
    chunk_by_bytes,
    ranges,
    find_run_starts,
    iter_run_slices,
    to_binary,
)
from cyclewatch.llm.blocks import DocumentBlock, BlockedCorpus, DuplicateHashCounter
from cyclewatch.llm.chaining import MAX_GAP_EDITS, Match, MatchTolerance, mark_passages
from cyclewatch.llm.shuffles import checkpoint_and_clean_shuffles
from cyclewatch.llm.words import HashedWords
from cyclewatch.operators.ordering import top_n_per_group

MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "source_doc_id", *Match._fields)}
)

TILE_WORDS = 2**22
# Size of the seed filter in bits. A saturated filter gives more false positives, but never false negatives.
_FILTER_BITS = 2**27
# Number of leading hash bits in a tile's prefilter, which skips the index lookup for most non-matching seeds.
_MARK_BITS = 24
# Batch sizes bound memory usage and do not affect the result.
_PAIRS_PER_BATCH = 2**15
_CELLS_PER_BATCH = 2**20
_WORDS_PER_BATCH = 2**18
_POSTINGS_PER_BATCH = 2**16


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _find_last_at_least(
    thresholds: np.ndarray, values: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """For each position, return the last index in its segment whose value is at least that position's threshold.

    `is_boundary` marks the start of each segment.
    """
    segment_offsets = np.cumsum(is_boundary) * (
        values.max(initial=0) - thresholds.min(initial=0) + 1
    )
    suffix_max = np.maximum.accumulate((values - segment_offsets)[::-1])[::-1]
    return np.searchsorted(-suffix_max, segment_offsets - thresholds, "right") - 1


def _find_candidate_spans(
    words: HashedWords, seeds: np.ndarray, min_length: int, tolerance: MatchTolerance
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of spans that could contain a passage of `min_length` words using only these seeds.

    An edit invalidates at most k seeds of k words, so the missing seeds give a lower bound on the edit distance.
    """
    k = tolerance.seed_words
    is_boundary = (np.diff(words.text_of[seeds], prepend=0) > 0) | (
        np.diff(seeds, prepend=0) > tolerance.seed_gap
    )
    scores = (k + 1) * np.arange(len(seeds)) - seeds
    ends = seeds[_find_last_at_least(scores - k * k, scores, is_boundary)] + k
    is_long_enough = ends - seeds >= min_length
    starts = seeds[is_long_enough]
    ends = np.maximum.accumulate(ends[is_long_enough])
    run_starts = find_run_starts(np.cumsum(starts >= np.roll(ends, 1)))
    return starts[run_starts], np.maximum.reduceat(ends, run_starts)


def _rows(
    block: DocumentBlock,
    starts: np.ndarray,
    ends: np.ndarray,
    **word_columns: np.ndarray,
) -> dict:
    """Build the span columns: document id, start offset, and packed word hashes and other per-word values."""
    text_idx = block.words.text_of[starts]
    positions = ranges(starts, ends - starts)
    bounds = lengths_to_offsets(ends - starts)
    word_columns = {"words": block.words.hashes.astype(np.uint32), **word_columns}
    packed = {
        name: to_binary(values[positions], bounds)
        for name, values in word_columns.items()
    }
    return {
        "doc_id": block.ids[text_idx],
        "start": starts - block.words.bounds[text_idx],
        **packed,
    }


def _to_block_offsets(
    block: DocumentBlock, matches: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    offsets = block.words.bounds[
        np.searchsorted(block.ids, matches["doc_id"].to_numpy())
    ]
    return offsets + matches["start"].to_numpy(), offsets + matches["end"].to_numpy()


def _compute_seeds(
    block: DocumentBlock, matches: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all seed starts and hashes, and a mask of the seeds already covered by an exact match."""
    starts = block.words.gram_starts(k)
    low, high = _to_block_offsets(
        block, matches.filter(matches["edits"].to_numpy() == 0)
    )
    is_matched = _coverage_mask(
        len(block.words.hashes), low, np.maximum(high - k + 1, low)
    )
    return starts, block.words.gram_hashes(starts, k), is_matched[starts]


def _get_unmatched_seeds(
    block: DocumentBlock, matches: pa.Table, k: int
) -> tuple[np.ndarray]:
    _, hashes, is_matched = _compute_seeds(block, matches, k)
    return (hashes[~is_matched],)


def _find_unresolved_spans(
    block: DocumentBlock,
    mail: pa.Table,
    census: DuplicateHashCounter,
    tolerance: MatchTolerance,
) -> pa.Table:
    """Return the spans containing a repeated seed that is not yet fully removed.

    `mail` is the union of the block's matches (null `key`) and the duplicate hashes from `census`.
    """
    k = tolerance.seed_words
    size = len(block.words.hashes)
    matches = mail.filter(mail["key"].is_null())
    seeds, hashes, is_repeated = _compute_seeds(block, matches, k)
    is_repeated[census.look_up(mail.filter(mail["key"].is_valid()), hashes)[0]] = True
    seeds = seeds[is_repeated]
    hashes = hashes[is_repeated]

    low, high = _to_block_offsets(block, matches)
    is_passage = high - low >= tolerance.min_words
    removed = _coverage_mask(size, low[is_passage], high[is_passage])
    cum_remaining_words = lengths_to_offsets(~removed)
    cum_remaining_seeds = lengths_to_offsets(
        cum_remaining_words[seeds] < cum_remaining_words[seeds + k]
    )

    starts, ends = _find_candidate_spans(
        block.words, seeds, tolerance.min_words, tolerance
    )
    first = np.searchsorted(seeds, starts)
    last = np.searchsorted(seeds, ends - k, "right")
    is_unresolved = cum_remaining_seeds[first] < cum_remaining_seeds[last]
    counts = (last - first)[is_unresolved]
    bits = (hashes[ranges(first[is_unresolved], counts)] % _FILTER_BITS).astype(
        np.int32
    )
    columns = _rows(
        block,
        starts[is_unresolved],
        ends[is_unresolved],
        removed=removed.view(np.uint8),
    )
    return pa.table(
        columns | {"bits": pa.ListArray.from_arrays(lengths_to_offsets(counts), bits)}
    )


def _build_seed_filter(unresolved_df: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of the repeated seeds in the unresolved spans."""
    bits_df = unresolved_df.select(explode("bits").alias("bit"))
    chunks = (
        bits_df.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[chunks[0].to_numpy()] = chunks[1].to_numpy()
    return bitmap


def _find_source_spans(
    block: DocumentBlock, bitmap: np.ndarray, tolerance: MatchTolerance
) -> pa.Table:
    """Return the candidate source spans formed by the seeds that pass the filter.

    The minimum length is lower here, because insertions can make a copy longer than its source.
    """
    words = block.words
    seeds = words.gram_starts(tolerance.seed_words)
    bits = (words.gram_hashes(seeds, tolerance.seed_words) % _FILTER_BITS).astype(
        np.int64
    )
    in_filter = (bitmap[bits >> 6] >> (bits & 63)) & 1 == 1
    starts, ends = _find_candidate_spans(
        words, seeds[in_filter], tolerance.kept(1), tolerance
    )
    return pa.table(
        _rows(block, starts, ends)
        | {"digest": words.gram_hashes(starts, ends - starts).view(np.int64)}
    )


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of `length` words."""
    hashes = words[length - 1 :]
    for lag in range(1, length):
        hashes = hashes * 0x9E3779B1 + words[length - 1 - lag : -lag]
    return hashes


def _approx_isin(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Test membership in `known_hashes` using only the low 16 bits. False positives are possible."""
    table = np.zeros(2**16, bool)
    table[known_hashes.astype(np.uint16)] = True
    return table.take(hashes.astype(np.uint16))


def _assign_seed_ids(words: np.ndarray, k: int) -> np.ndarray:
    """Assign a collision-free id to each n-gram of `k` words, so only equal n-grams share an id."""
    ids, length = words, 1
    while length < k:
        step = min(length, k - length)
        _, ids = np.unique(ids[:-step] << 32 | ids[step:], return_inverse=True)
        length += step
    return ids


def _find_match_boundaries(
    seeds: np.ndarray,
    adjacent_words: np.ndarray,
    target_slice: slice,
    source_slice: slice,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the diagonal and target position of each pair of equal seeds whose adjacent words differ.

    Results are sorted by diagonal, then by target position.
    """
    keys = seeds << 32 | adjacent_words
    positions = keys[target_slice].argsort()
    target_keys = keys[target_slice][positions]
    source_keys, inverse = np.unique(keys[source_slice], return_inverse=True)
    lows = target_keys.searchsorted([source_keys >> 32 << 32, source_keys + 1])[
        :, inverse
    ].ravel()
    counts = (
        target_keys.searchsorted([source_keys, (source_keys >> 32) + 1 << 32])[
            :, inverse
        ].ravel()
        - lows
    )
    positions = positions[ranges(lows, counts)]
    packed = np.sort(
        np.tile(np.arange(len(inverse)), 2).repeat(counts) - positions << 32 | positions
    )
    return packed >> 32, packed & 2**32 - 1


def _find_exact_matches(target: np.ndarray, source: np.ndarray, k: int) -> np.ndarray:
    """Return the maximal exact matches as sorted rows of (start, end, source_start, source_end).

    Matches are found by their boundaries, so the cost on periodic text scales with the output size.
    """
    vocab, words = np.unique(np.concatenate([target, source]), return_inverse=True)
    sentinel = len(vocab)
    words = np.concatenate(
        [
            [sentinel],
            words[: len(target)],
            [sentinel + 1],
            words[len(target) :],
            [sentinel],
        ]
    )
    seeds = _assign_seed_ids(words[1:-1], k)
    slices = slice(len(target) - k + 1), slice(len(target) + 1, None)
    diagonals, starts = _find_match_boundaries(seeds, words[: len(seeds)], *slices)
    ends = _find_match_boundaries(seeds, words[k + 1 :], *slices)[1] + k
    return np.column_stack([starts, ends, starts + diagonals, ends + diagonals])[
        np.lexsort([ends, starts])
    ]


def _remaining_seed_mask(removed: bytearray, k: int) -> np.ndarray:
    """Return a mask of the remaining seeds: those with at least one word that is not removed."""
    return np.convolve(np.frombuffer(removed, np.uint8), np.ones(k), "valid") < k


def _prune_matches(
    matches: np.ndarray,
    target: np.ndarray,
    source: np.ndarray,
    removed: bytearray,
    tolerance: MatchTolerance,
) -> list[Match]:
    """Keep the matches between any two that could start and end a passage with a word not yet removed.

    Each word on one side that is missing from the other costs an edit, as does each word by which the other is longer.
    """
    start, end, source_start, source_end = np.ascontiguousarray(matches.T, np.int32)
    cum_target_only, cum_source_only = (
        lengths_to_offsets(~_approx_isin(*pair))
        for pair in ((target, source), (source, target))
    )
    cum_remaining = lengths_to_offsets(np.frombuffer(removed, np.uint8) == 0)
    max_ends = np.zeros(len(matches), np.int32)
    candidates = np.arange(len(matches))
    batch = slice(0, 0)
    while (low := batch.stop) < len(matches) and len(candidates):
        # Matches are sorted, so only those that end past the current maximum end can extend it.
        cutoff = max(
            max_ends[batch].max(initial=0), start[low] + tolerance.min_words - 1
        )
        candidates = candidates[
            (end[candidates] > cutoff)
            & (cum_remaining[end[candidates]] > cum_remaining[start[low]])
        ]
        batch = slice(low, low + _PAIRS_PER_BATCH // (len(candidates) + 1) + 1)
        length = end[candidates] - start[batch, None]
        source_length = source_end[candidates] - source_start[batch, None]
        min_length = np.maximum(
            tolerance.words_per_edit * abs(source_length - length), tolerance.min_words
        )
        first, last = np.nonzero(length >= min_length)
        length, length_diff = (
            length[first, last],
            source_length[first, last] - length[first, last],
        )
        first, last = first + low, candidates[last]
        min_edits = np.maximum(
            cum_target_only[end[last]]
            - cum_target_only[start[first]]
            + np.maximum(length_diff, 0),
            cum_source_only[source_end[last]]
            - cum_source_only[source_start[first]]
            + np.maximum(-length_diff, 0),
        )
        is_feasible = (length >= tolerance.words_per_edit * min_edits) & (
            cum_remaining[end[last]] > cum_remaining[start[first]]
        )
        np.maximum.at(max_ends, first[is_feasible], end[last[is_feasible]])
    return [
        Match(*offsets)
        for offsets in matches[start < np.maximum.accumulate(max_ends)].tolist()
    ]


class _Shared(NamedTuple):
    """Groups of nearby seeds in a span that have the same earlier sources, with the postings range for those sources.

    `stretch` is the span index, and `is_open` marks the groups with a word that is not yet removed.
    """

    stretch: np.ndarray
    digest: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    seeds: np.ndarray
    is_open: np.ndarray
    first_posting: np.ndarray
    postings: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Shared":
        return _Shared(*(column[rows] for column in self))

    def bundled(self, max_gap: np.ndarray | int) -> "_Shared":
        """Merge consecutive rows that have the same sources and are at most `max_gap` words apart."""
        run_starts = find_run_starts(
            self.stretch,
            self.digest,
            np.cumsum(self.earliest > np.roll(self.latest, 1) + max_gap),
        )
        return self.take(run_starts)._replace(
            latest=np.maximum.reduceat(self.latest, run_starts),
            seeds=np.add.reduceat(self.seeds, run_starts),
            is_open=np.logical_or.reduceat(self.is_open, run_starts),
        )


class _SourceSpanIndex:
    """Inverted index from seed hash to the source spans of one tile, sorted by document id."""

    def __init__(self, sources: pa.Table, tolerance: MatchTolerance):
        sources = sources.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        self._tolerance = tolerance
        k = tolerance.seed_words
        self._ids = sources["doc_id"].to_numpy()
        self._starts = sources["start"].to_numpy()
        self._words, self._sizes = from_binary(sources["words"], np.uint32)
        self._bounds = lengths_to_offsets(self._sizes)
        postings = (
            _hash_ngrams(self._words, k)[
                ranges(self._bounds[:-1], self._sizes - k + 1)
            ].astype(np.uint64)
            << 32
        )
        postings |= np.repeat(
            np.arange(len(sources), dtype=np.uint32), self._sizes - k + 1
        )
        postings.sort()
        self._postings = postings[find_run_starts(postings)]
        self._owners = self._postings.astype(np.int32)
        # Prefix sums of random tags give an O(1) check of whether two postings ranges list the same sources.
        tags = np.random.default_rng(0).integers(
            2**64, size=len(sources), dtype=np.uint64
        )
        self._tag_sums = np.zeros(len(self._owners) + 1, np.uint64)
        self._marks = np.zeros(2**_MARK_BITS, bool)
        for low in range(0, len(self._owners), _POSTINGS_PER_BATCH):
            batch = slice(low, low + _POSTINGS_PER_BATCH)
            self._tag_sums[1:][batch] = tags.take(self._owners[batch])
            self._marks[(self._postings[batch] >> 64 - _MARK_BITS).view(np.int64)] = (
                True
            )
        np.cumsum(self._tag_sums, out=self._tag_sums)
        bigrams = _hash_ngrams(self._words, 2).astype(np.uint16)
        self._pairs = [
            bigrams[start:end] for start, end in pairwise(self._bounds.tolist())
        ]

    def passages(self, spans: pa.Table) -> Iterator[tuple]:
        """Yield the passages from earlier sources that cover words not yet `removed` from each span."""
        rows = list(
            zip(
                *spans.select(["doc_id", "start", "words", "removed"])
                .to_pydict()
                .values()
            )
        )
        for span_idx, sources in self._candidates(spans):
            doc_id, offset, words, removed = rows[span_idx]
            words = np.frombuffer(words, np.uint32)
            removed = bytearray(removed)
            batch_size = _CELLS_PER_BATCH // len(words) + 1
            for low in range(0, len(sources), batch_size):
                dense_sources = self._dense(sources[low : low + batch_size], words)
                for source_doc_id, start, end, *rest in self._aligned(
                    dense_sources, words, removed
                ):
                    yield doc_id, source_doc_id, offset + start, offset + end, *rest

    def _aligned(
        self, sources: np.ndarray, words: np.ndarray, removed: bytearray
    ) -> Iterator[tuple]:
        """Align the sources in order, refiltering the rest whenever an alignment removes words."""
        k = self._tolerance.seed_words
        while len(sources):
            excerpts = self._excerpts(sources, words, _remaining_seed_mask(removed, k))
            if not len(excerpts[0]):
                return
            sources, lows, highs = np.array(excerpts)[
                :, self._could_cover(*excerpts[1:], words, removed)
            ]
            for source_idx, low, high in zip(
                sources.tolist(), lows.tolist(), highs.tolist()
            ):
                sources = sources[1:]
                excerpt = self._words[low:high]
                matches = _prune_matches(
                    _find_exact_matches(words, excerpt, k),
                    words,
                    excerpt,
                    removed,
                    self._tolerance,
                )
                passages = mark_passages(
                    words.tolist(),
                    excerpt.tolist(),
                    matches,
                    k,
                    self._tolerance,
                    removed,
                )
                offset = self._starts[source_idx] + low - self._bounds[source_idx]
                for start, end, source_start, source_end, edits in passages:
                    yield self._ids[
                        source_idx
                    ], start, end, offset + source_start, offset + source_end, edits
                if passages:
                    break

    def _postings_between(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of the postings in each [low, high) range.

        `lows` must be sorted ascending. Few ranges contain more than one posting.
        """
        run_starts = find_run_starts(lows)
        first = self._postings.searchsorted(lows[run_starts]).repeat(
            np.diff(run_starts, append=len(lows))
        )
        end = first + (self._postings.take(first, mode="clip") < highs)
        multi_posting = np.flatnonzero(self._postings.take(end, mode="clip") < highs)
        end[multi_posting] = self._postings.searchsorted(highs[multi_posting])
        return first, end

    def _shared_seeds(self, spans: pa.Table) -> _Shared:
        """Look up the seeds of all spans at once. A line shared by many texts is returned as a single group."""
        k = self._tolerance.seed_words
        max_gap = self._tolerance.seed_gap
        words, sizes = from_binary(spans["words"], np.uint32)
        hashes = _hash_ngrams(words, k)
        span_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        within_span = span_idx[k - 1 :] == span_idx[: len(hashes)]
        positions = np.flatnonzero(
            self._marks.take(hashes >> 32 - _MARK_BITS) & within_span
        )
        seeds = np.sort(
            hashes[positions].astype(np.uint64) << 32
            | np.arange(len(positions), dtype=np.uint64)
        )
        keys = seeds >> 32 << 32
        order = seeds.astype(np.uint32).astype(np.intp)
        span_idx = span_idx[positions]
        source_limits = self._ids.searchsorted(spans["doc_id"].to_numpy()).astype(
            np.uint64
        )
        first, end = np.empty((2, len(positions)), np.intp)
        first[order], end[order] = self._postings_between(
            keys, keys | source_limits[span_idx[order]]
        )

        matched = np.flatnonzero(first < end)
        positions, span_idx, first, end = (
            positions[matched],
            span_idx[matched],
            first[matched],
            end[matched],
        )
        removed, _ = from_binary(spans["removed"], np.uint8)
        is_open = ~np.all([removed[offset:][positions] for offset in range(k)], axis=0)
        digests = self._tag_sums[end] - self._tag_sums[first]
        shared = _Shared(
            span_idx,
            digests,
            positions,
            positions,
            np.ones_like(positions),
            is_open,
            first,
            end - first,
        )
        shared = shared.bundled(max_gap)
        shared = shared.take(shared.digest.argsort(kind="stable"))
        # Wider groups admit more candidate sources, but bound memory for a text that often repeats a common line.
        is_oversized = (
            np.bincount(shared.stretch, shared.postings)[shared.stretch]
            > _CELLS_PER_BATCH
        )
        shared = shared.bundled(np.where(is_oversized, len(words), max_gap))
        return shared.take(shared.earliest.argsort())

    def _candidates(self, spans: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield, per span, the earlier sources that share a remaining seed and enough seeds to form a passage."""
        shared = self._shared_seeds(spans)
        min_distance = self._tolerance.min_words - self._tolerance.seed_words
        run_starts = find_run_starts(shared.stretch)

        def agg_over_span(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return ufunc.reduceat(values, run_starts).repeat(
                np.diff(run_starts, append=len(values))
            )

        # A seed in the middle of a short span, such as one from a common line, cannot start or end a passage.
        can_start = (
            shared.earliest <= agg_over_span(np.maximum, shared.latest) - min_distance
        )
        is_endpoint = can_start | (
            shared.latest >= agg_over_span(np.minimum, shared.earliest) + min_distance
        )
        is_required = is_endpoint | (
            shared.is_open & agg_over_span(np.logical_or, is_endpoint & ~shared.is_open)
        )
        is_required &= agg_over_span(np.logical_or, is_endpoint) & agg_over_span(
            np.logical_or, shared.is_open
        )
        num_skipped = agg_over_span(np.add, shared.seeds * ~is_required)[is_required]
        shared = shared.take(is_required)

        posting_offsets = lengths_to_offsets(shared.postings)[
            shared.stretch.searchsorted(shared.stretch)
        ]
        for batch in iter_run_slices(posting_offsets // _POSTINGS_PER_BATCH):
            span_idx, sources = self._linked(shared.take(batch), num_skipped[batch])
            yield from (
                (span_idx[run.start], sources[run]) for run in iter_run_slices(span_idx)
            )

    def _linked(
        self, shared: _Shared, num_skipped: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (span, source) pairs that share a remaining seed and a feasible seed chain.

        A feasible chain has the minimum length and seed count of a passage, and no gap beyond the tolerance.
        Every source is assumed to contain the `num_skipped` seeds skipped in the middle of a span.
        """
        tolerance = self._tolerance
        k = self._tolerance.seed_words
        hits = (
            self._owners.take(ranges(shared.first_posting, shared.postings)).astype(
                np.int64
            )
            << 32
        )
        hits |= np.arange(len(num_skipped)).repeat(shared.postings)
        hits.sort()
        sources, rows = hits >> 32, hits & 2**32 - 1
        span_idx = shared.stretch[rows]
        limits = (
            shared.latest + tolerance.seed_gap + tolerance.min_words * (num_skipped > 0)
        )
        # Packing the source index into the high bits orders all positions of one source before those of the next.
        offsets = hits - rows
        running_limits = np.maximum.accumulate(offsets + limits[rows])
        pair_starts = find_run_starts(sources, span_idx)
        is_boundary = offsets + shared.earliest[rows] > np.roll(running_limits, 1)
        is_boundary[pair_starts] = True
        starts = np.flatnonzero(is_boundary)
        ends = np.append(starts[1:], len(hits))
        first_rows = rows[starts]
        required_limits = (
            limits - shared.latest + shared.earliest + tolerance.min_words - k
        )
        long_chains = np.flatnonzero(
            running_limits[ends - 1] - offsets[starts] >= required_limits[first_rows]
        )
        starts = starts[long_chains]
        ends = ends[long_chains]
        first_rows = first_rows[long_chains]
        cum_seeds = lengths_to_offsets(shared.seeds[rows])
        starts = starts[
            cum_seeds[ends] - cum_seeds[starts] + num_skipped[first_rows]
            >= tolerance.kept(k)
        ]

        selected = np.unique(pair_starts.searchsorted(starts, "right"))
        pair_starts = np.append(pair_starts, len(hits))
        cum_remaining = lengths_to_offsets(shared.is_open[rows])
        selected = pair_starts[selected - 1][
            cum_remaining[pair_starts[selected]]
            > cum_remaining[pair_starts[selected - 1]]
        ]
        selected = selected[span_idx[selected].argsort(kind="stable")]
        return span_idx[selected], sources[selected]

    def _dense(self, sources: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the sources in which the span's bigrams are dense enough to form a passage.

        A passage of any length preserves as many bigrams as the shortest one within a window of `2 * min_words`.
        """
        min_bigrams = self._tolerance.kept(2)
        if min_bigrams < 2:
            return sources
        bigrams = np.concatenate(
            [self._pairs[source_idx] for source_idx in sources.tolist()]
        )
        hits = np.flatnonzero(_approx_isin(bigrams, _hash_ngrams(words, 2)))
        starts = hits[: 1 - min_bigrams][
            hits[min_bigrams - 1 :] - hits[: 1 - min_bigrams]
            < 2 * self._tolerance.min_words
        ]
        return sources[
            np.diff(starts.searchsorted(lengths_to_offsets(self._sizes[sources]))) > 0
        ]

    def _excerpts(
        self, sources: np.ndarray, words: np.ndarray, is_open: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sources that could yield a passage with a remaining seed, and each excerpt's start and end.

        A passage starts and ends with a seed, and each of its words that is missing from the span costs an edit.
        """
        tolerance = self._tolerance
        k = self._tolerance.seed_words
        lows = self._bounds[sources]
        bounds = lengths_to_offsets(self._sizes[sources])
        source_words = np.concatenate(
            [
                self._words[low:high]
                for low, high in zip(lows, self._bounds[sources + 1])
            ]
        )
        bigram_hits = _approx_isin(
            _hash_ngrams(source_words, 2), _hash_ngrams(words, 2)
        )
        has_min_bigrams = np.add.reduceat(bigram_hits, bounds[:-1]) >= tolerance.kept(2)
        if not has_min_bigrams.any():
            return (sources[:0],) * 3
        if has_min_bigrams.mean() < 0.5:
            return self._excerpts(sources[has_min_bigrams], words, is_open)

        source_hashes = _hash_ngrams(source_words, k)
        target_hashes = _hash_ngrams(words, k)
        seeds = np.flatnonzero(_approx_isin(source_hashes, target_hashes))
        source_idx = np.repeat(np.arange(len(sources)), np.diff(bounds))
        cum_missing = lengths_to_offsets(~_approx_isin(source_words, words))
        seeds = seeds[
            (source_idx[seeds] == source_idx[seeds + k - 1])
            & (cum_missing[seeds] == cum_missing[seeds + k])
        ]
        scores = seeds - tolerance.words_per_edit * cum_missing[seeds]
        is_boundary = (np.diff(source_idx[seeds], prepend=0) > 0) | (
            np.diff(cum_missing[seeds], prepend=0) > MAX_GAP_EDITS
        )
        last = _find_last_at_least(scores - k, scores, is_boundary)
        ends = seeds[last] + k
        bigram_hits = lengths_to_offsets(bigram_hits)
        cum_remaining = lengths_to_offsets(
            _approx_isin(source_hashes[seeds], target_hashes[is_open])
        )
        is_feasible = ends - seeds - (
            cum_missing[ends] - cum_missing[seeds]
        ) >= tolerance.kept(1)
        is_feasible &= (
            bigram_hits[ends - 1] - bigram_hits[seeds] >= tolerance.kept(2)
        ) & (cum_remaining[last + 1] > cum_remaining[:-1])
        seeds = seeds[is_feasible]
        ends = ends[is_feasible]
        run_starts = find_run_starts(source_idx[seeds])
        selected = source_idx[seeds[run_starts]]
        offsets = lows[selected] - bounds[selected]
        return (
            sources[selected],
            offsets + seeds[run_starts],
            offsets + np.maximum.reduceat(ends, run_starts),
        )

    def _could_cover(
        self, lows: np.ndarray, highs: np.ndarray, words: np.ndarray, removed: bytearray
    ) -> np.ndarray:
        """Return the indices of the excerpts that are missing few enough of the span's words to form a passage.

        This applies the edit bound of `_excerpts` in the opposite direction.
        """
        k, (min_words, words_per_edit) = self._tolerance.seed_words, self._tolerance
        vocab, word_ids = np.unique(words, return_inverse=True)
        matched, vocab_idx = find(vocab, self._words[ranges(lows, highs - lows)])
        is_missing = np.ones((len(lows), len(vocab)), bool)
        is_missing[
            np.repeat(np.arange(len(lows)), highs - lows)[matched], vocab_idx
        ] = False
        cum_missing = lengths_to_offsets(is_missing[:, word_ids].ravel())
        seeds = np.flatnonzero(cum_missing[k:] == cum_missing[:-k])
        seeds = seeds[seeds % len(words) <= len(words) - k]
        excerpt_idx, positions = np.divmod(seeds, len(words))
        scores = seeds - words_per_edit * cum_missing[seeds]
        cum_remaining = lengths_to_offsets(_remaining_seed_mask(removed, k)[positions])
        last = _find_last_at_least(
            scores - k, scores, np.diff(excerpt_idx, prepend=0) > 0
        )
        return np.unique(
            excerpt_idx[
                (seeds[last] + k - seeds >= min_words)
                & (cum_remaining[last + 1] > cum_remaining[:-1])
            ]
        )


def _search_tile(
    unresolved: pa.Table, sources: pa.Table, tolerance: MatchTolerance
) -> pa.Table:
    rows = []
    if len(unresolved) and len(sources):
        index = _SourceSpanIndex(sources, tolerance)
        for batch in chunk_by_bytes(unresolved["removed"], _WORDS_PER_BATCH):
            rows += index.passages(unresolved[batch])
    return pa.Table.from_pylist(
        [dict(zip(MATCH_SCHEMA.names, row)) for row in rows], MATCH_SCHEMA
    )


def _estimate_partition_count(spans_df: DataFrame) -> int:
    (total_bytes,) = spans_df.agg(zeroifnull(F.sum(F.length("words")))).first()
    return total_bytes // (4 * TILE_WORDS) + 1


def _replicate_to_tiles(
    spans_df: DataFrame,
    axis: str,
    num_partitions: int,
    other: str,
    num_other_partitions: int,
) -> DataFrame:
    """Hash-partition the spans along `axis` and replicate them to every partition of the `other` axis."""
    salted_df = spans_df.withColumn(
        axis, pmod(xxhash64("doc_id", "start"), lit(num_partitions)).cast("int")
    )
    replicated_df = salted_df.withColumn(
        other, explode(sequence(lit(0), lit(num_other_partitions - 1)))
    )
    return replicated_df.repartition(
        4 * num_partitions * num_other_partitions, "row", "column"
    )


def find_additional_passages(
    blocks: BlockedCorpus, matches: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Find passages that remove additional words.

    `matches` contains the passages and shorter exact matches found so far, with the schema `MATCH_SCHEMA`.
    """
    block_matches_df = matches.select(
        blocks.holding("doc_id").alias("block"), "doc_id", "start", "end", "edits"
    )
    hash_counter = DuplicateHashCounter(blocks.count, np.uint32)
    duplicates_df = hash_counter.take(
        blocks, partial(_get_unmatched_seeds, k=tolerance.seed_words), block_matches_df
    )
    unresolved_df = blocks.apply(
        partial(_find_unresolved_spans, census=hash_counter, tolerance=tolerance),
        "doc_id long, start long, words binary, removed binary, bits array<int>",
        block_matches_df.unionByName(duplicates_df, allowMissingColumns=True),
    )
    unresolved_df = checkpoint_and_clean_shuffles(unresolved_df, "stretches")

    bitmap = matches.sparkSession.sparkContext.broadcast(
        _build_seed_filter(unresolved_df)
    )
    schema = "doc_id long, start long, words binary, digest long"
    sources_df = blocks.apply(
        lambda block: _find_source_spans(block, bitmap.value, tolerance), schema
    )
    sources_df = checkpoint_and_clean_shuffles(
        top_n_per_group(sources_df, ["digest"], ["doc_id", "start"]).drop("digest"),
        "holders",
    )

    grid_cols = _estimate_partition_count(sources_df)
    grid_rows = max(
        _estimate_partition_count(unresolved_df),
        -(-2 * matches.sparkSession.sparkContext.defaultParallelism // grid_cols),
    )
    unresolved_by_tile = _replicate_to_tiles(
        unresolved_df.drop("bits"), "row", grid_rows, "column", grid_cols
    ).groupBy("row", "column")
    tiles = unresolved_by_tile.cogroup(
        _replicate_to_tiles(sources_df, "column", grid_cols, "row", grid_rows).groupBy(
            "row", "column"
        )
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, tolerance),
        from_arrow_schema(MATCH_SCHEMA),
    )
