"""Find exact matches between documents by joining k-mer seeds with their first occurrence.

Joining each seed only to its first occurrence keeps the join linear, however many documents share
a passage. Short seeds are minimizers (Roberts et al., 2004). They can miss a duplicate passage whose
parts each first occurred in other documents, so every such window is also hashed as a long seed.
Together, they anchor every exact duplicate of `min_words` words to an earlier document containing it.
Near-duplicates that these sparse seeds miss are handled by `stretches`.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cyclewatch.llm.arrays import lengths_to_offsets, ranges, find_run_starts
from cyclewatch.llm.blocks import DocumentBlock, BlockedCorpus, DuplicateHashCounter
from cyclewatch.llm.words import HashedWords


class _Anchors(NamedTuple):
    """Word ranges of a block that exactly match the document `source` starting at `source_start`."""

    start: np.ndarray
    end: np.ndarray
    source: np.ndarray
    source_start: np.ndarray

    def take(self, indices: np.ndarray) -> "_Anchors":
        return _Anchors(*(column[indices] for column in self))


def _compute_minimizers(
    words: HashedWords, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the seed starts, the seed hashes and, per word, the start of the minimizer of the next k k-mers.

    Texts are separated by k - 1 positions with no k-mer, so a text's seeds do not depend on other texts.
    """
    sentinel = np.iinfo(np.uint64).max
    starts = words.gram_starts(k)
    padded = np.full(len(words.hashes) + 2 * k, sentinel)
    padded[k + starts] = words.gram_hashes(starts, k)
    min_hashes = padded[: 1 - k].copy()
    min_offsets = np.zeros(len(min_hashes), np.min_scalar_type(k))
    for offset in range(1, k):
        shifted = padded[offset : offset + len(min_hashes)]
        np.maximum(
            min_offsets,
            (shifted < min_hashes) * min_offsets.dtype.type(offset),
            out=min_offsets,
        )
        np.minimum(min_hashes, shifted, out=min_hashes)
    min_positions = min_offsets + np.arange(len(min_offsets))
    seeds = min_positions[find_run_starts(min_positions)]
    seeds = seeds[padded[seeds] != sentinel]
    return seeds - k, padded[seeds], min_positions[k:-1] - k


def _merged(anchors: _Anchors, words: HashedWords) -> _Anchors:
    """Merge equal-length anchors that overlap or are adjacent on the same diagonal of a document pair."""
    anchors = anchors.take(
        np.lexsort(
            [anchors.start, anchors.source_start - anchors.start, anchors.source]
        )
    )
    gaps = np.cumsum(anchors.start > np.roll(anchors.end, 1))
    diagonals = anchors.source_start - anchors.start
    run_starts = find_run_starts(
        words.text_of[anchors.start], anchors.source, diagonals, gaps
    )
    return anchors.take(run_starts)._replace(
        end=np.maximum.reduceat(anchors.end, run_starts)
    )


class _Seeder:
    """The three passes over a block: emit short seeds, emit long seeds, then build the anchors."""

    def __init__(self, block_count: int, seed_words: int, min_words: int):
        self.census = DuplicateHashCounter(
            block_count, np.uint64, doc_id=np.int64, position=np.int32
        )
        self.seed_words = seed_words
        self.min_words = min_words

    def short_seeds(self, block: DocumentBlock) -> tuple[np.ndarray, ...]:
        starts, hashes, _ = _compute_minimizers(block.words, self.seed_words)
        return hashes, *self._places(block, starts)

    def long_seeds(
        self, block: DocumentBlock, duplicates: pa.Table
    ) -> tuple[np.ndarray, ...]:
        _, starts = self._short_anchors_and_doubts(block, duplicates)
        return block.words.gram_hashes(starts, self.min_words), *self._places(
            block, starts
        )

    def anchors(self, block: DocumentBlock, duplicates: pa.Table) -> pa.Table:
        short_anchors, ambiguous = self._short_anchors_and_doubts(block, duplicates)
        hashes = block.words.gram_hashes(ambiguous, self.min_words)
        long_anchors = _merged(
            self._seen_before(block, duplicates, ambiguous, hashes, self.min_words),
            block.words,
        )
        anchors = _Anchors(*map(np.concatenate, zip(short_anchors, long_anchors)))
        anchors = anchors.take(anchors.source != self._places(block, anchors.start)[0])
        anchors = self._without_redundant(
            self._in_long_stretches(anchors, block.words), block.words
        )
        doc_ids, starts = self._places(block, anchors.start)
        columns = [
            doc_ids,
            anchors.source,
            starts,
            anchors.source_start,
            anchors.end - anchors.start,
        ]
        return pa.table(
            columns, ["doc_id", "source", "start", "source_start", "length"]
        )

    def _places(
        self, block: DocumentBlock, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        text_idx = block.words.text_of[starts]
        return block.ids[text_idx], starts - block.words.bounds[text_idx]

    def _seen_before(
        self,
        block: DocumentBlock,
        duplicates: pa.Table,
        starts: np.ndarray,
        hashes: np.ndarray,
        length: int,
    ) -> _Anchors:
        repeated, first_seen = self.census.look_up(duplicates, hashes)
        anchors = _Anchors(
            starts[repeated],
            starts[repeated] + length,
            first_seen["doc_id"],
            first_seen["position"],
        )
        doc_ids, positions = self._places(block, anchors.start)
        return anchors.take(
            (anchors.source != doc_ids) | (anchors.source_start != positions)
        )

    def _short_anchors_and_doubts(
        self, block: DocumentBlock, duplicates: pa.Table
    ) -> tuple[_Anchors, np.ndarray]:
        """Return the short-seed anchors and the starts of ambiguous windows.

        A window is ambiguous if all its seeds occurred earlier but no single anchor covers it.
        """
        starts, hashes, minimizer_starts = _compute_minimizers(
            block.words, self.seed_words
        )
        seeds = self._seen_before(block, duplicates, starts, hashes, self.seed_words)
        anchors = _merged(seeds, block.words)

        is_new = np.ones(len(minimizer_starts), bool)
        is_new[seeds.start] = False
        cum_new = lengths_to_offsets(is_new[minimizer_starts])
        windows = block.words.gram_starts(self.min_words)
        minimizers_per_window = self.min_words - 2 * self.seed_words + 2
        candidates = windows[
            cum_new[windows + minimizers_per_window] == cum_new[windows]
        ]
        covered = ranges(
            anchors.start,
            np.maximum(anchors.end - anchors.start - self.min_words + 1, 0),
        )
        return anchors, candidates[~np.isin(candidates, covered, kind="table")]

    def _in_long_stretches(self, anchors: _Anchors, words: HashedWords) -> _Anchors:
        """Drop anchors that, together with their neighbours, span less than half of `min_words`."""
        anchors = anchors.take(np.argsort(anchors.start))
        half = self.min_words // 2
        ends = np.maximum.accumulate(anchors.end)
        run_starts = find_run_starts(
            words.text_of[anchors.start],
            np.cumsum(anchors.start > np.roll(ends, 1) + half),
        )
        span_lengths = np.maximum.reduceat(ends, run_starts) - anchors.start[run_starts]
        return anchors.take(
            np.repeat(span_lengths >= half, np.diff(run_starts, append=len(ends)))
        )

    def _without_redundant(self, anchors: _Anchors, words: HashedWords) -> _Anchors:
        """Drop anchors nested well inside passage-length anchors. These are common in repetitive text."""
        anchors = anchors.take(np.lexsort(anchors[::-1]))
        text_idx = words.text_of[anchors.start]

        # Within each `min_words` bucket of starts, the first anchor and the one that ends last cover the rest.
        passages = np.flatnonzero(anchors.end - anchors.start >= self.min_words)
        first = find_run_starts(
            text_idx[passages],
            (anchors.start - words.bounds[text_idx])[passages] // self.min_words,
        )
        furthest = np.lexsort(
            [
                -anchors.end[passages],
                np.repeat(first, np.diff(first, append=len(passages))),
            ]
        )[first]
        covering = passages[np.union1d(first, furthest)]

        is_uncovered = np.ones(len(words.hashes), bool)
        is_uncovered[
            ranges(anchors.start[covering], (anchors.end - anchors.start)[covering])
        ] = False
        cum_uncovered = lengths_to_offsets(is_uncovered)
        low = np.maximum(anchors.start - self.min_words, words.bounds[text_idx])
        high = np.minimum(anchors.end + self.min_words, words.bounds[text_idx + 1])
        return anchors.take(
            np.union1d(
                covering, np.flatnonzero(cum_uncovered[low] < cum_uncovered[high])
            )
        )


def find_seed_anchors(
    blocks: BlockedCorpus, seed_words: int, min_words: int
) -> DataFrame:
    """Find exact matches of `length` words between `doc_id` at `start` and an earlier `source` at `source_start`."""
    seeder = _Seeder(blocks.count, seed_words, min_words)
    short_duplicates_df = seeder.census.take(blocks, seeder.short_seeds).repartition(
        "block"
    )
    long_duplicates_df = seeder.census.take(
        blocks, seeder.long_seeds, short_duplicates_df
    )
    schema = "doc_id long, source long, start long, source_start long, length long"
    return blocks.apply(
        seeder.anchors, schema, short_duplicates_df.union(long_duplicates_df)
    )
