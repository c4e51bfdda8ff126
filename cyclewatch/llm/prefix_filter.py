"""PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008) for a similarity join between two bounded groups of sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cyclewatch.llm.arrays import (
    lengths_to_offsets,
    find,
    from_binary,
    ranges,
    find_run_starts,
)

# The suffix filter halves the suffixes twice.
_SUFFIX_PARTS = 4


class PrefixIndex:
    """A collection of sets with an inverted index of their prefixes.

    Each row holds a set's size in `n_shingles`, and in `shared` the elements that also occur in other
    sets, rarest first. Elements unique to a set are omitted: they would sort first and can never match.

    Two sets can only be similar if their first common element lies in both prefixes, and if enough
    elements follow it in both. Each posting therefore has a `reach`: the largest candidate set size for
    which the elements from that position onwards could still meet the threshold.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self.threshold = threshold
        self.sizes = rows["n_shingles"].to_numpy()
        self.elements, lengths = from_binary(rows["shared"], np.uint64)
        self.bounds = lengths_to_offsets(lengths)
        self.set_of = np.repeat(np.arange(len(rows)), lengths)

        numerator, denominator = threshold.as_integer_ratio()
        remaining = self.bounds[1:][self.set_of] - np.arange(len(self.elements))
        self.prefixes = np.flatnonzero(
            denominator * remaining >= numerator * self.sizes[self.set_of]
        )
        self.postings = self.prefixes[np.argsort(self.elements[self.prefixes])]
        self.posted_element = self.elements[self.postings]
        self.posted_set = self.set_of[self.postings]
        self.posted_size = self.sizes[self.posted_set]
        self.reach = (numerator + denominator) * remaining[
            self.postings
        ] // numerator - self.posted_size

    def postings_of(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting indices of the elements, and the posting count of each element."""
        starts = np.searchsorted(self.posted_element, elements)
        counts = np.searchsorted(self.posted_element, elements, "right") - starts
        return ranges(starts, counts), counts

    def prefix(self, row: int) -> np.ndarray:
        """Return the prefix elements of the set at `row`."""
        start, end = np.searchsorted(self.prefixes, self.bounds[row : row + 2])
        return self.elements[self.prefixes[start:end]]


class _SetBitmaps:
    """Sets encoded as bitmaps over a sorted vocabulary. Out-of-vocabulary elements are ignored."""

    def __init__(self, sets: PrefixIndex, vocabulary: np.ndarray):
        self._vocabulary = vocabulary
        self._row_bits = (len(vocabulary) // 64 + 1) * 64
        in_vocabulary, ranks = find(vocabulary, sets.elements)
        self._ones = sets.set_of[in_vocabulary] * self._row_bits + ranks
        words = np.zeros(len(sets.sizes) * self._row_bits // 64, np.uint64)
        np.add.at(
            words, self._ones // 64, np.uint64(1) << (self._ones % 64).astype(np.uint64)
        )
        self.rows = words.reshape(len(sets.sizes), -1)

    def cut_at(self, rows: np.ndarray, elements: np.ndarray) -> np.ndarray:
        """Return the insertion point of each element in each given set, as an index into the flat element array."""
        ranks = np.searchsorted(self._vocabulary, elements)
        return np.searchsorted(self._ones, rows[:, None] * self._row_bits + ranks)

    def overlaps(self, rows: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
        """Return the size of each given set's intersection with `bitmap`."""
        word_indices = np.flatnonzero(bitmap)
        return np.bitwise_count(
            self.rows[np.ix_(rows, word_indices)] & bitmap[word_indices]
        ).sum(axis=1, dtype=np.int64)


def _find_prefix_candidates(
    index: PrefixIndex, prefix: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sets before row `limit` whose prefixes overlap `prefix`, each with its first matching posting."""
    postings, _ = index.postings_of(prefix)
    first_postings = np.full(len(index.sizes), len(index.postings))
    np.minimum.at(first_postings, index.posted_set[postings], postings)
    candidates = np.flatnonzero(first_postings[:limit] < len(index.postings))
    return candidates, index.postings[first_postings[candidates]]


def _part_sizes(
    starts: np.ndarray, split_points: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    """Return the sizes of the parts into which `split_points` divide each suffix."""
    inner_bounds = np.maximum(split_points, starts[:, None])
    return np.diff(
        np.column_stack([starts, inner_bounds, np.broadcast_to(ends, starts.shape)])
    )


def find_similar_sets(
    probes: PrefixIndex, index: PrefixIndex
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row of `probes` that has candidates, with the rows of `index` that meet the Jaccard threshold.

    Each pair is verified at most once. In a self-join (`probes is index`), it is reported for its later row.
    """
    numerator, denominator = index.threshold.as_integer_ratio()
    vocabulary = np.sort(index.elements)
    vocabulary = vocabulary[find_run_starts(vocabulary)]
    bitmaps = _SetBitmaps(index, vocabulary)
    probe_bitmaps = (
        bitmaps if probes is index else _SetBitmaps(probes, vocabulary)
    ).rows

    for row, size in enumerate(probes.sizes):
        limit = row if probes is index else len(index.sizes)
        candidates, candidate_starts = _find_prefix_candidates(
            index, probes.prefix(row), limit
        )
        if not len(candidates):
            continue
        elements = probes.elements[probes.bounds[row] : probes.bounds[row + 1]]
        probe_starts = np.searchsorted(elements, index.elements[candidate_starts])
        sizes = index.sizes[candidates]
        ends = index.bounds[candidates + 1]
        min_overlap = -(-numerator * (size + sizes) // (numerator + denominator))

        length_mask = denominator * np.minimum(size, sizes) >= numerator * np.maximum(
            size, sizes
        )
        position_mask = (
            np.minimum(len(elements) - probe_starts, ends - candidate_starts)
            >= min_overlap
        )
        unpruned = np.flatnonzero(length_mask & position_mask)

        # Suffix filter: split both suffixes at the same elements; each part's overlap is bounded by its smaller side.
        split_points = np.arange(1, _SUFFIX_PARTS) * len(elements) // _SUFFIX_PARTS
        probe_parts = _part_sizes(probe_starts[unpruned], split_points, len(elements))
        candidate_parts = _part_sizes(
            candidate_starts[unpruned],
            bitmaps.cut_at(candidates[unpruned], elements[split_points]),
            ends[unpruned],
        )
        unpruned = unpruned[
            np.minimum(probe_parts, candidate_parts).sum(axis=1)
            >= min_overlap[unpruned]
        ]

        verified = (
            bitmaps.overlaps(candidates[unpruned], probe_bitmaps[row])
            >= min_overlap[unpruned]
        )
        yield row, candidates[unpruned[verified]]
