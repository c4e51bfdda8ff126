"""Find fuzzy passage matches between two word sequences by chaining and aligning their exact matches."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

# Chain score per matched word, relative to a penalty of 1 per skipped word.
_MATCH_REWARD = 4
# Maximum number of edits in a single gap, regardless of passage length.
MAX_GAP_EDITS = 16
# Stop extending a match after this many edits without a score improvement.
_MAX_STALLED_EDITS = 4
_MAX_EXTENSION_WORDS = 256


class Match(NamedTuple):
    """A span of target words aligned to a span of source words. End offsets are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


class MatchTolerance(NamedTuple):
    """Limits for a passage match: at least `min_words` words and at most one edit per `words_per_edit`."""

    min_words: int
    words_per_edit: int

    @property
    def seed_words(self) -> int:
        """Length of the exact match that every passage must contain, however its edits are distributed."""
        return self.words_per_edit - 1

    @property
    def seed_gap(self) -> int:
        """Maximum distance between the starts of consecutive exact matches of `seed_words` in a passage."""
        return self.seed_words * MAX_GAP_EDITS + 1

    def kept(self, length: int) -> int:
        """Return a lower bound on the number of unedited n-grams of `length` words in a passage."""
        return (
            self.min_words - length + 1 - length * self.min_words // self.words_per_edit
        )


def _count_matching_words(
    target: Sequence, source: Sequence, pos: int, source_pos: int, step: int = 1
) -> int:
    """Count consecutive matching words from the given positions, scanning forwards or backwards."""
    max_count = (
        min(len(target) - pos, len(source) - source_pos)
        if step > 0
        else min(pos, source_pos) + 1
    )
    count = 0
    while (
        count < max_count
        and target[pos + step * count] == source[source_pos + step * count]
    ):
        count += 1
    return count


def find_maximal_matches(
    target: Sequence, source: Sequence, seeds: Iterable[Match]
) -> list[Match]:
    """Extend the seeds to maximal exact matches and return them sorted and deduplicated."""
    matches, end_by_diagonal = [], {}
    for start, end, source_start, source_end, _ in sorted(seeds):
        if end > end_by_diagonal.get(source_start - start, 0):
            before = _count_matching_words(
                target, source, start - 1, source_start - 1, -1
            )
            after = _count_matching_words(target, source, end, source_end)
            end_by_diagonal[source_start - start] = end + after
            matches.append(
                Match(
                    start - before,
                    end + after,
                    source_start - before,
                    source_end + after,
                )
            )
    return sorted(matches)


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, keys: Iterable[int], floor: tuple):
        self._keys, self._floor = sorted(set(keys)), floor
        self._nodes = [floor] * (len(self._keys) + 1)

    def enter(self, key: int, value: tuple) -> None:
        node = bisect_left(self._keys, key) + 1
        # Stopping early is safe: ancestors cover this node's keys, so their values are at least as large.
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def up_to(self, key: int) -> tuple:
        node = bisect_right(self._keys, key)
        best = self._floor
        while node:
            if self._nodes[node] > best:
                best = self._nodes[node]
            node -= node & -node
        return best


def build_chains(matches: Sequence[Match], max_overlap: int) -> list[list[Match]]:
    """Partition sorted matches into collinear chains, highest score first, in O(n log n).

    The score rewards matched words and penalises words skipped in either sequence. The gap penalty
    separates into one term per match, so the best predecessor is found with a prefix maximum query.
    Adjacent matches may share up to `max_overlap` words, which must be less than the shortest match length.
    """
    tree = _PrefixMaxTree((match.source_end for match in matches), (-1, -1))
    pending = sorted(range(len(matches)), key=lambda i: -matches[i].end)
    scores, predecessors = [], []
    for match in matches:
        while pending and matches[pending[-1]].end - max_overlap <= match.start:
            index = pending.pop()
            candidate = matches[index]
            tree.enter(
                candidate.source_end,
                (scores[index] + candidate.end + candidate.source_end, index),
            )
        value, index = tree.up_to(match.source_start + max_overlap)
        prefix_score = value - match.start - match.source_start
        scores.append(_MATCH_REWARD * (match.end - match.start) + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _wavefronts(target: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest target offset reached on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    offsets = {0: 0}
    target_size = len(target)
    source_size = len(source)
    while offsets:
        wavefront = {}
        for diagonal, pos in offsets.items():
            while (
                pos < target_size
                and pos + diagonal < source_size
                and target[pos] == source[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        offsets = {}
        for prev_diagonal, prev_pos in wavefront.items():
            for diagonal, pos in (
                (prev_diagonal, prev_pos + 1),
                (prev_diagonal - 1, prev_pos + 1),
                (prev_diagonal + 1, prev_pos),
            ):
                if (
                    offsets.get(diagonal, -1) < pos <= target_size
                    and pos + diagonal <= source_size
                ):
                    offsets[diagonal] = pos


def edit_distance(target: Sequence, source: Sequence, max_edits: int) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds `max_edits`.

    Each column of the DP matrix is stored as two bit vectors of positive and negative deltas (Myers, 1999).
    """
    if abs(len(target) - len(source)) > max_edits:
        return None
    word_masks = {}
    for pos, word in enumerate(target):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(target)) - 1
    vert_plus, vert_minus = full_mask, 0
    for word in source:
        match_mask = word_masks.get(word, 0) | vert_minus
        diag_zero = ((match_mask & vert_plus) + vert_plus) ^ vert_plus | match_mask
        horiz_plus = (vert_minus | ~(diag_zero | vert_plus)) << 1 | 1
        horiz_minus = (diag_zero & vert_plus) << 1
        vert_plus = (horiz_minus | ~(diag_zero | horiz_plus)) & full_mask
        vert_minus = diag_zero & horiz_plus & full_mask
    edits = len(source) + vert_plus.bit_count() - vert_minus.bit_count()
    return edits if edits <= max_edits else None


def _align_prefixes(
    target: Sequence, source: Sequence, words_per_edit: int
) -> tuple[int, int, int]:
    """Return the best-scoring prefix alignment as (target length, source length, edits)."""
    best, best_score = (0, 0, 0), 0
    # After an edit, the score can only improve with a run of `words_per_edit` matching words.
    lookahead = words_per_edit * _MAX_STALLED_EDITS + 1
    target_ngrams, source_ngrams = (
        zip(*[words[offset:lookahead] for offset in range(words_per_edit)])
        for words in (target, source)
    )
    if target[:1] != source[:1] and set(target_ngrams).isdisjoint(source_ngrams):
        return best
    for edits, wavefront in enumerate(_wavefronts(target, source)):
        for diagonal, pos in wavefront.items():
            if pos - words_per_edit * edits > best_score:
                best = (pos, pos + diagonal, edits)
                best_score = pos - words_per_edit * edits
        if edits >= best[2] + _MAX_STALLED_EDITS:
            break
    return best


def _extend_match(
    target: Sequence, source: Sequence, match: Match, words_per_edit: int
) -> Match:
    start, end, source_start, source_end, edits = match
    starts = ((target, start), (source, source_start))
    ends = ((target, end), (source, source_end))
    before = (
        words[max(pos - _MAX_EXTENSION_WORDS, 0) : pos][::-1] for words, pos in starts
    )
    after = (words[pos : pos + _MAX_EXTENSION_WORDS] for words, pos in ends)
    n_before, n_source_before, edits_before = _align_prefixes(*before, words_per_edit)
    n_after, n_source_after, edits_after = _align_prefixes(*after, words_per_edit)
    edits += edits_before + edits_after
    return Match(
        start - n_before,
        end + n_after,
        source_start - n_source_before,
        source_end + n_source_after,
        edits,
    )


def align_chain(
    target: Sequence, source: Sequence, chain: Sequence[Match], words_per_edit: int
) -> Iterator[Match]:
    """Yield a chain's unextended passages, each with at most one edit per `words_per_edit` target words.

    Aligns the gaps between matches and splits the chain wherever a gap exceeds the edit budget.
    """
    passage = chain[0]
    for match in chain[1:]:
        overlap = max(
            passage.end - match.start, passage.source_end - match.source_start, 0
        )
        edits = edit_distance(
            target[passage.end : match.start + overlap],
            source[passage.source_end : match.source_start + overlap],
            min(
                (match.end - passage.start) // words_per_edit - passage.edits,
                MAX_GAP_EDITS,
            ),
        )
        if edits is None:
            yield passage
            passage = match
        else:
            passage = Match(
                passage.start,
                match.end,
                passage.source_start,
                match.source_end,
                passage.edits + edits,
            )
    yield passage


def mark_passages(
    target: Sequence,
    source: Sequence,
    matches: list[Match],
    seed_words: int,
    tolerance: MatchTolerance,
    removal_mask: bytearray,
) -> list[Match]:
    """Build passages from exact matches, mark them in `removal_mask` and return those that marked new words."""
    passages = []
    if (
        not matches
        or removal_mask.find(0, matches[0].start, max(match.end for match in matches))
        < 0
    ):
        return passages
    for chain in build_chains(matches, seed_words - 1):
        if removal_mask.find(0, chain[0].start, chain[-1].end) < 0:
            continue
        for alignment in align_chain(target, source, chain, tolerance.words_per_edit):
            if (
                removal_mask.find(
                    0,
                    max(alignment.start - _MAX_EXTENSION_WORDS, 0),
                    alignment.end + _MAX_EXTENSION_WORDS,
                )
                < 0
            ):
                continue
            passage = _extend_match(target, source, alignment, tolerance.words_per_edit)
            start, end = passage.start, passage.end
            if (
                end - start >= tolerance.min_words
                and removal_mask.find(0, start, end) >= 0
            ):
                removal_mask[start:end] = b"\1" * (end - start)
                passages.append(passage)
    return passages
