"""Split text into words on ASCII whitespace and hash them. Hashing is case-insensitive for A-Z only."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split

from cyclewatch.llm.arrays import lengths_to_offsets, ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving case. Null text returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def _hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def hash_block(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - offset).astype(np.uint64)
        return _mix_hash_bits(
            (blocks[offset] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _GOLDEN
        )

    hashes = hash_block(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_index = np.repeat(long_words, n_extra_blocks)
    np.add.at(
        hashes,
        word_index,
        hash_block(
            starts[word_index] + 8 * ranges(np.ones_like(long_words), n_extra_blocks),
            ends[word_index],
        ),
    )
    return hashes


class HashedWords:
    """Word hashes for a batch of texts, concatenated in text order.

    Text `i` spans words `bounds[i]` to `bounds[i + 1]` (exclusive), and `text_of` maps a word back to `i`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        data = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""]).lower()
        codes = np.frombuffer(data, np.uint8)
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = word_boundaries[0::2].copy()
        self._text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.hashes = _hash_bytes(data, self._starts, word_boundaries[1::2])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def byte_offsets(self, text_index: int) -> np.ndarray:
        """Return the UTF-8 byte offset of each word in one text, followed by the text's byte length."""
        starts = self._starts[self.bounds[text_index] : self.bounds[text_index + 1]]
        return (
            np.append(starts, self._text_starts[text_index + 1] - 1)
            - self._text_starts[text_index]
        )

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def gram_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word n-gram. The cost is independent of n-gram length."""
        powers = np.cumprod(np.full(len(self.hashes), _GOLDEN, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes), pow(_GOLDEN, -1, 2**64), np.uint64)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers))
        return _mix_hash_bits(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )
