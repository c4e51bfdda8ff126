"""Encode texts with a tokenizer from the `tokenizers` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cyclewatch.llm.arrays import chunk_by_bytes

# About 60 MB of words and their token ids. The cache is cleared once it exceeds this size.
MAX_KNOWN_WORDS = 2_000_000
_ENCODE_BATCH_BYTES = 2**17
_WHITESPACE_PROBE = " Two  words,\tit's 12 3\r\n\x0b(Ünï)\x0c 你 好 - -\n\nend. "


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    If the tokenizer drops whitespace, a text's ids are its words' ids concatenated. Each distinct word is
    then encoded only once, which is about five times faster on a corpus. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self.by_word = self._drops_white_space()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Adds no special tokens."""
        # Spark already runs a task on every core, so the library's own threads would only cost memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self.by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_KNOWN_WORDS:
            self._forget()
        # Look up the cached words in the much smaller input, which keeps the hash table small.
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        list_type, id_arrays = pa.list_(pa.uint32()), []
        for chunk in chunk_by_bytes(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return pa.concat_arrays(id_arrays or [pa.array([], list_type)])

    def _drops_white_space(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            len(token.content.split()) != 1 for token in added_tokens
        ):
            return False
        text_ids, word_ids = (
            self._encode_each(pa.array(texts))
            for texts in ([_WHITESPACE_PROBE], _WHITESPACE_PROBE.split())
        )
        return len(
            pre_tokenizer.pre_tokenize_str("a b")
        ) == 2 and text_ids.values.equals(word_ids.values)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each(self._words)
