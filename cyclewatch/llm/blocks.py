"""Corpus-wide n-gram statistics that shuffle only a few bytes per n-gram.

A corpus has about as many distinct n-grams as words. One Spark row per n-gram, shuffled once to count
and once to join back, would move six times the corpus size. Instead, documents are hash-partitioned into
blocks of bounded size, and each block packs its distinct n-grams into one row per destination. A block
emits each n-gram once, regardless of frequency. Block assignment depends only on the document ids, so
task retries produce the same output.

There are as many destinations as blocks. Beyond a few hundred gigabytes, each row therefore holds fewer
n-grams, until the cost per n-gram matches that of a plain aggregation.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from cyclewatch.llm.arrays import find, from_binary, find_run_starts, to_binary
from cyclewatch.llm.tables import utf8_safe_text
from cyclewatch.llm.words import HashedWords

BLOCK_BYTES = 4 * 2**20
_ROW_BYTES = 64
_MAX_COUNT = 2**32 - 1
_BITMAP_SIZE = 2**21


class DocumentBlock:
    """The documents in one block, sorted by ascending id and deduplicated by id, keeping the text that sorts last."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
        rows = rows.take(find_run_starts(rows["doc_id"].to_numpy()))
        self.number = rows["block"][0].as_py()
        self.ids = rows["doc_id"].to_numpy()
        self.texts = rows["text"]
        self.words = HashedWords(self.texts)


class BlockedCorpus:
    """Documents with non-null ids, partitioned into blocks. All passes in a query reuse one shuffle of the text."""

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        valid_df = documents.filter(col("doc_id").isNotNull())
        (total_bytes,) = valid_df.agg(
            F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
        ).first()
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        self.count = max(math.ceil((total_bytes or 0) / block_bytes), 2 * parallelism)
        texts_df = valid_df.select(col("doc_id").cast("long"), utf8_safe_text())
        self._rows = texts_df.withColumn("block", self.holding("doc_id")).repartition(
            "block"
        )

    def holding(self, id_column: str) -> Column:
        """Return the block number for each document id."""
        return pmod(xxhash64(id_column), lit(self.count))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run `func(block)` on each block, or `func(block, messages)` with `messages_df` cogrouped on `block`."""
        grouped = self._rows.groupBy("block")
        if messages_df is None:
            return grouped.applyInArrow(lambda rows: func(DocumentBlock(rows)), schema)
        cogrouped = grouped.cogroup(messages_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(DocumentBlock(rows), messages), schema
        )


class DuplicateHashCounter:
    """Find each block's hashes that are duplicated in the corpus, with their counts and first occurrences.

    `position_types` optionally gives the names and types of the numeric fields that locate an occurrence.
    With a 32-bit `key_type`, about one hash in 5,000 collides with another, so counts are upper bounds.
    """

    def __init__(self, block_count: int, key_type: type, **position_types: type):
        self._span = min(np.iinfo(key_type).max + 1, -(-(2**64) // block_count))
        self._width = -(-(2**64) // (block_count * self._span))
        self._place = list(position_types)
        self._types = {"key": key_type, "count": np.uint32, **position_types}

    def take(
        self,
        corpus: BlockedCorpus,
        get_occurrences: Callable,
        messages_df: DataFrame | None = None,
    ) -> DataFrame:
        """Count duplicate hashes across the corpus and return the responses as messages keyed by block.

        `get_occurrences` is called with the same arguments as `func` in `BlockedCorpus.apply`. It must return
        the hashes followed by one array per position field, all sorted by position.
        """
        schema = "block long, sender long, " + ", ".join(
            f"{name} binary" for name in self._types
        )

        def build_requests(block: DocumentBlock, *messages: pa.Table) -> pa.Table:
            return self._ask(block.number, *get_occurrences(block, *messages))

        requests_df = corpus.apply(build_requests, schema, messages_df)
        return requests_df.groupBy("block").applyInArrow(
            lambda requests: self._answer(requests), schema
        )

    def look_up(
        self, responses: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the indices of the duplicated hashes, with the `count` and first position of each."""
        senders, fields = self._unpack(responses)
        slots = senders.astype(np.uint64) * self._span + fields.pop("key")
        order = np.argsort(slots)
        # Most hashes are unique, so prefilter with a bitmap of the low bits to skip their binary search.
        query_slots = hashes // self._width
        bitmap = np.zeros(_BITMAP_SIZE, bool)
        bitmap[(slots & _BITMAP_SIZE - 1).astype(np.intp)] = True
        candidates = np.flatnonzero(
            bitmap[(query_slots & _BITMAP_SIZE - 1).astype(np.intp)]
        )
        matches, slot_indices = find(slots[order], query_slots[candidates])
        return candidates[matches], {
            name: values[order[slot_indices]].astype(np.int64)
            for name, values in fields.items()
        }

    def _ask(
        self, block_number: int, hashes: np.ndarray, *positions: np.ndarray
    ) -> pa.Table:
        order = np.argsort(hashes)
        slots = hashes[order] // self._width
        starts = find_run_starts(slots)
        first_indices = np.minimum.reduceat(order, starts)
        reducer_ids, keys = np.divmod(slots[starts], self._span)
        counts = np.diff(starts, append=len(slots))
        return self._pack(
            block_number,
            reducer_ids,
            keys,
            counts,
            *(column[first_indices] for column in positions),
        )

    def _answer(self, requests: pa.Table) -> pa.Table:
        senders, fields = self._unpack(requests)
        _, group_ids = np.unique(fields["key"], return_inverse=True)
        totals = np.minimum(np.bincount(group_ids, fields["count"]), _MAX_COUNT)[
            group_ids
        ]
        duplicates = np.flatnonzero(totals > 1)
        positions = [fields[name][duplicates] for name in self._place]
        if positions:
            order = np.lexsort([*reversed(positions), group_ids[duplicates]])
            first_indices = order[
                np.searchsorted(group_ids[duplicates][order], group_ids[duplicates])
            ]
            positions = [column[first_indices] for column in positions]
        reducer_id = requests["block"][0].as_py()
        return self._pack(
            reducer_id,
            senders[duplicates],
            fields["key"][duplicates],
            totals[duplicates],
            *positions,
        )

    def _pack(
        self, sender: int, receivers: np.ndarray, *fields: np.ndarray
    ) -> pa.Table:
        starts = find_run_starts(receivers)
        offsets = np.append(starts, len(receivers))
        columns = {
            "block": receivers[starts].astype(np.int64),
            "sender": np.full(len(starts), sender),
        }
        for (name, dtype), values in zip(self._types.items(), fields):
            columns[name] = to_binary(values.astype(dtype), offsets)
        return pa.table(columns)

    def _unpack(self, messages: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        fields = {
            name: from_binary(messages[name], dtype)
            for name, dtype in self._types.items()
        }
        senders = np.repeat(messages["sender"].to_numpy(), fields["key"][1])
        return senders, {name: values for name, (values, _) in fields.items()}
