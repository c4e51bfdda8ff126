"""Remove passages that are exact or near duplicates of text in an earlier document.

Shared seeds anchor a document to earlier ones (`seeding`). Its block then fetches the source words around
those anchors in fixed-size pages, and chains and aligns them (`chaining`). A page is sent once per block,
however many documents need it. This finds exact duplicates and most near-duplicates in linear time. The
remaining text is seeded densely and compared with all earlier documents that share a seed (`stretches`).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cyclewatch.llm.arrays import lengths_to_offsets, ranges, iter_run_slices, to_binary
from cyclewatch.llm.blocks import DocumentBlock, BlockedCorpus
from cyclewatch.llm.chaining import (
    Match,
    MatchTolerance,
    mark_passages,
    find_maximal_matches,
)
from cyclewatch.llm.seeding import find_seed_anchors
from cyclewatch.llm.shuffles import checkpoint_and_clean_shuffles
from cyclewatch.llm.stretches import MATCH_SCHEMA, find_additional_passages

_PAGE_WORDS = 64
_READERS_PER_ROW = 4096

_ALIGNED_SCHEMA = MATCH_SCHEMA.append(pa.field("is_passage", pa.bool_()))
_PASSAGE_TYPE = pa.struct(
    {name: pa.int64() for name in ("source_doc_id", *Match._fields)}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "text": pa.string(),
    }
)


class _Anchor(NamedTuple):
    """An exact match with a source document, and the range of source pages around it."""

    doc_id: int
    source: int
    start: int
    source_start: int
    length: int
    first_page: int
    last_page: int


def _extract_requested_pages(block: DocumentBlock, wanted: pa.Table) -> pa.Table:
    doc_indices = np.searchsorted(block.ids, wanted["source"].to_numpy())
    starts = block.words.bounds[doc_indices] + wanted["page"].to_numpy() * _PAGE_WORDS
    lengths = np.clip(block.words.bounds[doc_indices + 1] - starts, 0, _PAGE_WORDS)
    words = to_binary(
        block.words.hashes[ranges(starts, lengths)].astype(np.uint32),
        lengths_to_offsets(lengths),
    )
    return (
        wanted.select(["source", "page", "readers"])
        .append_column("words", words)
        .filter(lengths > 0)
    )


def _fetch_source_pages(corpus: BlockedCorpus, anchors: DataFrame) -> DataFrame:
    """Return the hashed `words` of the source pages around each block's anchors."""
    pages = anchors.select(
        "block", "source", explode(sequence("first_page", "last_page")).alias("page")
    )
    page_requests = (
        pages.groupBy("source", "page", floor(col("block") / _READERS_PER_ROW))
        .agg(collect_set("block").cast("array<long>").alias("readers"))
        .select(corpus.holding("source").alias("block"), "source", "page", "readers")
    )
    fetched_pages = corpus.apply(
        _extract_requested_pages,
        "source long, page long, readers array<long>, words binary",
        page_requests,
    )
    return fetched_pages.select(
        explode("readers").alias("block"), "source", "page", "words"
    )


def _build_source_excerpt(
    anchors: list[_Anchor], pages: dict[tuple[int, int], bytes]
) -> tuple[int, list]:
    """Return the start offset and word hashes of the source excerpt around the anchors, with None in the gaps."""
    page_numbers = {
        page
        for anchor in anchors
        for page in range(anchor.first_page, anchor.last_page + 1)
    }
    first_page = min(page_numbers)
    words = [None] * ((max(page_numbers) - first_page + 1) * _PAGE_WORDS)
    for page_number in page_numbers:
        page = np.frombuffer(
            pages.get((anchors[0].source, page_number), b""), np.uint32
        )
        start = (page_number - first_page) * _PAGE_WORDS
        words[start : start + len(page)] = page.tolist()
    return first_page * _PAGE_WORDS, words


def _remove_words(text: str, offsets: np.ndarray, removal_mask: bytearray) -> str:
    """Return the text without the masked words and their trailing whitespace."""
    data = text.encode()
    retained_runs = (
        run
        for run in iter_run_slices(np.frombuffer(removal_mask, np.uint8))
        if not removal_mask[run.start]
    )
    return (
        data[: offsets[0]]
        + b"".join(
            data[offsets[run.start] : offsets[run.stop]] for run in retained_runs
        )
    ).decode()


@dataclass(frozen=True)
class _Aligner:
    seed_words: int
    tolerance: MatchTolerance

    def align_block(self, block: DocumentBlock, inputs: pa.Table) -> pa.Table:
        """Return a block's matches as `_ALIGNED_SCHEMA` rows. `inputs` holds pages (non-null `words`) and anchors."""
        page_columns = (
            inputs.filter(inputs["words"].is_valid())
            .select(["source", "page", "words"])
            .to_pydict()
        )
        pages = dict(
            zip(
                zip(page_columns["source"], page_columns["page"]), page_columns["words"]
            )
        )
        anchors = inputs.select(_Anchor._fields).filter(inputs["words"].is_null())
        anchors = anchors.sort_by([("doc_id", "ascending"), ("source", "ascending")])
        anchors = map(
            _Anchor, *(column.to_numpy().tolist() for column in anchors.columns)
        )

        rows, words = [], block.words
        for doc_id, group in groupby(anchors, lambda anchor: anchor.doc_id):
            doc_index = np.searchsorted(block.ids, doc_id)
            target = (
                words.hashes[words.bounds[doc_index] : words.bounds[doc_index + 1]]
                .astype(np.uint32)
                .tolist()
            )
            rows += ((doc_id, *match) for match in self._matches(target, group, pages))
        columns = np.array(rows, np.int64).reshape(-1, len(_ALIGNED_SCHEMA)).T
        return pa.table(list(columns), _ALIGNED_SCHEMA.names).cast(_ALIGNED_SCHEMA)

    def _matches(
        self, target: list, anchors: Iterable[_Anchor], pages: dict
    ) -> Iterator[tuple]:
        """Yield a document's exact matches with its sources, and the passages built from them."""
        by_source = [
            list(group) for _, group in groupby(anchors, lambda anchor: anchor.source)
        ]
        removal_mask = bytearray(len(target))
        for group in sorted(
            by_source, key=lambda group: -sum(anchor.length for anchor in group)
        ):
            offset, source = _build_source_excerpt(group, pages)
            spans = (
                (anchor.start, anchor.source_start - offset, anchor.length)
                for anchor in group
            )
            seeds = [
                Match(pos, pos + length, source_pos, source_pos + length)
                for pos, source_pos, length in spans
            ]
            exact_matches = find_maximal_matches(target, source, seeds)
            passages = mark_passages(
                target,
                source,
                exact_matches,
                self.seed_words,
                self.tolerance,
                removal_mask,
            )
            for is_passage, matches in ((False, exact_matches), (True, passages)):
                for start, end, source_start, source_end, edits in matches:
                    yield group[
                        0
                    ].source, start, end, offset + source_start, offset + source_end, edits, is_passage


def _remove_block_passages(block: DocumentBlock, found: pa.Table) -> pa.Table:
    """Remove passages from a block's documents, longest first, reporting only those that remove additional words."""
    by_document = defaultdict(list)
    for doc_id, *passage in zip(*found.select(MATCH_SCHEMA.names).to_pydict().values()):
        by_document[doc_id].append(tuple(passage))

    rows, words = [], block.words
    for doc_index, (doc_id, text) in enumerate(
        zip(block.ids.tolist(), block.texts.to_pylist())
    ):
        passages = []
        removal_mask = bytearray(int(words.counts[doc_index]))
        for passage in sorted(
            by_document[doc_id], key=lambda passage: (passage[1] - passage[2], passage)
        ):
            start, end = passage[1:3]
            if removal_mask.find(0, start, end) >= 0:
                removal_mask[start:end] = b"\1" * (end - start)
                passages.append(passage)
        if passages:
            passages.sort(key=lambda passage: passage[1:3])
            text = _remove_words(text, words.byte_offsets(doc_index), removal_mask)
        rows.append(
            dict(
                zip(
                    _RESULT_SCHEMA.names,
                    (doc_id, len(removal_mask), removal_mask.count(1), passages, text),
                )
            )
        )
    return pa.Table.from_pylist(rows, _RESULT_SCHEMA)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    seed_words: int = 7,
    words_per_edit: int = 5,
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a lower id.

    Returns one row per `doc_id`, with `n_words`, `n_removed`, the remaining `text`, and `passages`. Each
    passage has `source_doc_id`, the word ranges `start` to `end` and `source_start` to `source_end`
    (zero-based, end-exclusive), and `edits`. At most one word is substituted, inserted or deleted per
    `words_per_edit` words.

    Every exact duplicate is removed, ignoring ASCII case and whitespace. Near-duplicates are searched for in
    all earlier documents, using every n-gram of `words_per_edit - 1` words; `seed_words` only tunes the first,
    faster pass. Alignment is local: a passage begins and ends with such an n-gram, and spans no gap of more
    than `MAX_GAP_EDITS` edits. Among identical copies, the lowest id keeps its text. Repeats within a single
    document are not removed.

    Texts are never truncated, and a null text is treated as empty. Rows with a null id are dropped, and the
    rest are deduplicated by id, keeping the text that sorts last. Other columns are ignored, and an empty
    input returns no rows.
    """
    if seed_words < 2 or min_words < 4 * seed_words or words_per_edit < 2:
        raise ValueError(
            "A seed needs two words, a passage four seeds' worth, and an edit two words"
        )
    corpus = BlockedCorpus(documents)
    anchors = checkpoint_and_clean_shuffles(
        find_seed_anchors(corpus, seed_words, min_words), "anchors"
    ).withColumns(
        {
            "block": corpus.holding("doc_id"),
            "first_page": floor(
                greatest(col("source_start") - min_words, lit(0)) / _PAGE_WORDS
            ),
            "last_page": floor(
                (col("source_start") + col("length") + min_words) / _PAGE_WORDS
            ),
        }
    )
    anchors_and_pages = anchors.unionByName(
        _fetch_source_pages(corpus, anchors), allowMissingColumns=True
    )
    tolerance = MatchTolerance(min_words, words_per_edit)
    aligner = _Aligner(seed_words, tolerance)
    matches = checkpoint_and_clean_shuffles(
        corpus.apply(
            aligner.align_block, from_arrow_schema(_ALIGNED_SCHEMA), anchors_and_pages
        ),
        "matches",
    )
    additional_passages = checkpoint_and_clean_shuffles(
        find_additional_passages(corpus, matches, tolerance), "passages"
    )
    passages = matches.where("is_passage").drop("is_passage").union(additional_passages)
    return corpus.apply(
        _remove_block_passages,
        from_arrow_schema(_RESULT_SCHEMA),
        passages.withColumn("block", corpus.holding("doc_id")),
    )
