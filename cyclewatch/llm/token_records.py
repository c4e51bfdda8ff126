"""Store token ids as length-delimited binary records, with an index for random access.

A dataset is a folder with three kinds of entries. All numbers are little-endian.

    <shard>.records   frames of: length (u64), its masked CRC-32 (u32), payload, its masked CRC-32 (u32)
                      a payload is: doc_id (i64), bytes per token id (u8, 2 or 4), the token ids
    <shard>.index     for each frame: byte offset, byte size and token offset in the shard (three i64)
    manifest/         Parquet, one row per shard: name, first_doc_id, n_records, n_tokens, start

Each task attempt writes uniquely named files, and only the attempts that Spark commits are listed in
the manifest. Readers follow the manifest, so orphaned files from a lost executor are never read.
"""

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, xxhash64

from cyclewatch.llm.arrays import chunk_by_bytes, iter_run_slices
from cyclewatch.llm.shuffles import broadcast_object, checkpoint_and_clean_shuffles
from cyclewatch.llm.tables import utf8_safe_text
from cyclewatch.llm.tokenizing import CachingEncoder
from cyclewatch.operators.ordering import with_running_totals
from cyclewatch.sources.folders import Folder

SHARD_BYTES = 128 * 2**20
_TEXT_CHUNK_BYTES = 8 * 2**20
_READ_CHUNK_BYTES = 8 * 2**20

_PAYLOAD_HEAD, _INDEX_ENTRY = "<qB", "<qqq"
# Checksums are rotated and offset by this constant, because a CRC is weak on data that embeds its own CRC.
_MASK_DELTA = 0xA282EAD8

_Sequences = Iterator[tuple[int, np.ndarray]]


def _masked_checksum(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) % 2**32)


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums of the length and the payload."""
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe(record: bytes) -> memoryview:
    """Return the payload of one frame. Raises ValueError if the frame is truncated or corrupt."""
    view = memoryview(record)
    length = view[:8]
    length_checksum = view[8:12]
    payload = view[12:-4]
    checksum = view[-4:]
    if length_checksum != _masked_checksum(length) or struct.unpack("<Q", length) != (
        len(payload),
    ):
        raise ValueError("A record's length is damaged")
    if checksum != _masked_checksum(payload):
        raise ValueError("A record's payload is damaged")
    return payload


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", folder
    ).groups("")
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, root.rstrip("/") + path


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> _Sequences:
    """Yield each document's id and token ids, keeping the first of consecutive rows with the same id."""
    dtype = "<u2" if max(encoder.greatest_id, end_id) < 2**16 else "<u4"
    previous_doc_id = None
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], _TEXT_CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_id, start, end in zip(
                batch["doc_id"][chunk].to_pylist(), offsets, offsets[1:]
            ):
                if doc_id != previous_doc_id:
                    yield doc_id, ids[start:end]
                previous_doc_id = doc_id


def _write_shards(
    sequences: _Sequences, folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for first in sequences:
        # Prefix with the first doc id, shifted to be non-negative, so shard names sort in record order.
        name = f"{first[0] + 2**63:016x}-{uuid4().hex}"
        n_records = 0
        n_tokens = 0
        fs.create_dir(root)
        with (
            fs.open_output_stream(
                f"{root}/{name}.records", buffer_size=2**20
            ) as records_file,
            fs.open_output_stream(
                f"{root}/{name}.index", buffer_size=2**16
            ) as index_file,
        ):
            for doc_id, ids in chain([first], sequences):
                record = frame_record(
                    struct.pack(_PAYLOAD_HEAD, doc_id, ids.itemsize) + ids.tobytes()
                )
                index_file.write(
                    struct.pack(
                        _INDEX_ENTRY, records_file.tell(), len(record), n_tokens
                    )
                )
                records_file.write(record)
                n_records, n_tokens = n_records + 1, n_tokens + len(ids)
                if records_file.tell() >= shard_bytes:
                    break
        shard = {
            "name": name,
            "first_doc_id": first[0],
            "n_records": n_records,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([shard])


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write one record per document in `doc_id` order.

    The folder must be new or empty, and on storage that executors can access through Arrow: a shared mount,
    HDFS, S3, GCS or Azure. The tokenizer file is read on the driver and broadcast.

    A null or empty text produces only the end id. Rows with a null id are dropped, and rows are deduplicated
    by id, keeping the text that sorts last. Other columns are ignored. Empty input writes an empty manifest.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.absolute()
    # Python workers reuse a broadcast value across tasks, so the encoder's word cache is reused too.
    encoder = broadcast_object(
        spark, CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            _tokenize_documents(batches, encoder.value, end_id), uri, shard_bytes
        )

    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", desc("text")
    )
    shards = sorted_texts.select("doc_id", utf8_safe_text()).mapInArrow(
        write_partition, "name string, first_doc_id long, n_records long, n_tokens long"
    )
    totals = with_running_totals(
        checkpoint_and_clean_shuffles(shards, "token-shards"),
        [],
        ["first_doc_id"],
        ["n_tokens"],
    )
    start = col("running_n_tokens") - col("n_tokens")
    totals.select(*shards.columns, start.alias("start")).write.parquet(
        f"{uri}/manifest"
    )


def _read_indexes(
    shards: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
        with fs.open_input_stream(f"{root}/{shard['name']}.index") as index_file:
            entries = index_file.read()
        if len(entries) != shard["n_records"] * struct.calcsize(_INDEX_ENTRY):
            raise ValueError(f"The index of shard {shard['name']} is damaged")
        offsets, sizes, token_offsets = np.frombuffer(entries, "<i8").reshape(-1, 3).T
        names = pa.repeat(shard["name"], len(offsets))
        yield pa.record_batch(
            {
                "name": names,
                "offset": offsets,
                "size": sizes,
                "start": shard["start"] + token_offsets,
            }
        )


def _read_frames(entries: pa.RecordBatch, fs: FileSystem, root: str) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous frames in a shard into one read."""
    names, offsets, sizes = (
        entries[name].to_numpy(zero_copy_only=False)
        for name in ("name", "offset", "size")
    )
    for run in iter_run_slices(names, offsets + sizes - np.cumsum(sizes)):
        with fs.open_input_file(f"{root}/{names[run.start]}.records") as records_file:
            data = records_file.read_at(int(sizes[run].sum()), int(offsets[run.start]))
        for start, size in zip(offsets[run] - offsets[run.start], sizes[run]):
            yield data[start : start + size]


def _read_records(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for batch in batches:
        for chunk in iter_run_slices(
            np.cumsum(batch["size"].to_numpy()) // _READ_CHUNK_BYTES
        ):
            doc_ids, sequences = [], []
            for payload in map(unframe, _read_frames(batch[chunk], fs, root)):
                doc_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
                doc_ids.append(doc_id)
                ids = np.frombuffer(
                    payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEAD)
                )
                sequences.append(ids.astype("<u4").tobytes())
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": batch["start"][chunk], "ids": sequences}
            )


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `start` (global token offset) and `ids` (little-endian 32-bit integers).

    With a seed, records are returned in a reproducible random order. Only the index is shuffled, and
    each record is then read from its offset. A corrupt record fails the job.
    """
    uri = Folder(spark, folder).absolute()
    manifest = spark.read.parquet(f"{uri}/manifest")
    shards = manifest.repartition(max(manifest.count(), 1))
    schema = "doc_id long, start long, ids binary"
    if shuffle_seed is None:
        return shards.mapInArrow(
            lambda batches: _read_records(_read_indexes(batches, uri), uri), schema
        )
    index_schema = "name string, offset long, size long, start long"
    index = shards.mapInArrow(lambda batches: _read_indexes(batches, uri), index_schema)
    shuffled = index.orderBy(xxhash64("start", lit(shuffle_seed)), "start")
    return shuffled.mapInArrow(lambda batches: _read_records(batches, uri), schema)
