import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cyclewatch.llm import tokenizing
from cyclewatch.llm.token_records import (
    default_tokenizer,
    frame_record,
    read_token_records,
    unframe,
    write_token_records,
)
from cyclewatch.llm.tokenizing import CachingEncoder
from tests.llm.corpora import make_documents, with_conflicting_columns

TEXT_FRAGMENTS = [
    *"aZé1.'-Σİ漢🙂 \t\n\x0b\x1c\x85 ́ \0",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


def generate_random_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(count)
    ]


def read(spark, path, **options):
    rows = read_token_records(spark, str(path), **options).collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def build_expected_records(texts, eos_id):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    offset = 0
    rows = []
    for doc_id, text in sorted(texts.items()):
        rows.append(
            (
                doc_id,
                offset,
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id],
            )
        )
        offset += len(rows[-1][2])
    return rows


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_uncached_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 3000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = pa.array(generate_random_texts(3000))
    assert encoder.by_word == by_word
    for batch in (texts[:500], texts[500:2000], texts[2000:]):
        ids, offsets = encoder.encode(batch)
        expected = tokenizer.encode_batch(batch.to_pylist(), add_special_tokens=False)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]


def test_frame_layout_and_corruption_detection():
    record = frame_record(b"123456789")
    # The CRC-32 of these digits is 0xCBF43926, or 0x724D97E8 once rotated.
    masked_crc = ((0x724D97E8 + 0xA282EAD8) % 2**32).to_bytes(4, "little")
    assert (record[:8], record[12:]) == (
        (9).to_bytes(8, "little"),
        b"123456789" + masked_crc,
    )
    assert unframe(record) == b"123456789"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                unframe(corrupted)


def test_records_round_trip_with_and_without_shuffle(spark, tmp_path, many_tasks):
    texts = dict(
        zip(random.Random(1).sample(range(-500, 500), 400), generate_random_texts(400))
    )
    output_dir = tmp_path / "a b%20é"
    write_token_records(
        make_documents(spark, texts.items()),
        str(output_dir),
        default_tokenizer(),
        2,
        shard_bytes=1000,
    )
    shards = sorted(output_dir.glob("*.records"))
    first_doc_ids = [
        int.from_bytes(shard.read_bytes()[12:20], "little", signed=True)
        for shard in shards
    ]
    assert len(shards) > 16 and first_doc_ids == sorted(first_doc_ids)

    # Simulate a partially written shard left by a lost executor.
    (output_dir / "stray.records").write_bytes(shards[0].read_bytes()[:50])
    assert sorted(read(spark, output_dir)) == build_expected_records(texts, 2)
    shuffled = read(spark, output_dir, shuffle_seed=1)
    assert sorted(shuffled) == build_expected_records(texts, 2) != shuffled
    assert (
        read(spark, output_dir, shuffle_seed=1)
        == shuffled
        != read(spark, output_dir, shuffle_seed=2)
    )

    with pytest.raises(FileExistsError):
        write_token_records(
            make_documents(spark, []), str(output_dir), default_tokenizer(), 2
        )
    shards[3].write_bytes(shards[3].read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged"):
        read(spark, output_dir)


def test_handles_edge_case_rows_and_token_ids_above_uint16(spark, tmp_path):
    texts = {1: None, 2: "", 3: "zebra", 4: "A long text. " * 50_000 + "End"}
    rows = [*texts.items(), (3, "zebra"), (3, "ant"), (3, None), (None, "lost")]
    write_token_records(
        with_conflicting_columns(make_documents(spark, rows)),
        str(tmp_path),
        default_tokenizer(),
        70_000,
    )
    assert sorted(read(spark, tmp_path)) == build_expected_records(texts, 70_000)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_records(
        make_documents(spark, []), str(tmp_path), default_tokenizer(), 2
    )
    assert read(spark, tmp_path) == []
