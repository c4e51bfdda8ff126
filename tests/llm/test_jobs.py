"""Test the built-in jobs against SQL or Python references, using the sample tables plus edge-case rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cyclewatch.llm import jobs
from cyclewatch.llm.token_records import default_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    generate_words,
    uses_python_workers,
)


@pytest.fixture(scope="module")
def tables(data_dir):
    documents, embeddings = (
        pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "embeddings")
    )
    first_row = embeddings.sort_by("vec_id").to_pylist()[0]
    # These secrets are fake.
    texts = [None, "", " \n", "12 + 3", f"🙂 AKIA{'X' * 16} Token: '{'f' * 40}'"]
    vectors = [
        None,
        [0.0] * 64,
        [float("nan")] * 64,
        [None] * 64,
        [2 * x for x in first_row["embedding"]],
    ]
    edge_documents = [
        {"doc_id": 10**6 + n, "text": text} for n, text in enumerate(texts)
    ]
    edge_vectors = [
        first_row | {"vec_id": 10**6 + 50 * n, "embedding": vector}
        for n, vector in enumerate(vectors)
    ]
    return {
        "documents": pa.concat_tables(
            [documents, pa.Table.from_pylist(edge_documents, documents.schema)]
        ),
        "embeddings": pa.concat_tables(
            [embeddings, pa.Table.from_pylist(edge_vectors, embeddings.schema)]
        ),
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(tables):
    return {
        row["doc_id"]: row["text"] or ""
        for row in tables["documents"].sort_by("doc_id").to_pylist()
    }


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_documents, jobs.nearest_embeddings]
)
def test_jobs_match_reference_sql(spark, tables, folder, job):
    with duckdb.connect() as conn:
        for name, arrow_table in tables.items():
            conn.register(name, arrow_table)
        assert_same_rows(
            job(spark, folder),
            conn.sql(jobs.get_reference_sql(job.__name__)).to_arrow_table(),
        )


def test_secret_report_matches_regex_reference(spark, folder, texts):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]

    def build_expected_report(text):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in matches)
        spans = ",".join(span for *_, span in matches)
        return (
            counts[0],
            counts[1],
            counts[2],
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
            0,
        )

    actual = collect_by_id(jobs.secret_report(spark, folder))
    assert actual == {
        doc_id: build_expected_report(text) for doc_id, text in texts.items()
    }
    assert all(
        any(row[rule_index] for row in actual.values()) for rule_index in range(3)
    )


def test_source_mixture_keeps_half_of_tokens_and_upweights_rare_languages(
    spark, folder, texts
):
    sampled_df = jobs.source_mixture(spark, folder)
    pdf = sampled_df.toArrow().to_pandas().eval("expected = n_tokens * probability")
    by_language = pdf.groupby("lang")[["n_tokens", "expected"]].sum()
    tempered = by_language["n_tokens"] ** 0.7
    np.testing.assert_allclose(
        by_language["expected"] / pdf["n_tokens"].sum(),
        tempered / tempered.sum() / 2,
        1e-3,
    )
    assert len(pdf) == len(texts) and not uses_python_workers(sampled_df)


def test_embedding_deduplication_drops_only_injected_duplicate(spark, folder):
    assert collect_by_id(
        jobs.near_duplicate_embeddings(spark, folder).where("NOT kept")
    ) == {10**6 + 200: (1, 0, False, 1)}


def test_language_predictions_are_accurate_on_held_out_documents(spark, tables, folder):
    predictions = collect_by_id(jobs.language_predictions(spark, folder))
    labels = {
        row["doc_id"]: row["lang"] or "und" for row in tables["documents"].to_pylist()
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        predictions.keys() == labels.keys()
        and {doc_id for doc_id, row in predictions.items() if row[0]} == held_out
    )
    assert (
        np.mean([predictions[doc_id][1] == labels[doc_id] for doc_id in held_out])
        > 0.98
    )
    assert all(0 <= score <= 1 for _, _, score in predictions.values())


def test_packed_sequences_preserve_all_tokens_with_high_utilization(
    spark, folder, texts
):
    pieces = jobs.packed_sequences(spark, folder).toArrow().to_pandas()
    assert pieces.groupby("doc_id")["n_tokens"].sum().to_dict() == {
        n: len(text.split()) for n, text in texts.items()
    }
    assert pieces.groupby("bin_id")["n_tokens"].sum().mean() > 0.98 * 2048


def test_near_duplicates_are_packed_into_separate_sequences(spark, tmp_path):
    rng = random.Random(1)
    text, other = (" ".join(generate_words(rng, 100)) for _ in range(2))
    rows = [
        (n, content, "en", f"source{n}")
        for n, content in enumerate([text, f"{text} more", text.upper(), other])
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    bins = collect_by_id(
        jobs.packed_sequences(spark, str(tmp_path)).select("doc_id", "bin_id")
    )
    assert len({bins[0], bins[1], bins[2]}) == len(set(bins.values())) == 3


def test_passage_removal_leaves_no_50_gram_shared_between_documents(
    spark, folder, texts
):
    def count_duplicate_ngrams(texts):
        docs = [text.encode().lower().split() for text in texts]
        ngrams = Counter(
            w
            for words in docs
            for w in {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        )
        return ngrams.total() - len(ngrams)

    rows = jobs.repeated_passages(spark, folder).collect()
    assert (
        count_duplicate_ngrams(texts.values()) > 1000
        and count_duplicate_ngrams(row.text for row in rows) == 0
    )
    assert all((row.text == texts[row.doc_id]) == (not row.passages) for row in rows)


def test_token_files_match_tokenizer_output(spark, folder, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    offset = 0
    expected = {}
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        token_ids = np.array([*encoding.ids, 2], "<u4")
        expected[doc_id], offset = (
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        ), offset + len(token_ids)
    assert collect_by_id(jobs.token_files(spark, folder)) == expected
