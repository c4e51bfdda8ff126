import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cyclewatch.llm.secret_scan import find_secrets
from cyclewatch.llm.tables import DOCUMENT_COLUMNS
from cyclewatch.sources.scratch import materialize
from tests.llm.corpora import make_documents, with_conflicting_columns

NEW_ID_OFFSET = 10**6


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """Write the sample documents plus synthetic ones to a temporary directory. The password is fake."""
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    new_text = " ".join(reversed(max(sample["text"].to_pylist(), key=len).split()))
    synthetic_texts = [
        new_text,
        new_text,
        f"{new_text} and a little more",
        None,
        "1 2 3",
        "漢字 " * 50,
        "the password=made-up-1 of the",
    ]
    rows = pa.Table.from_pylist(
        [
            {"doc_id": NEW_ID_OFFSET + n, "text": text}
            for n, text in enumerate(synthetic_texts)
        ],
        sample.schema,
    )
    path = tmp_path_factory.mktemp("pipeline")
    pq.write_table(pa.concat_tables([sample, rows]), path / "documents.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df, stage_outputs = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder), "test")
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    identified, deduplicated, redacted, sampled = stage_outputs

    assert {
        doc_id - NEW_ID_OFFSET for doc_id in identified if doc_id >= NEW_ID_OFFSET
    } == {0, 1, 2, 6}
    assert len(identified) == 204 and identified[NEW_ID_OFFSET + 6].lang == "en"
    assert {
        doc_id - NEW_ID_OFFSET for doc_id in deduplicated if doc_id >= NEW_ID_OFFSET
    } == {0, 6}
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated) > 150
    assert (
        redacted.keys() == deduplicated.keys()
        and redacted[NEW_ID_OFFSET + 6].text == "the password=[SECRET] of the"
    )
    assert all(
        row.n_chars == len(row.text) and not find_secrets(row.text)
        for row in redacted.values()
    )
    assert (
        sampled.items() <= redacted.items()
        and 0.35 < len(sampled) / len(redacted) < 0.7
    )

    reassembled = dict.fromkeys(sampled, "")
    for piece in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        reassembled[piece.doc_id] += piece.text
    assert reassembled == {doc_id: row.text for doc_id, row in sampled.items()}


@pytest.mark.parametrize(
    "name, ids",
    [
        ("language_id", [None, 1, 1, 4, 5]),
        ("jaccard_join", [1, 2, 3, 4]),
        ("secret_scan", [None, 1, 1, 2, 3, 4, 5]),
        ("source_mixing", [1, 1, 2, 3, 4, 5]),
        ("best_fit_packing", [1, 2, 3, *[4] * 100, 5]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, ids):
    row = (1, "the cat", "en", "web", 7)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        row,
        row,
        (2,),
        (3, ""),
        (4, "the hat " * 102_400),
        (5, "the cat"),
        (None, "the cat"),
    ]
    result_df = stage(spark, with_conflicting_columns(make_documents(spark, rows)), "")
    actual_ids = [row.doc_id for row in result_df.orderBy("doc_id").collect()]
    assert actual_ids == [
        doc_id for doc_id in ids if name != "source_mixing" or doc_id in actual_ids
    ]
    assert name == "best_fit_packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, make_documents(spark, []), "").collect() == []


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_documents(spark, [(1, "漢字"), (2, "12"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
