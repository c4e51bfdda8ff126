"""Test CSV round trips, JSON response parsing and scratch storage. All malformed input is synthetic."""

import csv
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cyclewatch.operators.feed import ingest
from cyclewatch.plans import exports, loading
from cyclewatch.schemas import RAW_OBSERVATIONS, SOURCE_RESPONSES
from cyclewatch.sources.csv_files import export_csv, land_csv, read_csv
from cyclewatch.sources.inputs import read_input
from cyclewatch.sources.responses import parse_responses
from cyclewatch.sources.scratch import create_scratch_folder
from cyclewatch.warehouse import outputs
from tests.building import (
    FETCHED_AT,
    catalog,
    feed,
    make_df,
    collect_sorted,
    write_inputs,
)
from tests.comparing import assert_same_rows

QUOTING_CASES = ['"', '""', "a\\", '\\"', "a,b", "a\rb", "a\r\nb", "\n"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "#x",
    "\ufeffx",
    "\\N",
    "\0",
    "é😀",
    *QUOTING_CASES,
]
texts = st.lists(
    st.none() | st.text(' ",\\\r\n#aé😀', max_size=6), min_size=30, max_size=60
)


def read_rows_in_filename_order(csv_dir):
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


@given(cells=texts)
@example(cells=EDGE_CASE_STRINGS)
def test_landed_csv_round_trip_preserves_text(spark, cells):
    fetched_at = datetime(2025, 3, 9, 2, 30, 0, 123456)
    raw_df = make_df(
        RAW_OBSERVATIONS,
        [(n, text, text, text, n, fetched_at) for n, text in enumerate(cells)],
    )
    landing_dir = create_scratch_folder(spark, "test")
    land_csv(raw_df, landing_dir)
    assert_same_rows(read_input(spark, "raw_observations", landing_dir, "csv"), raw_df)


@given(cells=texts)
@example(cells=EDGE_CASE_STRINGS)
def test_exported_csv_round_trips_through_spark_and_python_readers(
    spark, tmp_path_factory, cells
):
    export_dir = tmp_path_factory.mktemp("export")
    source_df = make_df(
        "first string, n int, last string",
        [(text, n, text) for n, text in enumerate(cells)],
    )
    assert export_csv(source_df, str(export_dir), "out") == len(cells)
    loaded_df = read_csv(spark, str(export_dir / "out"), source_df.schema).select(
        "n", "first", "last"
    )
    assert collect_sorted(loaded_df) == [
        (n, text or None, text or None) for n, text in enumerate(cells)
    ]
    assert [row["last"] for row in read_rows_in_filename_order(export_dir / "out")] == [
        text or "" for text in cells
    ]


@pytest.mark.parametrize(
    "file_format, text", [("csv", ' a\r\nb\n"c" '), ("csv-lines", ' a,"b" ')]
)
def test_reads_external_csv_dialects_and_rejects_mismatched_header(
    spark, tmp_path, file_format, text
):
    dialects = list(
        product(
            ["\r\n", "\n"], [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], ["utf-8", "utf-8-sig"]
        )
    )
    rows = [(n, "A", "2020-01-01", text, n, FETCHED_AT) for n in range(len(dialects))]
    for row, (line_ending, quoting, encoding) in zip(rows, dialects):
        with open(
            tmp_path / f"{row[0]}.csv", "w", newline="", encoding=encoding
        ) as file:
            csv.writer(file, lineterminator=line_ending, quoting=quoting).writerows(
                [RAW_OBSERVATIONS.names, row, row]
            )
    assert collect_sorted(
        read_input(spark, "raw_observations", str(tmp_path), file_format)
    ) == sorted(rows * 2)

    (tmp_path / "swapped.csv").write_text(
        "seq,series_id,value,observation_date,fetch_id,fetched_at\n"
    )
    with pytest.raises(Exception, match="swapped.csv does not conform"):
        read_input(spark, "raw_observations", str(tmp_path), file_format).collect()


def test_landed_files_respect_row_limit_and_single_line_csv_is_splittable(
    spark, inputs, tmp_path, configure
):
    feed_df = inputs.feed.limit(3000)
    land_csv(feed_df, str(tmp_path), rows_per_file=2000)
    configure("spark.sql.files.maxPartitionBytes", "16k")
    loaded_df = read_input(spark, "raw_observations", str(tmp_path), "csv-lines")
    assert (
        len(loaded_df.inputFiles()) == 2
        and loaded_df.selectExpr("spark_partition_id()").distinct().count() > 8
    )
    assert_same_rows(loaded_df, feed_df)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_ingests_parquet_and_json_feeds(spark, tmp_path, file_format):
    feed_df = feed(
        ("A", "2020-01-01", "1"), ("A", "2020-01-01", "2"), ("A", "2020-01-01", ".")
    )
    feed_df.write.format(file_format).save(str(tmp_path / "feed"))
    loaded_df = read_input(
        spark, "raw_observations", str(tmp_path / "feed"), file_format
    )
    assert collect_sorted(ingest(loaded_df, catalog("A")), "value") == [2]


def test_export_overwrites_only_its_own_output_and_is_sorted_across_files(
    spark, data_dir, tmp_path, many_tasks
):
    (tmp_path / "notes.txt").write_text("not ours")
    export_csv(
        spark.range(100).repartition(20), str(tmp_path), outputs.DASHBOARD_EXPORT
    )
    exported_df = exports.export_dashboard_csv(spark, data_dir, str(tmp_path))
    rows = read_rows_in_filename_order(tmp_path / outputs.DASHBOARD_EXPORT)
    sort_keys = [(row["observation_date"], int(row["economy_id"])) for row in rows]
    assert len(exported_df.inputFiles()) > 1 and len(sort_keys) == exported_df.count()
    assert sort_keys == sorted(sort_keys) and sort_keys[0][0] == "2010-01-01"
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "budget.csv").write_text("not ours")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path), "out")
    assert (tmp_path / "out" / "budget.csv").exists()


def test_publishing_is_idempotent_and_writes_sorted_sheets(
    spark, data_root, tmp_path, many_tasks, caplog
):
    snapshots = []
    for _ in range(2):
        with caplog.at_level("INFO", "cyclewatch"):
            exports.publish_display_tables(
                spark, str(data_root / "sf0.001"), str(tmp_path / "new")
            )
        snapshots.append(
            read_rows_in_filename_order(tmp_path / "new" / outputs.SNAPSHOT_SHEET)
        )
    sort_keys = [
        (row["category"], row["title"]) for row in snapshots[0] if row["category"]
    ]
    assert snapshots[0] == snapshots[1] and sort_keys == sorted(sort_keys)
    assert f"Wrote {len(snapshots[0])} rows" in caplog.text


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_display_text_preserves_decimal_scale_without_scientific_notation(
    configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    df = make_df(
        "a decimal(19,8), b decimal(10,4), c date, d string",
        [(0, -1.5, date(2015, 1, 1), None)],
    )
    assert collect_sorted(outputs.format_as_text(df)) == [
        ("0.00000000", "-1.5000", "2015-01-01", "")
    ]


def test_rejected_metadata_is_counted_and_written_to_persistent_directory(
    spark, tmp_path, caplog
):
    catalog_rows = [
        ("fine", "Title", "", 1),
        ("untitled", None, "", 1),
        ("wordy", "x" * 256, "", 1),
    ]
    with caplog.at_level("INFO", "cyclewatch"):
        loading.upsert_metadata(
            spark,
            write_inputs(tmp_path, series_catalog=catalog_rows),
            folder=str(tmp_path),
        )
    rejection_reasons = {
        row["series_id"]: row["refusal"]
        for row in read_rows_in_filename_order(tmp_path / "refused_metadata")
    }
    assert rejection_reasons.keys() == {"untitled", "wordy"}
    assert str(dict.fromkeys(sorted(rejection_reasons.values()), 1)) in caplog.text


def make_responses(*bodies):
    return make_df(
        SOURCE_RESPONSES,
        [(n, "A", FETCHED_AT, 200, body) for n, body in enumerate(bodies)],
    )


def test_responses_with_invalid_json_or_wrong_schema_are_marked_malformed():
    malformed_bodies = [
        None,
        "",
        "null",
        "<html></html>",
        '{"start": "2020-01-01"}',
        '{"Observations": [{}]}',
        '{"observations": null}',
        '{"observations": {"date": "2020-01-01"}}',
        '{"observations": [{}, 1]}',
        '{"observations": [null]}',
        '{"observations": [[]]}',
        '{"observations": [{},]}',
        '{"observations": [{"value": NaN}]}',
        "{'observations': [{}]}",
        '{"observations": [{}]',
        '{"observations": [{}], "start": "',
        '{"observations": [{}]} and more',
        '{"observations": [{}]}}',
        '{"observations": [{}]}, {}',
        '{"observations": [{}]}], "other": [',
        '{"observations": [{}]}],"complete":true}',
        '[{"observations": [{}]}]',
    ]
    parsed_rows = collect_sorted(
        parse_responses(make_responses(*malformed_bodies)),
        "outcome",
        "position",
        "value",
    )
    assert dict(zip(malformed_bodies, parsed_rows)) == dict.fromkeys(
        malformed_bodies, ("malformed", 0, None)
    )


def test_parsed_entries_preserve_array_positions_regardless_of_content():
    body = """ {"other": [1], "observations": [
        {"date": " 2020-01-01", "value": "1e1", "note": {"value": 5}},
        {"date": 20200101, "value": 99999999999.99994999},
        {"value": 25E-1}, {"value": 1e400}, {"value": true}, {"value": [1]}, {"value": null}, {}
    ]}\n"""
    parsed_df = parse_responses(make_responses(body, '{"observations": []}'))
    rows = collect_sorted(parsed_df, "outcome", "position", "observation_date", "value")
    assert rows == [
        ("ok", 1, date(2020, 1, 1), 10),
        ("ok", 2, None, 99999999999.9999),
        ("ok", 3, None, 2.5),
        *(("ok", position, None, None) for position in range(4, 9)),
        ("empty", 0, None, None),
    ]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
