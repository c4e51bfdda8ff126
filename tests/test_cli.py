"""End-to-end CLI tests, from warehouse setup to reporting."""

import os
from pathlib import Path

import pytest

from cyclewatch.cli import main
from cyclewatch.plans.directory import job_summary, discover_jobs
from cyclewatch.sources.csv_files import land_csv
from tests.building import feed, month, write_inputs


def test_set_up_load_publish_report_and_query(spark, tmp_path, capsys):
    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags], spark.newSession())
        return capsys.readouterr().out

    paths = {
        name: os.path.relpath(tmp_path / name) for name in ("warehouse", "catalog")
    }
    land_csv(
        feed(*(("UNRATE", month(n).isoformat(), str(4 + n)) for n in range(4))),
        str(tmp_path / "feed"),
    )
    source_options = {
        "feed": tmp_path / "feed",
        "feed_format": "csv",
        "series_info": f"{write_inputs(tmp_path / 'data')}/series_info.parquet",
    }

    run_cli("starter-catalog", output=paths["catalog"])
    run_cli("rebuild", warehouse=paths["warehouse"])
    summary = run_cli(
        "load",
        **paths,
        **source_options,
        exports=tmp_path / "exports",
        run_time="2026-01-01",
    )
    assert "1 series loaded, 12 failed" in summary

    failures = run_cli(
        "journal", "--failed", warehouse=paths["warehouse"], run_time="2026-01-01"
    )
    assert (
        failures.count("no_data") == 12
        and "HOUST" in failures
        and "UNRATE" not in failures
    )
    lookup_output = run_cli(
        "lookup",
        warehouse=paths["warehouse"],
        series="UNRATE",
        first="2020-02-01",
        last="2020-03-01",
    )
    assert lookup_output.count("UNRATE") == 2

    run_cli("publish", **paths, output=tmp_path / "sheets")
    assert {path.name for path in (tmp_path / "sheets").iterdir()} == {
        "Current Snapshot",
        "Dashboard Data",
    }

    report = run_cli("report", "cycle_phase", **paths)
    assert "Economic Cycle Phase" in report and "RECESSION" in report
    assert "7.0000" in run_cli(
        "sql", "SELECT max(unemployment_rate) FROM dashboard_wide", **paths
    )

    assert run_cli("unused", warehouse=paths["warehouse"]) == ""
    refresh_options = {
        "exports": tmp_path / "exports",
        "sheets": tmp_path / "sheets",
        "run_time": "2026-01-02",
    }
    assert "4 rows in Dashboard Data" in run_cli(
        "refresh", **paths, **source_options, **refresh_options
    )
    run_cli("compact", warehouse=paths["warehouse"])
    assert len(run_cli("unused", warehouse=paths["warehouse"]).splitlines()) == 8
    run_cli("rebuild", warehouse=paths["warehouse"])
    assert len(run_cli("unused", warehouse=paths["warehouse"]).splitlines()) == 12


def test_job_docs_are_up_to_date():
    job_docs = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in discover_jobs().items()
        if f"`{name}` | {job_summary(job)}" not in job_docs
    ] == []


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("load --warehouse nowhere", "--run-time"),
        ("rebuild --warehouse nowhere --catalog nowhere", "together"),
        ("run series_stats --data nowhere --folder nowhere", "keeps no folder"),
        ("unused --warehouse nowhere", "No table has been created"),
    ],
)
def test_invalid_arguments_fail_fast(spark, capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split(), spark)
    assert complaint in capsys.readouterr().err and not os.path.exists("nowhere")
