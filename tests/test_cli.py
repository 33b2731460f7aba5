"""Tests for the command-line interface."""

from datetime import date

import pytest

from accountlens import Tables
from accountlens.cli import main
from accountlens.jobs import all_jobs
from accountlens.reports.access import filter_visible_tables
from accountlens.reports.signals import signal_open_cases
from tests.comparing import assert_same_rows


def test_list_and_describe(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert sorted(line.split()[0] for line in lines if line.startswith(" ")) == sorted(
        all_jobs()
    )
    main(["describe", "search_transcripts"])
    assert "text: required" in capsys.readouterr().out


def test_run_passes_parameters_and_user(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    user = "USR-W0-RVP"
    run_args = ["--source", str(sample_dir), "--output", output, "--user", user]
    set_args = [
        "--set",
        "as_of=2026-06-15",
        "--set",
        "days=7",
        "--set",
        'thresholds={"waf": 1}',
    ]
    main(["run", "signal_open_cases", *run_args, *set_args])

    visible_tables = filter_visible_tables(Tables.in_folder(spark, sample_dir), user)
    options = {"as_of": date(2026, 6, 15), "days": 7, "thresholds": {"waf": 1}}
    expected = signal_open_cases(spark, visible_tables, **options).collect()
    assert expected
    assert_same_rows(spark.read.parquet(output).collect(), expected)


@pytest.mark.parametrize(
    ("job", "setting", "table"),
    [
        ("crm_case_sync", "mode=full", "crm_outbox"),
        ("search_transcripts", "text=2026 budget", "transcript_index"),
        ("stream_telemetry_gaps", 'pace={"files_per_batch": 1}', "telemetry_gaps"),
    ],
)
def test_run_writes_to_target(spark, tiny_dir, tmp_path, job, setting, table):
    main(
        [
            "run",
            job,
            "--source",
            str(tiny_dir),
            "--target",
            str(tmp_path),
            "--set",
            setting,
        ]
    )
    assert spark.read.parquet(str(tmp_path / table)).count() > 0


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["quotes_build"], "needs --target"),
        (["backlog_ageing", "--target", "out"], "takes no --target"),
        (["backlog_ageing", "--set", "colour=red"], "no parameter colour"),
        (["ask_sales_model"], "needs --set for dimensions"),
        (
            ["stream_telemetry_upsert", "--target", "out", "--user", "u"],
            "takes no --user",
        ),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *arguments, "--source", "nowhere"])
