"""Tests for the command-line interface."""

import pytest

from carerota import cli
from carerota.model import TASK
from carerota.registry import all_jobs
from tests.support import day, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_options_are_converted_to_job_parameter_types(spark, folder, target):
    folder.add(TASK, "id start_date recurrence", [(1, "2026-01-01", "weekly")])
    cli.main(
        [
            "expand_recurrence",
            "--source",
            folder.path,
            "--horizon",
            "2026-01-08",
            "--result",
            target,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(target)) == [
        (1, day("2026-01-01"), 1),
        (1, day("2026-01-08"), 2),
    ]


def test_job_reads_output_of_upstream_job(target, capsys):
    cli.main(
        [
            "seed_clinical_tables",
            "--target",
            target,
            "--patients",
            "4",
            "--encounters",
            "10",
            "--show",
            "0",
        ]
    )
    cli.main(["avg_encounters_all_patients", "--source", target])
    assert "2.50" in capsys.readouterr().out
    cli.main(
        ["sql", "--source", target, "--query", "SELECT count(*) * 111 FROM observation"]
    )
    assert "888" in capsys.readouterr().out


def test_key_value_options_are_parsed_into_dict():
    arguments = [
        "export_to_database",
        "--source",
        "x",
        "--options",
        "batchsize=5",
        "--options",
        "note=a=b",
    ]
    assert cli.build_parser().parse_args(arguments).options == {
        "batchsize": "5",
        "note": "a=b",
    }


def test_write_job_requires_target(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["load_task_tables", "--source", "x"])
    assert "--target" in capsys.readouterr().err
