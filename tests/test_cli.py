"""Tests for the command-line interface."""

import json
from pathlib import Path

from creditloom import cli
from creditloom.jobs import JOBS
from tests.support import day, rows


def test_help_lists_every_job():
    text = cli.build_parser().format_help()
    assert all(name in text for name in JOBS)


def test_readme_lists_every_job():
    text = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert all(f"`{name}`" in text for name in JOBS)


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    dir_args = ["--data-dir", tiny_dir, "--out-dir", str(tmp_path)]
    cli.main(["geo_base_extract", *dir_args, "--run-date", "2021-05-15", "--show", "0"])
    assert min(rows(spark.read.parquet(f"{tmp_path}/geo_base"), "decision_date")) >= (
        day("2020-01-01"),
    )


def test_result_is_saved_and_printed(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "score_histogram",
            "--data-dir",
            tiny_dir,
            "--out-dir",
            str(tmp_path),
            "--bins",
            "4",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/score_histogram").count() == 4
    assert "bad_rate" in capsys.readouterr().out


def test_credentials_are_loaded_from_file(tmp_path):
    # These are dummy credentials.
    file = tmp_path / "warehouse.json"
    file.write_text(json.dumps({"url": "jdbc:example", "password": "not-a-secret"}))
    arguments = [
        "dump_query",
        "--connection",
        str(file),
        "--query",
        "SELECT 1",
        "--out-dir",
        "out",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert options.connection.properties == {"password": "not-a-secret"}
    assert "secret" not in repr(options)
