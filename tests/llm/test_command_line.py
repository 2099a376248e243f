"""Test the command-line interface for the text jobs."""

from creditloom import cli
from creditloom.llm.jobs import JOB_GROUPS
from tests.support import rows


def test_help_lists_every_job():
    help_text = cli.build_parser(JOB_GROUPS).format_help()
    assert all(
        job.__name__ in help_text for jobs in JOB_GROUPS.values() for job in jobs
    )


def test_loads_url_rules_from_rules_dir(spark, tiny_dir, tmp_path):
    (tmp_path / "rules").mkdir()
    (tmp_path / "rules/own.csv").write_text("host,path,verdict\nnet,,block\n")
    dir_args = [
        "--data-dir",
        tiny_dir,
        "--rules-dir",
        f"{tmp_path}/rules",
        "--out-dir",
        str(tmp_path),
    ]
    cli.main(["url_verdicts", *dir_args, "--show", "0"], cli.build_parser(JOB_GROUPS))
    host_verdicts = rows(
        spark.read.parquet(f"{tmp_path}/url_verdicts"), "host", "verdict"
    )
    outcomes = {(host.endswith(".net"), verdict) for host, verdict in host_verdicts}
    assert outcomes == {(True, "block"), (False, "allow")}
