"""Tests that a run never deletes files it did not write and can resume after an earlier run."""

import pytest
from creditloom.sources import files
from creditloom.sources.workspace import Workspace
from creditloom.streaming.batches import BatchTable
from tests.support import rows


@pytest.fixture
def restart(monkeypatch):
    """Return a function that simulates a process restart by resetting the claimed output paths."""
    return lambda: monkeypatch.setattr(files, "_CLAIMED", set())


def read_file_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_rerun_writes_to_new_paths_and_preserves_earlier_output(
    spark, tmp_path, restart
):
    workspace = Workspace(spark, tmp_path)
    workspace.deliver(spark.range(1), "numbers")
    first_run_files = read_file_contents(tmp_path)
    restart()
    workspace.deliver(spark.range(2), "numbers")
    assert (
        workspace.deliver(spark.range(3), "numbers").count()
        == workspace.load("numbers").count()
        == 3
    )
    assert first_run_files.items() <= read_file_contents(tmp_path).items()
    expected_dirs = ["numbers", "numbers.2", "numbers_csv", "numbers_csv.2"]
    assert files.list_subfolders(spark, workspace.folder) == expected_dirs


def test_interrupted_stage_is_rebuilt_then_reused(spark, tmp_path, restart):
    def run_stage(row_count):
        restart()
        return (
            Workspace(spark, tmp_path)
            .stage("numbers", lambda: spark.range(row_count), "a")
            .count()
        )

    (tmp_path / "numbers" / "_temporary").mkdir(parents=True)
    assert [run_stage(2), run_stage(3)] == [2, 2]
    assert (tmp_path / "numbers" / "_temporary").exists()


def test_replay_is_idempotent_for_committed_and_uncommitted_batches(
    spark, tmp_path, restart
):
    table = BatchTable(Workspace(spark, tmp_path), "log", spark.range(0).schema)
    assert table.read().isEmpty()
    for batch_id in (0, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "log" / "batch=1" / "_SUCCESS").unlink()
    assert rows(table.read()) == [(0,)]
    restart()
    for batch_id in (0, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(0,), (1,)]
