"""Test file ingestion, the warehouse, output directories and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creditloom.plans.addresses import jobs as addresses
from creditloom.plans.addresses import sql as address_sql
from creditloom.sources import files, scratch
from creditloom.sources.tables import create_local_table
from creditloom.sources.versions import VersionedTable
from creditloom.sources.workspace import Workspace
from tests.support import (
    assert_same_table,
    day,
    get_modification_times,
    parse_timestamp,
    read_export,
    rows,
)

EDGE_CASE_STRINGS = [
    " é, ",
    'say "hi"',
    "back\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "007",
    "#x",
    '"',
    "",
    None,
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    timestamp = parse_timestamp("2019-03-31 02:30:00.000123")
    records = [(text, i / 7, timestamp) for i, text in enumerate(EDGE_CASE_STRINGS)]
    df = create_local_table(spark, records, "text string, x double, at timestamp_ntz")
    files.write_csv(df, str(tmp_path), encoding=files.LATIN_1)
    reloaded_df = files.read_csv(
        spark, str(tmp_path), df.schema, files.LATIN_1, keep_empty_text=True
    )
    assert rows(reloaded_df) == rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_address_file_ingestion_is_idempotent(spark, tmp_path, line_end):
    # The address is synthetic.
    lines = [
        "lookup_id,case_id,requested_at,house_number,street,locality,district,postcode",
        '1,2,2019-01-01T10:00:00,"4, ""B""","Rue\nÉté",,XNA,007',
    ]
    for filename in ("a.csv", "b.csv", "ignored.txt"):
        (tmp_path / filename).write_bytes(
            (line_end.join(lines) + line_end).encode("latin-1")
        )
    for _ in range(2):
        staged_df = addresses.ingest_address_files(
            spark, str(tmp_path), tmp_path / "_out", windows_line_ends=line_end != "\n"
        )
    assert (
        rows(staged_df)
        == [
            (
                1,
                2,
                parse_timestamp("2019-01-01 10:00"),
                '4, "B"',
                "Rue\nÉté",
                None,
                "XNA",
                "007",
            )
        ]
        * 2
    )


def test_merges_overlapping_geocoder_batches(spark, odd_db, tmp_path):
    (tmp_path / "in").mkdir()
    for name, condition in {"all": "true", "again": "hash(lookup_id) % 2 = 0"}.items():
        odd_db.sql(f"FROM address_lookups WHERE {condition}").write_parquet(
            f"{tmp_path}/in/{name}.parquet"
        )
    merged_df = addresses.merge_geocode_batches(spark, f"{tmp_path}/in", tmp_path)
    assert_same_table(
        merged_df.toArrow(), odd_db.sql(address_sql.MERGED_LOCATIONS).to_arrow_table()
    )
    assert (
        len(read_export(tmp_path / "geocoded_base_csv"))
        == merged_df.where("found").count()
    )
    assert (
        len(read_export(tmp_path / "still_missing_csv"))
        == merged_df.where("NOT found").count()
    )


def test_stage_is_reused_only_when_complete_and_inputs_match(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)

    def run_stage(num_rows, inputs):
        return workspace.stage("numbers", lambda: spark.range(num_rows), inputs).count()

    assert [
        run_stage(1, "old"),
        run_stage(2, "old"),
        run_stage(3, "new"),
        run_stage(4, "old"),
    ] == [1, 1, 3, 4]
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    assert run_stage(5, "old") == 5


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        workspace.table("numbers").read()
    workspace.publish(spark.range(2), "numbers")
    failing_df = spark.range(9).select(
        F.expr("if(id < 8, id, raise_error('simulated')) AS id")
    )
    with pytest.raises(Exception, match="simulated"):
        workspace.publish(failing_df, "numbers")
    assert rows(workspace.table("numbers").read()) == [(0,), (1,)]
    assert workspace.publish(spark.range(0), "numbers").isEmpty()


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    VersionedTable(spark, tmp_path).replace(spark.range(1))
    table = VersionedTable(spark, tmp_path)
    row_counts = [
        table.replace(spark.range(num_rows)).count() for num_rows in (2, 3, 4, 5)
    ]
    version_dirs = {
        file.relative_to(tmp_path).parts[0] for file in get_modification_times(tmp_path)
    }
    assert (row_counts, version_dirs) == (
        [2, 3, 4, 5],
        {"version=1", "version=4", "version=5"},
    )


def test_scratch_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert Workspace(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
