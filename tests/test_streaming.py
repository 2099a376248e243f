"""Test that streaming results match batch results across arrival orders, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from creditloom.operators.delinquency import flag_balances
from creditloom.operators.stability import compute_psi
from creditloom.plans.addresses import sql as address_sql
from creditloom.sources.tables import read_table
from creditloom.sources.versions import VersionedTable
from creditloom.streaming import documents, drift, upserts
from creditloom.streaming.batches import BatchTable, UpsertTable
from tests.support import assert_same_table, day, parse_timestamp, rows, write_rows


def crash_after_second_batch(write):
    def write_and_crash(self, batch_df, batch_id):
        write(self, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("simulated crash")

    return write_and_crash


def make_geocoder_response(case_id, lat, at="2019-01-02"):
    """Build a synthetic geocoder response record."""
    body = f'{{"lat": {lat}, "lon": 0}}'
    lookup = {
        "lookup_id": 1000 * case_id + lat,
        "case_id": case_id,
        "service": "geocode",
    }
    return lookup | {"requested_at": parse_timestamp(at), "response_body": body}


@pytest.fixture
def with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, crashing and restarting after the second write."""

    def run(job, table_name, *extra_args):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        source = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        for file_index in range(3):
            pq.write_table(
                source.take(np.arange(file_index, len(source), 3)),
                landing_dir / f"{file_index}.parquet",
            )
        job_args = (spark, str(landing_dir), *extra_args, tmp_path / "out")
        with monkeypatch.context() as patch:
            for sink_class in (BatchTable, UpsertTable):
                patch.setattr(
                    sink_class, "write", crash_after_second_batch(sink_class.write)
                )
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job(*job_args, files_per_batch=1)
        return job(*job_args, files_per_batch=1)

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Write a new file to the landing directory and run a job incrementally."""

    def run(job, table_name, *records):
        landing_dir = tmp_path / "landing"
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            table_name,
            records,
        )
        return job(spark, str(landing_dir), tmp_path / "out")

    return run


def test_alerts_match_batch_flags(spark, odd_dir, with_a_crash):
    expected = flag_balances(read_table(spark, odd_dir, "balances")).where(
        "newly_late + no_payment > 0"
    )
    assert rows(with_a_crash(upserts.track_delinquency_alerts, "balances")) == rows(
        expected
    )


def test_locations_use_earliest_valid_response(odd_db, with_a_crash):
    actual = with_a_crash(upserts.track_case_locations, "address_lookups")
    assert_same_table(
        actual.toArrow(), odd_db.sql(address_sql.EARLIEST_LOCATIONS).to_arrow_table()
    )


def test_monthly_drift_matches_batch_psi(spark, odd_dir, with_a_crash):
    psi_by_month = dict(
        rows(
            with_a_crash(drift.track_score_drift, "loan_cases", odd_dir), "month", "psi"
        )
    )
    cases_df = read_table(spark, odd_dir, "loan_cases")
    latest_month_df = cases_df.where(F.col("decision_date") >= max(psi_by_month))
    expected = compute_psi(
        cases_df.where("year(decision_date) = 2018"), latest_month_df, "risk_score"
    ).first()
    assert min(psi_by_month) == day("2019-01-01")
    assert psi_by_month[max(psi_by_month)] == pytest.approx(expected.psi)


def test_late_arriving_balance_retracts_alert(deliver):
    def ingest_balances(*balances):
        records = [
            {"case_id": 1, "balance_date": day(date), "dpd": dpd}
            for date, dpd in balances
        ]
        return rows(
            deliver(upserts.track_delinquency_alerts, "balances", *records).drop(
                "case_id"
            )
        )

    assert ingest_balances(("2019-01-31", 0), ("2019-03-31", 30)) == [
        (day("2019-03-31"), 30, 0, 1, 1)
    ]
    assert ingest_balances(("2019-02-28", None), ("2019-03-31", 30)) == []


def test_bill_totals_ignore_duplicate_lines(deliver):
    # The phone number is synthetic.
    line = {
        "phone": "1000000001",
        "bill_id": "B",
        "store_code": "S",
        "item_code": "I",
        "feed": "a",
    }
    line |= {"amount": 5.0, "quantity": 0.0, "bill_date": parse_timestamp("2019-01-02")}

    def ingest_lines(*lines):
        bills_df = deliver(upserts.track_bill_totals, "retail_lines", *lines)
        return rows(bills_df, "lines", "items", "amount", "bill_date", "free_item")

    assert ingest_lines(line, line | {"bill_id": None}) == [
        (1, 1, 5.0, parse_timestamp("2019-01-02"), 0)
    ]
    duplicate_line = line | {"phone": " +001000000001", "feed": "b", "quantity": -0.0}
    late_line = line | {"amount": 0.0, "bill_date": parse_timestamp("2016-01-01")}
    null_item_line = line | {"item_code": None, "amount": float("nan")}
    assert ingest_lines(duplicate_line, late_line, null_item_line) == [
        (3, 1, 5.0, parse_timestamp("2019-01-02"), 1)
    ]


def test_arbitrary_statement_attributes_are_written_exactly_once(
    spark, deliver, tmp_path
):
    xml_text = """<A><Account x:new=" 1"/><Account b="2"/>
        <MonthwiseDetails><M/><N c="NA"/></MonthwiseDetails></A>"""
    valid = {
        "response_id": 1,
        "request_id": "STATEMENT",
        "part_date": "20000101",
        "xml_text": xml_text,
    }
    malformed = valid | {"response_id": 2, "xml_text": "<A>"}
    for _ in range(2):
        attributes_df = deliver(
            documents.flatten_arriving_statements,
            "bank_statements",
            valid,
            valid,
            malformed,
        )
    assert rows(attributes_df) == [
        (1, "Account", 0, "x:new", " 1"),
        (1, "MonthwiseDetails", 1, "c", None),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_statements"), "xml_text"
    ) == [("<A>",)]


def test_empty_landing_dir_returns_empty_table(spark, tmp_path):
    assert upserts.track_case_locations(spark, str(tmp_path)).isEmpty()


def test_mid_batch_failure_preserves_last_committed_version(
    spark, deliver, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("simulated crash")

    def ingest_responses(*records):
        return rows(
            deliver(upserts.track_case_locations, "address_lookups", *records), "lat"
        )

    ingest_responses(make_geocoder_response(1, 10), make_geocoder_response(2, 20))
    with monkeypatch.context() as patch:
        patch.setattr("creditloom.sources.files.write_bytes", fail)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            ingest_responses(
                make_geocoder_response(1, 11, at="2019-01-01"),
                make_geocoder_response(3, 30),
            )
    output_table = VersionedTable(spark, tmp_path / "out" / "case_locations")
    assert rows(output_table.read(), "lat") == [(10,), (20,)]
    assert ingest_responses() == [(11,), (20,), (30,)]


def test_single_row_upsert_rewrites_one_bucket(deliver):
    def ingest_responses(*records):
        locations_df = deliver(
            upserts.track_case_locations, "address_lookups", *records
        )
        return locations_df.count(), set(locations_df.inputFiles())

    old_count, old_files = ingest_responses(
        *[make_geocoder_response(case_id, 1) for case_id in range(200)]
    )
    new_count, new_files = ingest_responses(
        make_geocoder_response(7, 2, at="2019-01-01")
    )
    assert (
        old_count,
        new_count,
        len(old_files),
        len(new_files),
        len(new_files - old_files),
    ) == (200, 200, 8, 8, 1)


def test_polling_stream_publishes_each_batch_while_running(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_table = VersionedTable(spark, tmp_path / "case_locations")
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            upserts.track_case_locations,
            spark,
            str(landing_dir),
            tmp_path,
            poll_seconds=1,
        )
        try:
            for case_id in (1, 2):
                write_rows(
                    tmp_path / "next.parquet",
                    "address_lookups",
                    [make_geocoder_response(case_id, 1)],
                )
                (tmp_path / "next.parquet").rename(landing_dir / f"{case_id}.parquet")
                deadline = time.monotonic() + 120
                while not output_table.marks() or output_table.read().count() < case_id:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert future.result().count() == 2


def test_bill_lines_are_deduplicated_without_state_store(deliver, tmp_path):
    # The phone number is synthetic.
    line = {
        "phone": "1000000001",
        "store_code": "S",
        "bill_date": parse_timestamp("2019-01-02"),
    }
    lines = [
        line | {"bill_id": str(bill_id), "amount": 1.0, "feed": "a"}
        for bill_id in range(100)
    ]
    old_files = set(
        deliver(upserts.track_bill_totals, "retail_lines", *lines).inputFiles()
    )
    bills_df = deliver(
        upserts.track_bill_totals, "retail_lines", lines[0], lines[0] | {"amount": 2.0}
    )
    assert rows(bills_df, "lines", "amount") == [(1, 1.0)] * 99 + [(2, 3.0)]
    assert len(set(bills_df.inputFiles()) - old_files) == 1
    assert not list((tmp_path / "out" / "progress").glob("*/state"))
