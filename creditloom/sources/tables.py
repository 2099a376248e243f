"""The lender's raw tables and their declared schemas."""

from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.files import compute_fingerprint

CASE_LABELS = ("fpd10", "fpd30", "fspd30", "fstpd30", "fstqpd30", "fstqpd60", "dpd120")
MATURITY_FLAGS = ("mature_30", "mature_60", "mature_90", "mature_120")

PAYMENT_CHANNELS = ("total", "web", "night", "weekend")
PAYMENT_UNITS = ("amt", "cnt")
PAYMENT_FLOWS = ("sale", "refund")
PAYMENT_WINDOWS = (90, 180, 365)

DEBIT_ATTEMPTS = range(1, 7)

SCHEMAS = {
    "loan_cases": (
        "case_id bigint, client_id bigint, phone string, decision_date date, product string, "
        "decision string, bureau_score int, second_bureau_score int, geo_result string, "
        "lat double, lon double, grid_id bigint, store_id bigint, age int, enquiries int, "
        "credit_amount double, term_months int, down_share double, income double, debt double, "
        "emi double, declared_income string, verified_income string, partner_score_fix double, "
        "risk_score double, challenger_score double, "
        + ", ".join(f"{name} int" for name in CASE_LABELS + MATURITY_FLAGS)
    ),
    "balances": "case_id bigint, balance_date date, dpd int",
    "stores": "store_id bigint, store_name string, lat double, lon double",
    "score_config": (
        "score_name string, target_label string, k int, observation_days int, "
        "performance_days int, sample_cap int, fallback_score double"
    ),
    "retail_lines": (
        "phone string, bill_id string, store_code string, item_code string, quantity double, "
        "amount double, bill_date timestamp_ntz, feed string"
    ),
    "loyalty_activity": (
        "activity_id bigint, phone string, member_id string, activity_date string, "
        "activity_type string, category string, partner string, partner_type string, "
        "activity_value double, points double, partner_score double"
    ),
    "payment_profiles": (
        "case_id bigint, affluence double, engagement double, digital_risk double, "
        "active_months_365 double, first_sale_date string, last_sale_date string, "
        "last_refund_date string, "
        + ", ".join(
            f"{channel}_{unit}_{flow}_{days} double"
            for channel, unit, flow, days in product(
                PAYMENT_CHANNELS, PAYMENT_UNITS, PAYMENT_FLOWS, PAYMENT_WINDOWS
            )
        )
    ),
    "mandates": (
        "case_id bigint, decision_date date, amount double, "
        + ", ".join(
            f"date_{i} string, code_{i} string, reason_{i} string"
            for i in DEBIT_ATTEMPTS
        )
    ),
    "bureau_accounts": (
        "case_id bigint, account_id string, loan_type int, lender string, principal double, "
        "balance double, overdue double, emi double, rate double, tenure int, paid_count int, "
        "pay_frequency string, credit_limit double, cash_limit double, opened_on string, "
        "closed_on string, last_paid_on string, history_start string, history_end string"
    ),
    "bureau_reports": "file_name string, xml_text string",
    "bank_statements": (
        "response_id bigint, source_name string, request_id string, client_id bigint, "
        "part_date string, xml_text string"
    ),
    "address_lookups": (
        "lookup_id bigint, case_id bigint, service string, requested_at timestamp_ntz, "
        "house_number string, street string, locality string, district string, postcode string, "
        "response_body string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_tables_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes whenever any of the given raw tables changes."""
    return compute_fingerprint(spark, *[table_path(data_dir, name) for name in names])


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as settings or fitted parameters.

    Converting via Arrow produces a local relation, whose size is known to the optimizer.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
