"""Helpers for building inputs and comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.tables import SCHEMAS

# The columns that are never null, and the tables that can contain duplicate rows.
NON_NULL_COLUMNS = {
    "loan_cases": ("case_id", "client_id", "decision_date"),
    "balances": ("case_id", "balance_date"),
    "stores": ("store_id",),
    "retail_lines": ("feed",),
    "loyalty_activity": ("activity_id",),
    "payment_profiles": ("case_id",),
    "mandates": ("case_id", "decision_date"),
    "bureau_accounts": ("case_id", "account_id"),
    "bureau_reports": ("file_name",),
    "bank_statements": ("response_id", "part_date"),
    "address_lookups": ("lookup_id", "case_id", "service", "requested_at"),
}
TABLES_WITH_DUPLICATES = (
    "balances",
    "retail_lines",
    "loyalty_activity",
    "bureau_accounts",
    "bank_statements",
    "address_lookups",
)

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def write_rows(path: Path, table_name: str, records: Iterable[Mapping]) -> None:
    """Write a Parquet file with a raw table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to a data directory; tables that are not provided are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_dirty_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy a data directory with shuffled and duplicate rows, extra nulls and non-finite values."""
    rng = np.random.default_rng(0)

    def inject_invalid_values(column: pa.ChunkedArray) -> pa.ChunkedArray:
        invalid_values = (
            [None, math.nan, math.inf, -math.inf]
            if column.type == pa.float64()
            else [None]
        )
        for value in invalid_values:
            mask = rng.random(len(column)) < 0.02 / len(invalid_values)
            column = pc.if_else(mask, pa.scalar(value, column.type), column)
        return column

    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        table = (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .combine_chunks()
        )
        protected_columns = NON_NULL_COLUMNS.get(name, table.column_names)
        table = pa.table(
            {
                c: (
                    table[c]
                    if c in protected_columns
                    else inject_invalid_values(table[c])
                )
                for c in table.column_names
            }
        )
        indices = np.arange(len(table))
        if name in TABLES_WITH_DUPLICATES:
            indices = np.r_[indices, rng.choice(indices, len(indices) // 20)]
        pq.write_table(
            table.take(rng.permutation(indices)), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def copy_with_overrides(source_dir: str, target_dir: Path, **queries: str) -> str:
    """Copy a data directory, replacing some tables with the results of SQL over the originals."""
    target_dir.mkdir(parents=True, exist_ok=True)
    with connect_duckdb(source_dir) as connection:
        for name in SCHEMAS:
            connection.sql(queries.get(name, f"FROM {name}")).write_parquet(
                f"{target_dir}/{name}.parquet"
            )
    return str(target_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    records = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_export(directory: Path) -> pd.DataFrame:
    """Read all CSV files under a directory without using Spark."""
    parts = [
        pd.read_csv(file, float_precision="round_trip")
        for file in sorted(directory.rglob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def get_modification_times(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    mtimes = {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}
    assert mtimes
    return mtimes


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=1e-9, atol=1e-9
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


def pairwise_gini(labels, scores) -> float:
    """Compute the Gini coefficient by comparing every bad case with every good case."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on `df`, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
