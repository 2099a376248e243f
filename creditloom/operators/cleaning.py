"""Column selection and handling of missing or invalid values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from creditloom.functions.numbers import finite_or_null, is_finite
from creditloom.operators.relational import all_of

MAX_MISSING_PERCENT = 95


def find_columns(
    df: DataFrame, suffix: str = "", of_type: type | tuple[type, ...] = DataType
) -> list[str]:
    """Return the names of the columns with the given suffix and data type."""
    return [
        field.name
        for field in df.schema
        if field.name.endswith(suffix) and isinstance(field.dataType, of_type)
    ]


def nullify_invalid(df: DataFrame, sentinels: Sequence[float] = ()) -> DataFrame:
    """Replace NaN, infinities and missing-value sentinels with null in floating-point columns."""
    float_columns = find_columns(df, of_type=(DoubleType, FloatType))
    return df.withColumns(
        {name: finite_or_null(name, sentinels) for name in float_columns}
    )


def drop_invalid(
    df: DataFrame, columns: Sequence[str], zero: bool = False
) -> DataFrame:
    """Keep rows where all `columns` are finite and, if `zero` is set, non-zero."""
    valid_df = df.where(all_of(is_finite(name) for name in columns))
    return (
        valid_df.where(all_of(F.col(name) != 0 for name in columns))
        if zero
        else valid_df
    )


def meets_min_fill_rate(non_null_count: Column, row_count: Column) -> Column:
    """Return whether at most `MAX_MISSING_PERCENT` percent of the values are missing."""
    return 100 * (row_count - non_null_count) <= MAX_MISSING_PERCENT * row_count


def drop_sparse_columns(df: DataFrame) -> DataFrame:
    """Drop the columns of a numeric DataFrame whose missing rate exceeds `MAX_MISSING_PERCENT`."""
    values_sql = ", ".join(f"double(`{name}`)" for name in df.columns)
    exploded_df = df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
    is_dense = meets_min_fill_rate(
        F.count(finite_or_null("value")), F.count("*")
    ).alias("dense")
    sparse_columns = (
        exploded_df.groupBy("position").agg(is_dense).where("NOT dense").collect()
    )
    return df.drop(*[df.columns[row.position] for row in sparse_columns])


def require_numeric(df: DataFrame) -> None:
    """Raise `ValueError` if the model input contains non-numeric columns."""
    numeric_columns = find_columns(df, of_type=NumericType)
    non_numeric_columns = [name for name in df.columns if name not in numeric_columns]
    if non_numeric_columns:
        raise ValueError(f"Features must be numeric: {', '.join(non_numeric_columns)}")
