"""Strict parsing and lenient field extraction for stored JSON responses.

Responses are parsed as VARIANT rather than as a struct, so a type mismatch affects only that
field and numbers can be distinguished from strings.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import ColumnOrName, finite_or_null

DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_json_variant(spark: SparkSession, text: ColumnOrName) -> Column:
    """Parse text as a VARIANT, returning null unless it is exactly one well-formed JSON value.

    Duplicate keys resolve to the last value. Spark supports this only through a session config,
    which this function enables as a side effect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content, so wrap the input in an array ending in a sentinel.
    # Trailing non-whitespace then either breaks the syntax or shifts the sentinel. Using the
    # input's own hash as the sentinel prevents the input from spoofing it.
    sentinel = F.sha2(text, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == sentinel
    return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", "variant"))


def text_at(document: ColumnOrName, path: str) -> Column:
    """Return the string at `path`, or null if the key is missing or the value is not a string."""
    return F.when(
        _get_variant_type(document, path) == "STRING", _extract_string(document, path)
    )


def number_at(document: ColumnOrName, path: str) -> Column:
    """Return the finite number or numeric string at `path` as a double, otherwise null."""
    text = _extract_string(document, path)
    return F.when(
        text.rlike(DECIMAL_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def integer_at(document: ColumnOrName, path: str) -> Column:
    """Return the integer or digit-only string at `path` as a bigint, otherwise null."""
    dtype = _get_variant_type(document, path)
    text = _extract_string(document, path)
    is_integer = (dtype == "BIGINT") | ((dtype == "STRING") & text.rlike(r"\A[0-9]+\z"))
    return F.when(is_integer, text.try_cast("bigint"))


def extract_array(document: ColumnOrName, path: str) -> Column:
    """Return the array at `path`, or null if the key is missing or the value is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def _extract_string(document: ColumnOrName, path: str) -> Column:
    return F.try_variant_get(document, path, "string")


def _get_variant_type(document: ColumnOrName, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))
