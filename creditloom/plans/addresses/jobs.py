"""Jobs that build geocoder requests, parse location service responses and ingest address files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.json_values import (
    integer_at,
    extract_array,
    number_at,
    parse_json_variant,
    text_at,
)
from creditloom.operators.relational import deduplicate_by_key
from creditloom.plans.cases import is_located, read_cases
from creditloom.sources.files import LATIN_1, read_csv
from creditloom.sources.tables import SCHEMAS, read_table
from creditloom.sources.workspace import Workspace

ADDRESS_FIELDS = ("house_number", "street", "locality", "district", "postcode")
ADDRESS_FILE_SCHEMA = (
    "lookup_id bigint, case_id bigint, requested_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in ADDRESS_FIELDS)
)
UNKNOWN_FIELD = "XNA"
REQUEST_ORDER = ("requested_at", "lookup_id")


def filter_geocoder_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups sent to the geocoder."""
    return lookups.where(F.col("service") == "geocode")


def with_location(lookups: DataFrame) -> DataFrame:
    """Add the response's `lat`, `lon` and `grid_id` as `location`, null without coordinates."""
    parsed = lookups.withColumn(
        "_answer", parse_json_variant(lookups.sparkSession, "response_body")
    )
    with_coordinates = parsed.withColumns(
        {f"_{axis}": number_at("_answer", f"$.{axis}") for axis in ("lat", "lon")}
    )
    lat, lon = F.col("_lat"), F.col("_lon")
    grid_id = integer_at("_answer", "$.Grid_id")
    location = F.struct(lat.alias("lat"), lon.alias("lon"), grid_id.alias("grid_id"))
    has_coordinates = lat.isNotNull() & lon.isNotNull()
    return with_coordinates.select(
        *lookups.columns, F.when(has_coordinates, location).alias("location")
    )


def get_latest_addresses(lookups: DataFrame) -> DataFrame:
    """Return the address from the latest lookup for each case."""
    addresses = lookups.select("case_id", *REQUEST_ORDER, *ADDRESS_FIELDS)
    return deduplicate_by_key(addresses, ["case_id"], REQUEST_ORDER, last=True).drop(
        *REQUEST_ORDER
    )


def merge_locations(lookups: DataFrame) -> DataFrame:
    """Return one row per case with its distinct lookup count and earliest valid location."""
    valid_response = F.when(
        F.col("location").isNotNull(), F.struct(*REQUEST_ORDER, "location")
    )
    cases = (
        with_location(lookups)
        .groupBy("case_id")
        .agg(
            F.count_distinct("lookup_id").alias("attempts"),
            F.min(valid_response).alias("answer"),
        )
    )
    has_location = F.col("answer").isNotNull().alias("found")
    return cases.select(
        "case_id", "attempts", has_location, "answer.lookup_id", "answer.location.*"
    )


def geocode_request_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write geocoder requests as JSON Lines for applications that have no coordinates yet.

    Unknown address components become empty strings, and a null field is sent as a single space.
    """

    def blank_if_unknown(col_name: str) -> Column:
        return F.when(F.col(col_name) == UNKNOWN_FIELD, "").otherwise(F.col(col_name))

    def space_if_null(text: Column) -> Column:
        return F.coalesce(text, F.lit(" "))

    workspace = Workspace(spark, out_dir)
    separator = F.lit(", ")
    addresses = get_latest_addresses(
        filter_geocoder_lookups(read_table(spark, data_dir, "address_lookups"))
    )
    located_cases = read_cases(spark, data_dir).where(is_located())
    street_address = F.concat(
        blank_if_unknown("house_number"),
        separator,
        blank_if_unknown("street"),
        separator,
        blank_if_unknown("locality"),
    )
    requests = addresses.join(located_cases, "case_id", "left_anti").select(
        "case_id",
        space_if_null(street_address).alias("street_address"),
        space_if_null(blank_if_unknown("district")).alias("city"),
        space_if_null(blank_if_unknown("postcode")).alias("pin_code"),
    )
    request_body = F.struct(
        F.col("street_address").alias("streetAddress"),
        "city",
        F.col("pin_code").alias("pinCode"),
        F.col("case_id").cast("string").alias("referenceId"),
    )
    requests = workspace.save(
        requests.withColumn("request_body", F.to_json(request_body)), "requests"
    )
    requests.select("request_body").write.mode("overwrite").text(
        workspace.target("request_bodies")
    )
    return requests


def merge_geocode_batches(
    spark: SparkSession, batch_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a directory of overlapping Parquet batches of lookups into one location per case.

    Export the geocoded cases and the latest addresses of cases that still have no location.
    """
    workspace = Workspace(spark, out_dir)
    reader = spark.read.schema(SCHEMAS["address_lookups"])
    batches = reader.parquet(
        batch_dir, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    lookups = filter_geocoder_lookups(batches)
    cases = workspace.save(merge_locations(lookups), "case_locations")
    workspace.export(
        cases.where("found").select("case_id", "lat", "lon", "grid_id"), "geocoded_base"
    )
    unresolved_addresses = get_latest_addresses(lookups).join(
        cases.where("NOT found"), "case_id", "left_semi"
    )
    workspace.export(unresolved_addresses, "still_missing")
    return cases


def area_profile_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten stored responses from the area statistics service into one row per indicator.

    A lookup with no indicators or a malformed response produces one row at position -1.
    """
    lookups = read_table(spark, data_dir, "address_lookups").where(
        F.col("service") == "area_profile"
    )
    responses = lookups.select("lookup_id", "case_id", "response_body").distinct()
    entries = responses.withColumn(
        "answer", parse_json_variant(spark, "response_body")
    ).select(
        "lookup_id",
        "case_id",
        text_at("answer", "$.status").alias("status"),
        F.posexplode_outer(extract_array("answer", "$.data")).alias(
            "position", "entry"
        ),
    )
    indicators = entries.select(
        "lookup_id",
        F.coalesce("position", F.lit(-1)).alias("position"),
        "case_id",
        "status",
        text_at("entry", "$.indicator").alias("indicator"),
        number_at("entry", "$.value").alias("indicator_value"),
        text_at("entry", "$.area.level").alias("area_level"),
        text_at("entry", "$.area.name").alias("area_name"),
    )
    return Workspace(spark, out_dir).deliver(indicators, "area_profiles")


def ingest_address_files(
    spark: SparkSession,
    csv_dir: str,
    out_dir: str | None = None,
    *,
    encoding: str = LATIN_1,
    windows_line_ends: bool = False,
) -> DataFrame:
    """Load a batch of address CSV files into a typed table, preserving the text exactly."""
    line_end = "\r\n" if windows_line_ends else "\n"
    addresses = read_csv(
        spark, csv_dir, ADDRESS_FILE_SCHEMA, encoding, line_end=line_end
    )
    return Workspace(spark, out_dir).save(addresses, "addresses")
