"""Parse bank statement analyses, which the vendor sends as XML with all data in attributes."""

from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.relational import ensure_parallelism
from creditloom.operators.xml_documents import read_xml, rejection_reason
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import read_table
from creditloom.sources.workspace import Workspace

# Maps the vendor's XML element and attribute names to output columns.
SECTION_COLUMNS = {
    "CustomerInfo": {
        "name": "customer_name",
        "mobile": "customer_mobile",
        "email": "customer_email",
    },
    "SummaryInfo": {
        "bankName": "bank_name",
        "totalIncome": "total_income",
        "totalExpense": "total_expense",
    },
    "Account": {"accountNumber": "account_number", "accountType": "account_type"},
}
MONTHS_SECTION = "MonthwiseDetails"
MONTH_COLUMNS = {
    "month": "month",
    "income": "income",
    "expense": "expense",
    "expenseRatio": "expense_ratio",
    "avgBalance": "avg_balance",
    "salary": "salary",
    "bounces": "bounces",
}
MISSING_VALUES = ("", "NA", "inf", "Inf")
MONTHS_SHOWN = 6
FIRST_PART_DATE = "20200623"
RESPONSE_COLUMNS = ("response_id", "client_id", "part_date")


def filter_statement_responses(responses: DataFrame) -> DataFrame:
    """Return the vendor's responses to statement requests."""
    return responses.where(F.col("request_id") == "STATEMENT").select(
        *RESPONSE_COLUMNS, "xml_text"
    )


def parse_statements(responses: DataFrame) -> DataFrame:
    """Parse `xml_text` into `sections`, a map from section name to its elements' attributes.

    `xml_text` is retained only for responses that fail to parse, which have null `sections`.
    """
    sections = read_xml(
        "xml_text", _extract_sections, "map<string, array<map<string, string>>>"
    )
    unparsed_xml = F.when(F.col("sections").isNull(), F.col("xml_text"))
    return responses.withColumn("sections", sections).withColumn(
        "xml_text", unparsed_xml
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return responses that failed to parse, with the rejection reason and raw XML."""
    return parsed.where(F.col("sections").isNull()).select(
        *RESPONSE_COLUMNS,
        rejection_reason("xml_text").alias("reason"),
        F.coalesce(F.length("xml_text"), F.lit(0)).alias("characters"),
        "xml_text",
    )


def flatten_statements(parsed: DataFrame) -> DataFrame:
    """Flatten each parsed response into one row. Missing values do not shift month positions."""

    def get_attribute(section: str, position: int, attribute: str) -> Column:
        return _null_if_missing(F.get(F.col("sections")[section], position)[attribute])

    return parsed.where(F.col("sections").isNotNull()).select(
        *RESPONSE_COLUMNS,
        *[
            get_attribute(section, 0, attribute).alias(column)
            for section, columns in SECTION_COLUMNS.items()
            for attribute, column in columns.items()
        ],
        *[
            get_attribute(MONTHS_SECTION, position, attribute).alias(
                f"{column}_{position}"
            )
            for attribute, column in MONTH_COLUMNS.items()
            for position in range(MONTHS_SHOWN)
        ],
    )


def attribute_rows(parsed: DataFrame) -> DataFrame:
    """Explode `sections` into one row per element and attribute, including unmapped attributes."""
    return (
        parsed.select("response_id", F.explode("sections").alias("section", "elements"))
        .select(
            "response_id",
            "section",
            F.posexplode("elements").alias("position", "element"),
        )
        .select(
            "response_id",
            "section",
            "position",
            F.explode("element").alias("attribute", "text"),
        )
        .withColumn("attribute_value", _null_if_missing(F.col("text")))
        .drop("text")
    )


def statement_flatten(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_part_date: str = FIRST_PART_DATE,
) -> DataFrame:
    """Flatten each bank statement into one wide row with columns for its first six months.

    Unparseable responses go to a reject table. Rows are deduplicated after parsing to avoid
    shuffling the raw documents.
    """
    workspace = Workspace(spark, out_dir)
    parsed = checkpoint(
        parse_statements(_read_responses_since(spark, data_dir, first_part_date))
    )
    workspace.save(rejected_rows(parsed).distinct(), "rejected_statements")
    return workspace.deliver(flatten_statements(parsed).distinct(), "statements")


def statement_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_part_date: str = FIRST_PART_DATE,
) -> DataFrame:
    """Quarantine empty or malformed statement responses so they can be requested again."""
    responses = _read_responses_since(spark, data_dir, first_part_date)
    parsed = responses.withColumn("sections", read_xml("xml_text", len, "int"))
    rejects = Workspace(spark, out_dir).save(
        rejected_rows(parsed).distinct(), "rejected_statements"
    )
    return rejects.drop("xml_text")


def _read_responses_since(
    spark: SparkSession, data_dir: str, first_part_date: str
) -> DataFrame:
    responses = filter_statement_responses(
        read_table(spark, data_dir, "bank_statements")
    )
    return ensure_parallelism(responses.where(F.col("part_date") >= first_part_date))


def _extract_sections(root: Element) -> list[tuple[str, list]]:
    elements_by_tag = {tag: root.findall(tag)[:1] for tag in SECTION_COLUMNS}
    elements_by_tag[MONTHS_SECTION] = [
        month for section in root.findall(MONTHS_SECTION) for month in section
    ]
    return [
        (tag, [element.items() for element in elements])
        for tag, elements in elements_by_tag.items()
    ]


def _null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_VALUES), text)
