"""Streaming jobs for incoming XML documents."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.documents import bureau, statements
from creditloom.sources.workspace import Workspace
from creditloom.streaming.batches import (
    FILES_PER_BATCH,
    View,
    deduplicate_stream,
    maintain_views,
    read_landing_stream,
)


def mask_arriving_reports(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Mask incoming bureau reports and quarantine the invalid ones."""
    reports = read_landing_stream(spark, landing_dir, "bureau_reports", files_per_batch)
    views = [
        View("masked_reports", bureau.masked_rows),
        View("quarantine", bureau.quarantined_rows),
    ]
    rewritten = bureau.rewrite_reports(reports, bureau.MASKING)
    masked, _ = maintain_views(
        rewritten, Workspace(spark, out_dir), views, "append", poll_seconds
    )
    return masked


def flatten_arriving_statements(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate incoming bank statements and append one row per attribute.

    The long format preserves attributes that the vendor adds without notice.
    """
    responses = read_landing_stream(
        spark, landing_dir, "bank_statements", files_per_batch
    )
    deduplicated = deduplicate_stream(
        statements.filter_statement_responses(responses), ["response_id"]
    )
    views = [
        View("statement_attributes", statements.attribute_rows),
        View("rejected_statements", statements.rejected_rows),
    ]
    parsed = statements.parse_statements(deduplicated)
    attributes, _ = maintain_views(
        parsed, Workspace(spark, out_dir), views, "append", poll_seconds
    )
    return attributes
