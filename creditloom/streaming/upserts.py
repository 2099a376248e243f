"""Streaming upserts of alerts, bill totals and locations that handle late and duplicate rows.

Each micro-batch is merged into a published table and is visible to readers once it completes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.delinquency import build_delinquency_flags
from creditloom.plans.addresses.jobs import (
    REQUEST_ORDER,
    filter_geocoder_lookups,
    with_location,
)
from creditloom.plans.retail.features import bill_totals, clean_lines
from creditloom.sources.workspace import Workspace
from creditloom.streaming.batches import (
    FILES_PER_BATCH,
    BatchTable,
    View,
    maintain_views,
    read_landing_stream,
)

BILL_KEY = ("phone", "bill_id", "store_code")


def track_delinquency_alerts(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert newly-late and no-payment alerts from the stream of month-end balances.

    A late-arriving balance changes the next month's `previous_dpd`. The state therefore holds each
    loan's balances, at most one per date, and every update replaces all alerts for that loan.
    """
    balances_df = read_landing_stream(spark, landing_dir, "balances", files_per_batch)
    history = F.sort_array(F.collect_set(F.struct("balance_date", "dpd"))).alias(
        "history"
    )

    def add_delinquency_flags(balance, index):
        previous_dpd = F.get("history", index - 1)["dpd"]
        flags = build_delinquency_flags(balance["dpd"], previous_dpd)
        for name, value in {"previous_dpd": previous_dpd, **flags}.items():
            balance = balance.withField(name, value)
        return balance

    def build_alerts(loans_df: DataFrame) -> DataFrame:
        flagged_months = F.transform("history", add_delinquency_flags)
        alerts = F.filter(
            flagged_months, lambda month: month["newly_late"] + month["no_payment"] > 0
        )
        return loans_df.select("case_id", alerts.alias("alerts"))

    workspace = Workspace(spark, out_dir)
    loans_df = balances_df.groupBy("case_id").agg(history)
    (alerts_df,) = maintain_views(
        loans_df,
        workspace,
        [View("alerts", build_alerts, ["case_id"])],
        "update",
        poll_seconds,
    )
    return alerts_df.select("case_id", F.inline("alerts"))


def track_bill_totals(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert bill totals from the stream of retail lines, deduplicating resent lines.

    Lines can arrive arbitrarily late, so all are retained. They are stored in a side table rather
    than in streaming state on the executors. Each micro-batch recomputes the affected bills.
    """
    lines_df = clean_lines(
        read_landing_stream(spark, landing_dir, "retail_lines", files_per_batch)
    )
    workspace = Workspace(spark, out_dir)
    lines_df = lines_df.dropna(subset=[*BILL_KEY, "bill_date"])
    lines_table = BatchTable(workspace, "bill_lines", lines_df.schema)

    def recompute_affected_bills(batch_df: DataFrame) -> DataFrame:
        bills_df = (
            lines_table.read()
            .distinct()
            .groupBy(*BILL_KEY)
            .agg(
                F.count("*").alias("lines"),
                F.count_distinct("item_code").alias("items"),
                *[total.alias(name) for name, total in bill_totals().items()],
            )
        )
        return bills_df.join(
            batch_df.select(*BILL_KEY).distinct(), list(BILL_KEY), "semi"
        )

    views = [View(lines_table.name), View("bills", recompute_affected_bills, BILL_KEY)]
    return maintain_views(lines_df, workspace, views, "append", poll_seconds)[1]


def track_case_locations(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each application's earliest usable geocoder response, regardless of arrival order.

    Unusable responses are quarantined in a side table and never update a location.
    """
    lookups_df = filter_geocoder_lookups(
        read_landing_stream(spark, landing_dir, "address_lookups", files_per_batch)
    )
    is_unusable = F.col("location").isNull()
    # Group usable responses by case to pick the earliest; each unusable one gets its own group.
    failed_lookup_id = F.when(is_unusable, F.col("lookup_id")).alias("failure")
    failed_body = F.when(is_unusable, F.col("response_body")).alias("response_body")
    responses_df = (
        with_location(lookups_df)
        .groupBy("case_id", failed_lookup_id)
        .agg(F.min(F.struct(*REQUEST_ORDER, "location", failed_body)).alias("answer"))
        .select("case_id", "answer.*")
    )

    def select_locations(df: DataFrame) -> DataFrame:
        return df.where(~is_unusable).select(
            "case_id", "lookup_id", "requested_at", "location.*"
        )

    def select_unusable_responses(df: DataFrame) -> DataFrame:
        return df.where(is_unusable).drop("location")

    views = [
        View("case_locations", select_locations, ["case_id"]),
        View("unusable_responses", select_unusable_responses, ["lookup_id"]),
    ]
    return maintain_views(
        responses_df, Workspace(spark, out_dir), views, "update", poll_seconds
    )[0]
