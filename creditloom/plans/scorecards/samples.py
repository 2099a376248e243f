"""Samples, splits and folds for model development. Results are deterministic for a given seed."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import truncate_to_month
from creditloom.operators.discrimination import compute_bad_rates
from creditloom.operators.relational import union_all
from creditloom.operators.sampling import (
    Shuffle,
    assign_folds,
    flag_samples,
    assign_holdout_split,
)
from creditloom.plans.cases import OUT_OF_TIME_START, SEED, filter_matured, read_cases
from creditloom.plans.geo.extracts import RUN_DATE, build_delinquency_panel
from creditloom.sources.scratch import checkpoint
from creditloom.sources.workspace import Workspace


def fixed_size_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    large: int = 100_000,
    small: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Draw two fixed-size simple random samples of applications and return membership flags."""
    sizes = {"in_large": large, "in_small": small}
    cases = read_cases(spark, data_dir)
    flagged = flag_samples(cases, sizes, Shuffle.seeded(["case_id"], seed))
    _save_samples(flagged, sizes, cases.columns, Workspace(spark, out_dir))
    return flagged.select("case_id", *sizes)


def balanced_class_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cap: int = 200_000,
    seed: int = SEED,
) -> DataFrame:
    """Draw a class-balanced sample of at most `cap` loans per class and return membership flags."""
    cases = filter_matured(read_cases(spark, data_dir))
    total, bads, _ = compute_bad_rates(cases, "label").first()
    sizes = {"sampled": min(cap, bads, total - bads)}
    flagged = flag_samples(cases, sizes, Shuffle.seeded(["case_id"], seed), ["label"])
    sample = flagged.where("sampled").select(*cases.columns)
    Workspace(spark, out_dir).save(sample, "balanced_sample")
    return flagged.select("case_id", "label", "sampled")


def panel_stratum_cap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    large: int = 300_000,
    small: int = 100,
    seed: int = SEED,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Downsample the delinquency panel by month and flags, keeping small strata in full."""
    sizes = {"in_large": large, "in_small": small}
    key_cols = ["case_id", "balance_date"]
    flag_cols = ["newly_late", "no_payment"]
    panel = checkpoint(build_delinquency_panel(spark, data_dir, run_date))
    monthly = panel.withColumn("month", truncate_to_month("balance_date"))
    flagged = flag_samples(
        monthly, sizes, Shuffle.seeded(key_cols, seed), ["month", *flag_cols]
    )
    _save_samples(flagged, sizes, panel.columns, Workspace(spark, out_dir))
    return flagged.select(
        *key_cols, *flag_cols, F.col("group_rows").alias("stratum_rows"), *sizes
    )


def split_and_fold_assignment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_from: dt.date = OUT_OF_TIME_START,
    valid_share: float = 0.2,
    folds: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Assign each matured loan to the out-of-time test set, validation set or a training fold.

    The validation split is stratified by month, and the folds are stratified by label.
    """
    workspace = Workspace(spark, out_dir)
    cases = filter_matured(read_cases(spark, data_dir)).select(
        "case_id",
        "label",
        truncate_to_month("decision_date").alias("month"),
        (F.col("decision_date") >= test_from).alias("out_of_time"),
    )
    split_shuffle, fold_shuffle = (
        Shuffle.seeded(["case_id"], s) for s in (seed, f"fold {seed}")
    )
    in_time = cases.where("NOT out_of_time")
    in_time = checkpoint(
        assign_holdout_split(in_time, valid_share, split_shuffle, ["month"], "valid")
    )
    splits = [
        assign_folds(
            in_time.where(F.col("split") == "train"), folds, fold_shuffle, ["label"]
        ),
        in_time.where(F.col("split") == "valid"),
        cases.where("out_of_time").withColumn("split", F.lit("test")),
    ]
    assignment = workspace.save(union_all(splits), "assignment")
    workspace.report(compute_bad_rates(assignment, "label", ["split"]), "split_summary")
    return assignment


def _save_samples(
    flagged: DataFrame,
    sizes: Mapping[str, int],
    columns: list[str],
    workspace: Workspace,
) -> None:
    for flag in sizes:
        workspace.save(
            flagged.where(flag).select(*columns), f"{flag.removeprefix('in_')}_sample"
        )
