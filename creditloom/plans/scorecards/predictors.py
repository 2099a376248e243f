"""Feature selection, binning and segmentation jobs for scorecard development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.models import selection
from creditloom.models.boosting import training_table
from creditloom.models.segments import fit_rules, assign_leaf
from creditloom.models.shared_fits import ModelSpec, fit_models
from creditloom.models.woe import bin_numeric_features, with_numeric_woe
from creditloom.operators.cleaning import drop_invalid
from creditloom.operators.discrimination import (
    compute_bad_rates,
    gini_by_score,
    has_both_classes,
)
from creditloom.operators.profiling import profile_columns
from creditloom.operators.relational import join_features
from creditloom.operators.sampling import Shuffle, assign_folds, balance_classes
from creditloom.plans.cases import SEED, filter_labelled, filter_matured, read_cases
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_local_table
from creditloom.sources.workspace import Workspace

PREDICTORS = (
    "risk_score",
    "challenger_score",
    "bureau_score",
    "second_bureau_score",
    "age",
    "enquiries",
    "credit_amount",
    "down_share",
    "debt",
    "emi",
)
BINNED_PREDICTORS = ("risk_score", "bureau_score", "age", "enquiries", "income", "debt")
WARNING_PREDICTORS = (*PREDICTORS, "term_months", "income")
FOLDS = 3
REGULARIZATION_STRENGTHS = [10 ** (-2.7 + 5 * step / 19) for step in range(20)]


def numeric_woe_binning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_groups: int = 5,
    min_share: float = 0.05,
) -> DataFrame:
    """Bin numeric predictors by risk and compute the weight of evidence (WoE) of each bin."""
    workspace = Workspace(spark, out_dir)
    cases = read_cases(spark, data_dir)
    bins = bin_numeric_features(
        filter_matured(cases), BINNED_PREDICTORS, "label", max_groups, min_share
    )
    bins = workspace.save(bins, "grouping")
    features_df = cases.select("case_id", *BINNED_PREDICTORS)
    workspace.save(
        with_numeric_woe(features_df, bins, BINNED_PREDICTORS), "cases_with_woe"
    )
    return bins


def stepwise_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_gain: float = 0.05,
    max_loss: float = 0.025,
    max_correlation: float | None = None,
) -> DataFrame:
    """Run stepwise feature selection for a logistic scorecard using cross-validated Gini.

    `min_gain` and `max_loss` are in Gini points. Returns one row per feature added or removed.
    """
    changes, selected = selection.select_stepwise(
        _build_cv_table(spark, data_dir),
        PREDICTORS,
        "label",
        FOLDS,
        min_gain,
        max_loss,
        max_correlation,
    )
    _report_predictors(Workspace(spark, out_dir), selected)
    steps = [(step, *change) for step, change in enumerate(changes, 1)]
    return create_local_table(
        spark, steps, "step int, action string, feature string, power double"
    )


def l1_penalty_path(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the L1 regularization path of the standardized coefficients.

    Predictors with nonzero coefficients at the best cross-validated step are saved as selected.
    """
    cv_df = _build_cv_table(spark, data_dir)
    rows = []
    selected = []
    if has_both_classes(cv_df, "label"):
        models = fit_models(
            cv_df,
            "label",
            [ModelSpec(PREDICTORS, 1 / c) for c in REGULARIZATION_STRENGTHS],
        )
        ginis = selection.compute_scorecard_ginis(
            cv_df, "label", models, [range(1, FOLDS + 1)] * len(models)
        )
        rows = [
            (step, term, c, coefficient, ginis[step])
            for step, c in enumerate(REGULARIZATION_STRENGTHS)
            for term, coefficient in models[step].terms().items()
        ]
        best_c = selection.tune_l1_strength(
            cv_df, PREDICTORS, "label", REGULARIZATION_STRENGTHS, FOLDS
        )
        selected = [
            name
            for name, weight in models[
                REGULARIZATION_STRENGTHS.index(best_c)
            ].weights.items()
            if weight
        ]
    _report_predictors(Workspace(spark, out_dir), selected)
    return create_local_table(
        spark, rows, "step int, term string, c double, coefficient double, gini double"
    )


def predictor_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = 0.25,
) -> DataFrame:
    """Cluster correlated predictors and select the one with the top absolute Gini per cluster."""
    cases = _read_complete_cases(spark, data_dir)
    clusters = selection.cluster_features(
        selection.compute_abs_correlations(cases, PREDICTORS), threshold
    )
    ginis = dict(
        gini_by_score(cases, "label", PREDICTORS).select("score_name", "gini").collect()
    )

    def get_best_predictor(cluster: str) -> str:
        members = sorted(name for name in clusters if clusters[name] == cluster)
        return max(members, key=lambda name: round(abs(ginis.get(name) or 0), 12))

    rows = [
        (name, cluster, ginis.get(name), name == get_best_predictor(cluster))
        for name, cluster in clusters.items()
    ]
    clusters_df = create_local_table(
        spark, rows, "feature string, cluster string, gini double, selected boolean"
    )
    return Workspace(spark, out_dir).deliver(
        clusters_df.coalesce(1), "predictor_clusters"
    )


def early_warning_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = 2018,
    depth: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Derive interpretable rules that segment one year's borrowers by severe delinquency risk.

    Fits a decision tree on a class-balanced sample, then evaluates each rule on all borrowers.
    """
    workspace = Workspace(spark, out_dir)
    cases = filter_labelled(
        read_cases(spark, data_dir).where(F.year("decision_date") == year), "dpd120"
    )
    cases = drop_invalid(cases, WARNING_PREDICTORS).select(
        "case_id", "label", *WARNING_PREDICTORS
    )
    sample = workspace.save(
        balance_classes(cases, "label", Shuffle.seeded(["case_id"], seed)), "sample"
    )
    workspace.save(profile_columns(sample.drop("case_id")), "sample_summary")

    rules = fit_rules(
        training_table(sample, "case_id"), WARNING_PREDICTORS, "label", depth, seed
    )
    population_rates, sample_rates = (
        compute_bad_rates(df.withColumn("leaf", assign_leaf(rules)), "label", ["leaf"])
        for df in (cases, sample)
    )
    counts = [
        population_rates.select("leaf", "cases", "bads"),
        sample_rates.selectExpr(
            "leaf", "cases - bads AS sample_goods", "bads AS sample_bads"
        ),
    ]
    leaves = create_local_table(
        spark, enumerate(map(str, rules), 1), "leaf int, rule string"
    )
    return workspace.report(join_features(leaves, counts, "leaf").fillna(0), "rules")


def _read_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = drop_invalid(filter_matured(read_cases(spark, data_dir)), PREDICTORS)
    return cases.select("case_id", "label", *PREDICTORS)


def _build_cv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = selection.standardize(_read_complete_cases(spark, data_dir), PREDICTORS)
    shuffle = Shuffle.by_digest(F.md5(F.col("case_id").cast("string")))
    return checkpoint(assign_folds(cases, FOLDS, shuffle, ["label"]).drop("case_id"))


def _report_predictors(workspace: Workspace, names: list[str]) -> None:
    predictors_df = create_local_table(
        workspace.spark, [(name,) for name in names], "feature string"
    )
    workspace.report(predictors_df.coalesce(1), "selected_predictors")
