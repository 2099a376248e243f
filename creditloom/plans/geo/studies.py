"""Location risk score studies: weighting, hyperparameter tuning, backtesting and uplift."""

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import month_range
from creditloom.functions.numbers import is_finite
from creditloom.models.scorecard import (
    Scorecard,
    as_logits,
    blend,
    blend_by_segment,
    coefficient_table,
    fit_blend,
)
from creditloom.models.selection import tune_l1_strength
from creditloom.operators.discrimination import (
    gini,
    gini_gain,
    gini_by_score,
    has_both_classes,
)
from creditloom.operators.relational import join_features, join_monthly_score
from creditloom.operators.sampling import Shuffle, assign_folds, split_by_time
from creditloom.operators.spatial import estimates
from creditloom.plans.cases import (
    DEFAULT_LABEL,
    OUT_OF_TIME_START,
    SEED,
    filter_geocoded_borrowers,
    is_approved,
    filter_labelled,
    filter_matured,
    ntc_flag,
    read_cases,
)
from creditloom.plans.geo.extracts import RUN_DATE, build_delinquency_panel
from creditloom.plans.geo.risk import (
    LOCATION_SCORECARDS,
    SCORECARD_INPUTS,
    aggregate_cell_scores,
    compute_case_scores,
    predict_cell_probabilities,
    join_cell_scores_to_cases,
    compute_cell_neighbour_totals,
)
from creditloom.plans.geo.runs import (
    Period,
    Run,
    load_configured_runs,
    draw_training_samples,
    explode_periods,
    score_locations,
)
from creditloom.session import run_in_parallel
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import create_local_table
from creditloom.sources.workspace import Workspace

TRAINING_YEAR = Period.inclusive("2018-02-01", "2019-01-31")
VALIDATION_PERIOD = Period.inclusive("2019-02-01", "2019-03-31")
NEIGHBOUR_COUNT_GRID = range(1, 1000, 10)
BACKTEST_SAMPLE_CAP = 200_000

UPLIFT_YEAR = Period.inclusive("2019-01-01", "2019-12-31")
UPLIFT_MONTHS = month_range(dt.date(2019, 6, 1), dt.date(2019, 10, 1))
UPLIFT_TEST_START = dt.date(2019, 9, 1)
UPLIFT_SCORES = ("risk_score", "score_existing", "score_ntc")
UPLIFT_FOLDS = 3


def knn_weighted_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 400,
    gaussian_width: float = 1.0,
) -> DataFrame:
    """Score validation cases from their nearest training borrowers using three weightings.

    `radius` is the radius of each neighbourhood, in degrees.
    """
    weightings = {
        "uniform_score": estimates.uniform,
        "inverse_score": estimates.inverse_distance,
        "gaussian_score": estimates.gaussian_kernel(gaussian_width),
    }
    estimator = estimates.weighted_mean_estimator("label", weightings)
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    return _score_validation(borrowers, neighbours, estimator).select(
        "case_id", *weightings, "radius"
    )


def knn_risk_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid search 100 neighbour counts and two weightings by validation AUC."""
    workspace = Workspace(spark, out_dir)
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    weightings = {"uniform": estimates.uniform, "inverse": estimates.inverse_distance}
    estimator = estimates.running_mean_estimator(
        "label", weightings, NEIGHBOUR_COUNT_GRID
    )
    scores = _score_validation(borrowers, max(NEIGHBOUR_COUNT_GRID), estimator).select(
        "label", F.posexplode(F.concat(*weightings)).alias("setting", "score")
    )
    param_grid = [(k, name) for name in weightings for k in NEIGHBOUR_COUNT_GRID]
    indexed_grid = [(index, *params) for index, params in enumerate(param_grid)]
    results = (
        create_local_table(spark, indexed_grid, "setting int, k int, weighting string")
        .join(gini(scores, "label", "score", ["setting"]), "setting", "left")
        .withColumn(
            "cases", F.lit(_select_validation_cases(borrowers).count()).cast("long")
        )
        .select("k", "weighting", "cases", "auc")
    )
    results = workspace.save(results, "knn_risk_tuning")
    workspace.report(
        results.orderBy(F.desc_nulls_last("auc"), "k", "weighting").limit(1),
        "best_setting",
    )
    return results


def build_backtest_configs() -> list[tuple[str, int, Run, Period]]:
    """Return the study name, run number, training run and test period for each backtest."""
    summer_period = Period.inclusive("2019-06-01", "2019-08-31")

    def build_run(start: str, end: str, k: int, target: str = DEFAULT_LABEL) -> Run:
        return Run(target, Period.inclusive(start, end), k, BACKTEST_SAMPLE_CAP)

    full_year_run = build_run("2018-01-01", "2018-12-31", 400)
    return [
        *[
            ("ageing", n, full_year_run, Period.month(dt.date(2019, n, 1)))
            for n in range(1, 6)
        ],
        *[
            ("span", n, build_run(f"2018-{n:02}-01", "2019-01-01", 51), summer_period)
            for n in range(1, 9)
        ],
        (
            "early_label",
            1,
            build_run("2019-01-01", "2019-04-21", 51, "fpd10"),
            summer_period,
        ),
    ]


def knn_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest location score Gini by model age, by training window and with an early label."""
    studies, run_numbers, runs, test_periods = zip(*build_backtest_configs())
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    train = draw_training_samples(runs, borrowers)
    locations = filter_labelled(borrowers).select(
        "case_id", "decision_date", "lat", "lon", "label"
    )
    test = explode_periods(locations, "decision_date", test_periods)
    scored = score_locations(test, train, runs, estimates.mean("label", "score"))
    metrics = [
        train.groupBy("run").agg(F.count("*").alias("sampled")),
        test.groupBy("run").agg(F.count("*").alias("tested")),
        gini(scored, "label", "score", ["run"]),
    ]
    run_metadata = zip(range(len(runs)), studies, run_numbers)
    results = join_features(
        create_local_table(spark, run_metadata, "run int, study string, number int"),
        metrics,
        "run",
    )
    return results.fillna(0, ["sampled", "tested"]).select(
        "study", F.col("number").alias("run"), "sampled", "tested", "gini"
    )


def cell_score_uplift_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, tries: int = 30
) -> DataFrame:
    """Measure the uplift from adding published cell scores to the cash loan risk score.

    Each loan is joined to the published scores on cell and decision month. An L1-regularised
    logistic blend is trained on June to August and evaluated on September and October.
    """
    workspace = Workspace(spark, out_dir)
    cases = read_cases(spark, data_dir)
    loans = cases.where(
        (F.upper("product") == "ACL")
        & is_approved()
        & UPLIFT_YEAR.holds("decision_date")
    )
    runs = load_configured_runs(spark, data_dir, UPLIFT_MONTHS)
    panel = build_delinquency_panel(spark, data_dir, RUN_DATE)
    neighbour_totals = compute_cell_neighbour_totals(
        runs, filter_geocoded_borrowers(cases), panel, wanted=loans
    )
    history = workspace.save(
        predict_cell_probabilities(aggregate_cell_scores(neighbour_totals, runs)),
        "study_history",
    )

    has_scores = F.col("score_ntc").isNotNull() & is_finite("risk_score")
    is_eligible = has_scores & F.col(DEFAULT_LABEL).isin(0, 1)
    split = F.when(
        is_eligible, split_by_time("decision_date", "train", test=UPLIFT_TEST_START)
    )
    dataset = checkpoint(
        join_monthly_score(loans, history, "grid_id").select(
            "case_id",
            *UPLIFT_SCORES,
            F.col(DEFAULT_LABEL).alias("label"),
            split.alias("split"),
        )
    )

    scorecard = _tune_blend(dataset.where(F.col("split") == "train"), tries)
    blended = dataset.withColumn(
        "blended_score", F.when(F.col("split").isNotNull(), blend(scorecard))
    )
    workspace.report(coefficient_table(spark, {"blend": scorecard}), "coefficients")
    score_columns = ["risk_score", "blended_score"]
    workspace.report(
        gini_by_score(
            blended.dropna(subset="split"), "label", score_columns, ["split"]
        ),
        "gini",
    )
    return blended.select(
        "case_id", "score_existing", "score_ntc", "split", "blended_score"
    )


def point_and_cell_gini(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: dt.date = dt.date(2019, 6, 1),
    last_month: dt.date = dt.date(2019, 9, 1),
) -> DataFrame:
    """Compare the Gini of cell-level scores with that of scores at exact home coordinates.

    Returns one row per score and month, computed on matured loans. `fallback_share` is the
    fraction of those loans whose cell had no training point.
    """
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    runs = load_configured_runs(spark, data_dir, month_range(first_month, last_month))
    scores = compute_case_scores(
        runs, borrowers, build_delinquency_panel(spark, data_dir, RUN_DATE)
    )
    labelled_scores = checkpoint(
        scores.join(filter_matured(borrowers).select("case_id", "label"), "case_id")
    )

    group_keys = ["score_name", "month"]
    counts = labelled_scores.groupBy(*group_keys).agg(
        F.count("*").alias("cases"),
        F.sum("label").alias("bads"),
        F.avg(F.col("used_fallback").cast("int")).alias("fallback_share"),
    )
    gini_names = {"point_score": "point_gini", "cell_score": "cell_gini"}
    unpivoted = labelled_scores.unpivot(
        [*group_keys, "label"], list(gini_names), "kind", "score"
    )
    gini_pivot = (
        gini(unpivoted, "label", "score", [*group_keys, "kind"])
        .groupBy(*group_keys)
        .pivot("kind", list(gini_names))
    )
    return counts.join(
        gini_pivot.agg(F.first("gini")).withColumnsRenamed(gini_names), group_keys
    )


def location_scorecard_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: dt.date = dt.date(2019, 3, 1),
    last_month: dt.date = dt.date(2019, 9, 1),
    test_from: dt.date = OUT_OF_TIME_START,
) -> DataFrame:
    """Refit the per-segment scorecards that map cell scores to a default probability.

    Returns the refitted and production coefficients for each term. The report compares the
    Gini of both scorecards on the training and out-of-time test sets.
    """
    workspace = Workspace(spark, out_dir)
    borrowers = filter_geocoded_borrowers(read_cases(spark, data_dir))
    split = split_by_time("decision_date", "train", test=test_from)
    cases = filter_matured(borrowers).withColumns(
        {"ntc_flag": ntc_flag(), "split": split}
    )
    runs = load_configured_runs(spark, data_dir, month_range(first_month, last_month))
    panel = build_delinquency_panel(spark, data_dir, RUN_DATE)
    case_columns = ["case_id", "ntc_flag", "split", "label"]
    dataset = checkpoint(
        join_cell_scores_to_cases(runs, borrowers, panel, cases, case_columns)
    )

    def refit_segment(segment: str) -> Scorecard | None:
        train = dataset.where(
            (F.col("ntc_flag") == segment) & (F.col("split") == "train")
        )
        return fit_blend(train, SCORECARD_INPUTS, "label", penalty="l1")

    refitted = dict(
        zip(
            LOCATION_SCORECARDS,
            run_in_parallel(spark, refit_segment, LOCATION_SCORECARDS),
        )
    )
    versions = {"in_production": LOCATION_SCORECARDS, "refitted": refitted}
    scored = dataset.withColumns(
        {
            name: blend_by_segment("ntc_flag", scorecards)
            for name, scorecards in versions.items()
        }
    )
    comparison = gini_gain(
        scored, "label", "in_production", ["refitted"], ["ntc_flag", "split"]
    )
    workspace.report(comparison, "gini")

    rows = [
        (segment, term, old.terms().get(term, 0.0), new.terms()[term] if new else None)
        for (segment, old), new in zip(LOCATION_SCORECARDS.items(), refitted.values())
        for term in ("intercept", *SCORECARD_INPUTS)
    ]
    schema = "ntc_flag string, term string, in_production double, refitted double"
    return workspace.report(
        create_local_table(spark, rows, schema).coalesce(1), "coefficients"
    )


def _tune_blend(train: DataFrame, tries: int) -> Scorecard:
    """Fit a blend, tuning L1 by random search; use `risk_score` alone if a class is missing."""
    if not has_both_classes(train, "label"):
        return Scorecard(0.0, {"risk_score": 1.0})
    rng = random.Random(SEED)
    c_values = [10 ** rng.uniform(-2, 2) for _ in range(tries)]
    train_with_folds = assign_folds(
        train, UPLIFT_FOLDS, Shuffle.seeded(["case_id"], SEED), ["label"]
    )
    logits = checkpoint(as_logits(train_with_folds, UPLIFT_SCORES))
    best_c = tune_l1_strength(logits, UPLIFT_SCORES, "label", c_values, UPLIFT_FOLDS)
    return fit_blend(train, UPLIFT_SCORES, "label", penalty="l1", c=best_c)


def _select_validation_cases(borrowers: DataFrame) -> DataFrame:
    validation = filter_labelled(borrowers).where(
        VALIDATION_PERIOD.holds("decision_date")
    )
    return validation.select(F.lit(0).alias("run"), "case_id", "lat", "lon", "label")


def _score_validation(
    borrowers: DataFrame, k: int, estimator: estimates.NeighbourEstimator
) -> DataFrame:
    runs = [Run(DEFAULT_LABEL, TRAINING_YEAR, k)]
    return score_locations(
        _select_validation_cases(borrowers),
        draw_training_samples(runs, borrowers),
        runs,
        estimator,
    )
