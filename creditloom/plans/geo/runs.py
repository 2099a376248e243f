"""Training runs of the location scores: their periods, balanced samples and neighbour scores.

A run is one score trained for one month. All runs of a job share the same joins and neighbour
searches. The `run` column identifies each run by its index in the list.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import add_months, truncate_to_month, month_range
from creditloom.functions.numbers import safe_divide
from creditloom.operators.lookup import LookupTable
from creditloom.operators.relational import union_all
from creditloom.operators.sampling import Shuffle, balance_classes
from creditloom.operators.spatial import estimates
from creditloom.operators.spatial.neighbours import estimate_from_neighbours
from creditloom.sources.scratch import checkpoint
from creditloom.sources.tables import CASE_LABELS, create_local_table, read_table

PANEL_LABELS = ("newly_late", "no_payment")
MAX_SCORES = 1000
ONE_DAY = dt.timedelta(days=1)


class Period(NamedTuple):
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: dt.date
    end: dt.date

    @classmethod
    def inclusive(cls, first_day: str, last_day: str) -> "Period":
        return cls(
            dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day) + ONE_DAY
        )

    @classmethod
    def month(cls, month: dt.date) -> "Period":
        return cls(add_months(month, 0), add_months(month, 1))

    def holds(self, date_col: str) -> Column:
        return (F.col(date_col) >= self.start) & (F.col(date_col) < self.end)


@dataclass(frozen=True)
class Run:
    """Training settings for one location score, and its fallback for locations without data."""

    target: str
    training: Period
    k: int
    sample_cap: int | None = None
    score_name: str | None = None
    month: dt.date | None = None
    fallback_score: float | None = None


def training_period(
    month: dt.date, observation_days: int, performance_days: int, target: str
) -> Period:
    """Return a window of `observation_days` that ends `performance_days` before the month.

    The gap ensures that outcomes are known. Balances exist for month ends only, so the window
    for panel labels is aligned to whole months.
    """
    end = month - performance_days * ONE_DAY
    if target in PANEL_LABELS:
        return Period(
            (end + ONE_DAY - observation_days * ONE_DAY).replace(day=1),
            (end + 2 * ONE_DAY).replace(day=1),
        )
    return Period(end - observation_days * ONE_DAY, end)


def load_configured_runs(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[dt.date],
    targets: Sequence[str] = CASE_LABELS + PANEL_LABELS,
) -> list[Run]:
    """Return one run per month and `score_config` row whose target label is in `targets`."""
    config = read_table(spark, data_dir, "score_config").where(
        F.col("target_label").isin(*targets)
    )
    config_rows = config.take(MAX_SCORES + 1)
    if len(config_rows) > MAX_SCORES:
        raise ValueError(f"score_config has more than {MAX_SCORES} scores")
    return [
        Run(
            row.target_label,
            training_period(
                month, row.observation_days, row.performance_days, row.target_label
            ),
            row.k,
            row.sample_cap,
            row.score_name,
            month,
            row.fallback_score,
        )
        for month in months
        for row in sorted(config_rows)
    ]


def explode_periods(
    df: DataFrame, date_col: str, periods: Sequence[Period | None]
) -> DataFrame:
    """Emit each row once per period that contains its date, with the period index in `run`."""
    calendar_rows = [
        (run_index, month, *period)
        for run_index, period in enumerate(periods)
        if period
        for month in month_range(period.start, period.end - ONE_DAY)
    ]
    calendar = create_local_table(
        df.sparkSession, calendar_rows, "run int, _month date, _start date, _end date"
    )
    in_period = (F.col(date_col) >= F.col("_start")) & (F.col(date_col) < F.col("_end"))
    join_condition = (truncate_to_month(date_col) == F.col("_month")) & in_period
    joined = df.where(_date_range_filter(date_col, periods)).join(
        F.broadcast(calendar), join_condition
    )
    return joined.select("run", *df.columns)


def with_run_settings(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Add the `score_name`, `month` and `fallback_score` of each row's run."""
    rows = [
        (run_index, run.score_name, run.month, run.fallback_score)
        for run_index, run in enumerate(runs)
    ]
    schema = "run int, score_name string, month date, fallback_score double"
    return df.join(
        F.broadcast(create_local_table(df.sparkSession, rows, schema)), "run"
    )


def draw_training_samples(
    runs: Sequence[Run], borrowers: DataFrame, panel: DataFrame | None = None
) -> DataFrame:
    """Draw a class-balanced training sample for each run, selecting rows in hash order.

    Balancing centres the scores near 0.5, so they rank locations but are not default probabilities.
    """
    case_key = F.col("case_id").cast("string")
    sources = [
        _select_training_rows(borrowers, "decision_date", CASE_LABELS, case_key, runs)
    ]
    if panel is not None:
        balance_key = F.concat_ws(":", case_key, F.col("balance_date").cast("string"))
        sources.append(
            _select_training_rows(
                panel, "balance_date", PANEL_LABELS, balance_key, runs
            )
        )
    sample_cap = _lookup_by_run([run.sample_cap for run in runs], "bigint")
    sample_order = Shuffle(["digest"], F.col("leading_bits"))
    sample = balance_classes(
        union_all(sources), "label", sample_order, sample_cap, ["run"]
    )
    return checkpoint(sample.drop("digest", "leading_bits"))


def score_locations(
    query_points: DataFrame,
    sample: DataFrame,
    runs: Sequence[Run],
    estimator: estimates.NeighbourEstimator,
) -> DataFrame:
    """Add an estimate for each query point from its k nearest neighbours in its run's sample."""
    tiebreak_cols = ["case_id", "observed_on"]
    return estimate_from_neighbours(
        query_points, sample, [run.k for run in runs], tiebreak_cols, estimator
    )


def build_cell_query_points(
    points: DataFrame, centres: DataFrame, num_runs: int
) -> DataFrame:
    """Return each cell's query points per run: its training points, or its centre if it has none."""
    run_index = F.explode(F.lit(list(range(num_runs))).cast("array<int>"))
    cell_lookup = LookupTable(centres, ["grid_id"])
    sampled_cells = points.select("run", "grid_id").distinct()
    unsampled_centres = cell_lookup.table.withColumn("run", run_index).join(
        sampled_cells, ["run", "grid_id"], "left_anti"
    )
    return union_all([cell_lookup.join_to(points, "left_semi"), unsampled_centres])


def pooled_neighbour_mean() -> Column:
    """Aggregate neighbour means into a pooled mean, dividing once so exact halves stay exact."""
    return safe_divide(F.sum("total"), F.sum("neighbours"))


def _select_training_rows(
    df: DataFrame,
    date_col: str,
    labels: Sequence[str],
    row_key: Column,
    runs: Sequence[Run],
) -> DataFrame:
    """Return the labelled rows of one table, repeated for every run that trains on them."""
    target_cols = [name for name in labels if any(run.target == name for run in runs)]
    periods = [run.training if run.target in target_cols else None for run in runs]
    # Checkpoint the hashes first; Spark would otherwise recompute them for every run.
    observations = checkpoint(
        df.where(_date_range_filter(date_col, periods)).select(
            "case_id",
            "lat",
            "lon",
            "grid_id",
            F.col(date_col).alias("observed_on"),
            F.md5(row_key).alias("digest"),
            Shuffle.by_digest(F.md5(row_key)).leading_bits.alias("leading_bits"),
            *target_cols,
        )
    )
    target = _lookup_by_run([run.target for run in runs], "string")
    label = F.coalesce(
        *[F.when(target == name, F.col(name)) for name in target_cols], F.lit(None)
    )
    training_df = explode_periods(observations, "observed_on", periods)
    return training_df.withColumn("label", label.cast("int")).drop(*target_cols)


def _date_range_filter(date_col: str, periods: Sequence[Period | None]) -> Column:
    """Build a predicate on the periods' overall date range that can be pushed down to the scan."""
    bounds = [day for period in periods if period for day in period]
    return Period(min(bounds), max(bounds)).holds(date_col) if bounds else F.lit(False)


def _lookup_by_run(values: Sequence, data_type: str) -> Column:
    return F.lit(list(values)).cast(f"array<{data_type}>")[F.col("run")]
