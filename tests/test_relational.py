"""Test joins, reshaping, cleaning and delinquency flags."""

import math

import pytest
from pyspark.sql import functions as F

from creditloom.operators import cleaning, lookup, relational
from creditloom.operators.delinquency import flag_balances
from creditloom.sources.tables import create_local_table
from tests.support import day, get_physical_plan, rows, settings


def test_broadcasts_only_tables_within_row_threshold(spark, monkeypatch):
    def get_join_plan(num_rows):
        return get_physical_plan(
            spark.range(99).join(lookup.broadcast_if_small(spark.range(num_rows)), "id")
        )

    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 8)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_join_plan(8)
        assert "Broadcast" not in get_join_plan(9)


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_local_table(spark, [(None, 1), ("a", 2)], "g string, x int")
    right_df = create_local_table(spark, [(None, 3)], "g string, y int")
    assert rows(relational.join_null_safe(left_df, right_df, ["g"], "left")) == [
        (None, 1, 3),
        ("a", 2, None),
    ]


def test_top_n_limit_is_applied_before_shuffle(spark):
    top_df = relational.top_n_per_key(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], ["id"], 2
    )
    assert rows(top_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_pivot_schema_is_independent_of_data(spark):
    long_df = create_local_table(
        spark, [(1, 30, 5.0), (2, 99, 6.0)], "id int, days int, total double"
    )
    wide_df = relational.pivot_to_wide(
        long_df, ["id"], {str(d): F.col("days") == d for d in (30, 60)}, ["total"]
    )
    assert wide_df.columns == ["id", "total_30", "total_60"]
    assert rows(wide_df) == [(1, 5.0, None), (2, None, None)]


def test_applies_only_non_null_corrections(spark):
    base_df = create_local_table(
        spark, [(1, 1.0), (2, 2.0), (3, None)], "id int, x double"
    )
    corrections_df = create_local_table(
        spark, [(2, None), (3, 9.0), (4, 9.0)], "id int, x double"
    )
    assert rows(relational.apply_corrections(base_df, corrections_df, "id", "x")) == [
        (1, 1.0),
        (2, 2.0),
        (3, 9.0),
    ]


def test_monthly_scores_are_not_forward_filled(spark):
    history_df = create_local_table(
        spark,
        [
            (1, day("2020-01-01"), 0.1),
            (2, day("2020-01-01"), 0.2),
            (2, day("2020-02-01"), 0.3),
        ],
        "cell int, month date, score double",
    )
    cases_df = create_local_table(
        spark,
        [(1, day("2020-02-29")), (2, day("2020-01-31"))],
        "cell int, decision_date date",
    )
    snapshot_df = relational.get_latest_snapshot(
        cases_df.select("cell"), history_df, {"score": 0.5}
    )
    assert rows(snapshot_df) == [(1, 0.5, True), (2, 0.3, False)]
    scored_df = relational.join_monthly_score(cases_df, history_df, "cell")
    assert rows(scored_df, "cell", "score") == [(1, None), (2, 0.2)]


def test_validation_errors_identify_invalid_key_or_column(spark):
    df = create_local_table(spark, [(1, "a"), (1, "b")], "id int, note string")
    with pytest.raises(ValueError, match="id 1 has 2 rows"):
        relational.require_unique(df, "id")
    with pytest.raises(ValueError, match="note"):
        cleaning.require_numeric(df)


def test_invalid_rows_are_dropped(spark):
    df = create_local_table(
        spark, [(1.0,), (0.0,), (math.nan,), (math.inf,), (None,)], "x double"
    )
    assert rows(cleaning.drop_invalid(df, ["x"])) == [(0.0,), (1.0,)]
    assert rows(cleaning.drop_invalid(df, ["x"], zero=True)) == [(1.0,)]


def test_column_at_sparsity_threshold_is_kept(spark):
    df = spark.range(40).select(
        F.when(F.col("id") < 2, 1.0).alias("rare"),
        F.when(F.col("id") < 1, 1.0).otherwise(math.nan).alias("too_rare"),
    )
    assert cleaning.drop_sparse_columns(df).columns == ["rare"]


def test_delinquency_flags_ignore_duplicates_and_gaps(spark):
    history = zip((1, 2, 3, 5, 6, 7, 8), (0, 5, 35, 62, 0, None, 40))
    balances = [(1, day(f"2019-{month:02}-28"), dpd) for month, dpd in history]
    flagged_df = flag_balances(
        create_local_table(
            spark, balances * 2, "case_id int, balance_date date, dpd int"
        )
    )
    _, newly_late, no_payment = zip(
        *rows(flagged_df, "balance_date", "newly_late", "no_payment")
    )
    assert newly_late == (0, 1, 0, 0, 0, 0, 0)
    assert no_payment == (0, 0, 1, 0, 0, 0, 0)
