"""Test ranks, running totals, quantiles and per-customer summaries against pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.operators import profiling, quantiles, ranking
from creditloom.operators.summaries import deviation, summarize
from creditloom.sources.tables import create_local_table
from tests.support import to_pandas, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about half its rows on one key, plus null keys, ties and nulls."""
    rng = np.random.default_rng(1)
    groups = rng.choice([0, 0, 0, 0, 1, 2, 3, None], 600).tolist()
    values = [
        None if n % 11 == 0 else float(x)
        for n, x in enumerate(rng.integers(-9, 40, 600))
    ]
    return create_local_table(
        spark, zip(range(600), groups, values), "id int, g int, x double"
    )


def test_running_totals(skewed, any_slicing):
    actual = to_pandas(
        ranking.with_running_totals(skewed, [F.desc("id")], ["id"], ["g"])
    )
    actual = actual.sort_values("id", ascending=False)
    grouped_ids = actual.groupby("g", dropna=False)["id"]
    assert list(actual.columns) == ["id", "g", "x", "id_upto", "id_total"]
    assert actual["id_upto"].tolist() == grouped_ids.cumsum().tolist()
    assert actual["id_total"].tolist() == grouped_ids.transform("sum").tolist()


def test_global_row_numbers(skewed, any_slicing):
    actual = rows(
        ranking.with_row_number(skewed, ["x", "id"]), "x", "id", "place", "group_rows"
    )
    assert [row[2:] for row in actual] == [
        (row_number, 600) for row_number in range(1, 601)
    ]


def test_quantiles_interpolate_linearly(skewed, any_slicing):
    probabilities = {"low": 0, "p1": 0.01, "p30": 0.3, "p95": 0.95, "high": 1}
    actual = to_pandas(
        quantiles.exact_quantiles(skewed, "x", probabilities, ["g"])
    ).sort_values("g")
    grouped_values = to_pandas(skewed).groupby("g", dropna=False)["x"]
    for name, probability in probabilities.items():
        assert actual[name].tolist() == pytest.approx(
            grouped_values.quantile(probability).tolist()
        )


def test_trimming_ignores_non_finite_values(spark):
    df = create_local_table(
        spark, [(1.0,), (2.0,), (10.0,), (math.nan,), (-math.inf,)], "x double"
    )
    assert quantiles.quantile(df, "x", 0.95) == pytest.approx(9.2)
    assert rows(quantiles.trim_upper_tail(df, "x", 0.5)) == [(1.0,)]
    assert quantiles.quantile(df.limit(0), "x", 0.5) is None


def test_bin_edges_are_deduplicated(spark):
    df = create_local_table(spark, [(x,) for x in (1, 1, 1, 1, 2, 3, 4, 5)], "x int")
    edges = quantiles.compute_bin_edges(
        quantiles.value_counts(df, "x"), "x", 4
    ).first()["edges"]
    assert edges == [1.5, 3.25]
    counts_df = df.groupBy(quantiles.assign_bin("x", F.lit(edges)).alias("bin")).count()
    assert rows(counts_df) == [(1, 4), (2, 2), (3, 2)]


@pytest.mark.parametrize("heavy_rows", [1000, 200, 0], ids=["light", "mixed", "heavy"])
def test_summaries_are_independent_of_skew_threshold(skewed, heavy_rows, monkeypatch):
    monkeypatch.setattr("creditloom.operators.summaries.HEAVY_ROWS", heavy_rows)
    df = skewed.withColumn("part", F.col("id") % 11)
    summary_df = summarize(
        df, ["g", "part"], {"std": deviation("x")}, {"median": "x"}, {"nunique": "x"}
    )
    statistics = ["std", "median", "nunique"]
    expected = (
        to_pandas(df)
        .groupby(["g", "part"], dropna=False)["x"]
        .agg(statistics)
        .reset_index()
    )
    actual = to_pandas(summary_df).sort_values(["g", "part"], ignore_index=True)
    pd.testing.assert_frame_equal(actual[expected.columns], expected)


def test_stddev_of_constant_column_is_exactly_zero(spark):
    df = spark.range(0, 999, numPartitions=7).withColumn("x", F.lit(0.1))
    assert rows(df.agg(deviation("x").alias("deviation"))) == [(0.0,)]


def test_profile_handles_all_missing_columns_and_tied_modes(spark):
    df = create_local_table(
        spark, [(None, "b"), (math.nan, ""), (None, None)], "x double, t string"
    )
    profiles = {row.column_name: row for row in profiling.profile_columns(df).collect()}
    assert (profiles["x"].filled, profiles["x"].missing, profiles["x"].p50) == (
        0,
        3,
        None,
    )
    assert (
        profiles["t"].distinct_values,
        profiles["t"].top_value,
        profiles["t"].top_count,
    ) == (2, "", 1)
    assert (
        profiling.profile_columns(df.select("t")).dtypes
        == profiling.profile_columns(df).dtypes
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    records = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, math.nan, 5.0)]
    df = create_local_table(spark, records, "a double, b double, flat double")
    actual = {
        row[:2]: row[2:] for row in rows(profiling.compute_correlations(df, df.columns))
    }
    assert actual["a", "b"] == actual["b", "a"] == (2, pytest.approx(1))
    assert actual["a", "flat"] == (3, None)


def test_compressed_value_counts_preserve_exact_quantiles(spark):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.normal(0.3, 1, 4000) ** 3,
        "tied": rng.integers(-1, 2, 500).astype(float),
        None: np.array(
            [-1e300, -1.001, -1.0, -5e-324, 0.0, 5e-324, 7.0, 7.001, 9e9, 9.001e9]
        ),
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_table(spark, records, "name string, value double")
    counts_df = quantiles.compressed_value_counts(
        df, "value", profiling.QUARTILES, ["name"]
    )
    assert counts_df.count() < 1000
    actual = quantiles.quantiles_from_counts(
        counts_df, "value", profiling.QUARTILES, ["name"]
    ).collect()
    assert {name: quartiles for name, *quartiles in actual} == {
        name: pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12)
        for name, values in groups.items()
    }
