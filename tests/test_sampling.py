"""Test that samples have exact sizes, are unbiased, and depend only on the keys and seed."""

import hashlib

import pytest
from pyspark.sql import functions as F

from creditloom.operators import sampling
from creditloom.operators.sampling import Shuffle
from creditloom.plans.scorecards import samples
from tests.support import day, to_pandas, rows, settings


@pytest.fixture(scope="module")
def population(spark):
    stratum = F.when(F.col("id") < 7, 1).when(F.col("id") < 2000, 2)
    label = (F.col("id") % 10 == 0).cast("int")
    return spark.range(3000).withColumns({"stratum": stratum, "label": label})


def test_sampling_methods_select_same_rows(population):
    shuffle = Shuffle.seeded(["id"], 1)
    strata_cols = ["stratum"]
    sampled_df = sampling.sample_rows(population, 100, shuffle, strata_cols)
    flagged_df = sampling.flag_samples(
        population, {"some": 100, "none": 0}, shuffle, strata_cols
    )
    ranked_df = sampling.add_shuffled_rank(population, shuffle, strata_cols)
    assert rows(sampled_df.groupBy("stratum").count()) == [
        (None, 100),
        (1, 7),
        (2, 100),
    ]
    assert rows(sampled_df, "id") == rows(flagged_df.where("some"), "id")
    assert rows(sampled_df, "id") == rows(ranked_df.where("place <= 100"), "id")
    assert rows(flagged_df.groupBy("none").count()) == [(False, 3000)]


def test_sample_depends_on_seed_not_partitioning(spark, population):
    def sample_ids(df, seed):
        return rows(sampling.sample_rows(df, 600, Shuffle.seeded(["id"], seed)), "id")

    baseline_ids = sample_ids(population, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sample_ids(population.orderBy(F.desc("id")).repartition(5), 1)
            == baseline_ids
        )
    assert 80 < len(set(baseline_ids) & set(sample_ids(population, 2))) < 160
    assert 250 < sum(key < 1500 for (key,) in baseline_ids) < 350


def test_digest_order_matches_hashlib(population):
    shuffle = Shuffle.by_digest(F.md5(F.col("id").cast("string")))
    expected_ids = sorted(
        range(3000), key=lambda key: hashlib.md5(str(key).encode()).hexdigest()
    )[:50]
    assert [
        key for (key,) in rows(sampling.sample_rows(population, 50, shuffle), "id")
    ] == sorted(expected_ids)


def test_classes_are_downsampled_to_minority_size_or_cap(population):
    imbalanced_df = population.where("stratum IS NOT NULL OR label = 0")
    balanced_df = sampling.balance_classes(
        imbalanced_df, "label", Shuffle.seeded(["id"], 1), 50, ["stratum"]
    )
    counts = rows(balanced_df.groupBy("stratum", "label").count())
    assert counts == [(1, 0, 1), (1, 1, 1), (2, 0, 50), (2, 1, 50)]


def test_holdout_size_rounds_down_without_float_error(spark):
    split_df = sampling.assign_holdout_split(
        spark.range(100), 0.29, Shuffle.seeded(["id"], 1)
    )
    assert rows(split_df.groupBy("split").count()) == [("test", 29), ("train", 71)]


def test_time_split_start_dates_are_inclusive(spark):
    dates_df = spark.range(4).select(
        F.date_add(F.lit(day("2019-01-01")), F.col("id").cast("int"))
    )
    period = sampling.split_by_time(
        "day", "train", test=day("2019-01-04"), valid=day("2019-01-02")
    )
    actual = rows(dates_df.toDF("day").withColumn("period", period))
    assert [name for _, name in actual] == ["train", "valid", "valid", "test"]


def test_fixed_size_samples_are_written(spark, tiny_dir, tmp_path):
    flags = to_pandas(samples.fixed_size_sample(spark, tiny_dir, tmp_path, small=40))
    assert flags["in_large"].all() and flags["in_small"].sum() == 40
    written = to_pandas(spark.read.parquet(str(tmp_path / "small_sample")))
    assert set(written["case_id"]) == set(flags.loc[flags["in_small"], "case_id"])


def test_balanced_sample_keeps_entire_minority_class(spark, odd_dir):
    flags = to_pandas(samples.balanced_class_sample(spark, odd_dir))
    assert (
        flags.groupby("label")["sampled"].sum().tolist() == [flags["label"].sum()] * 2
    )


def test_every_panel_stratum_is_capped(spark, odd_dir):
    panel = to_pandas(samples.panel_stratum_cap(spark, odd_dir, large=500))
    for _, stratum in panel.groupby(["balance_date", "newly_late", "no_payment"]):
        assert set(stratum["stratum_rows"]) == {len(stratum)}
        assert stratum["in_large"].sum() == min(500, len(stratum))
        assert stratum["in_small"].sum() == min(100, len(stratum))


def test_splits_are_disjoint_complete_and_stratified(spark, odd_dir, odd_db):
    splits = to_pandas(samples.split_and_fold_assignment(spark, odd_dir))
    expected = odd_db.sql(
        "FROM loan_cases WHERE mature_120 = 1 AND fstqpd30 IN (0, 1)"
    ).df()
    assert sorted(splits["case_id"]) == sorted(expected["case_id"])
    assert (splits["out_of_time"] == (splits["split"] == "test")).all()
    assert (splits["fold"].notna() == (splits["split"] == "train")).all()
    for _, monthly_cases in splits[~splits["out_of_time"]].groupby("month"):
        assert (monthly_cases["split"] == "valid").sum() == len(monthly_cases) // 5
    for _, fold_sizes in splits.groupby(["label", "fold"]).size().groupby("label"):
        assert len(fold_sizes) == 6 and fold_sizes.max() - fold_sizes.min() <= 1
