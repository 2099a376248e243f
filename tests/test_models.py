"""Tests that fitted models meet their optimality conditions and recover synthetic signals."""

from dataclasses import replace

import numpy as np
import pytest

from creditloom.models import selection, woe
from creditloom.sources.tables import create_local_table
from tests.support import rows

LINEAR_FEATURES = ["strong", "weak", "noise"]
TREE_FEATURES = [*LINEAR_FEATURES, "flat", "gappy"]


def loss_gradient(pdf, scorecard, sample_weights=1):
    features = np.column_stack([np.ones(len(pdf)), pdf[list(scorecard.weights)]])
    probabilities = 1 / (1 + np.exp(-features @ list(scorecard.terms().values())))
    return (sample_weights * (probabilities - pdf["label"].to_numpy())) @ features


def test_feature_clustering_uses_average_linkage():
    pairs = {"ab": 0.9, "bc": 0.4, "cd": 0.3}
    similarities = {
        (x, y): pairs.get(x + y, pairs.get(y + x, 0.0)) for x in "abcd" for y in "abcd"
    }
    assert selection.cluster_features(similarities, 0.25) == {
        "a": "a",
        "b": "a",
        "c": "c",
        "d": "c",
    }
    assert selection.cluster_features(similarities, 0.3)["d"] == "d"


def test_numeric_binning_finds_split_point_and_separates_missing_values(
    spark, any_slicing
):
    records = [
        (float(x), int(n < (6 if x > 30 else 1)))
        for x in range(1, 51)
        for n in range(10)
    ]
    train_df = create_local_table(
        spark, [*records, (None, 1), (np.inf, 1)], "x double, label int"
    )
    bins_df = woe.bin_numeric_features(train_df, ["x"], "label", 5, 0.05)
    expected_woe = [
        np.log(b / 152 / (g / 350)) for b, g in ((2.5, 0.5), (30, 270), (120, 80))
    ]
    assert rows(bins_df.drop("feature")) == [
        (0, None, None, 2, 2, pytest.approx(expected_woe[0])),
        (1, None, 30.0, 300, 30, pytest.approx(expected_woe[1])),
        (2, 30.0, None, 200, 120, pytest.approx(expected_woe[2])),
    ]
    new_df = create_local_table(spark, [(None,), (30.0,), (30.5,)], "x double")
    encoded = rows(woe.with_numeric_woe(new_df, bins_df, ["x"]))
    assert [woe_value for _, woe_value in encoded] == pytest.approx(expected_woe)


def test_rare_category_is_merged_with_nearest_by_bad_rate(spark):
    counts = {"safe": (100, 5), "risky": (100, 50), "rare": (3, 3), None: (10, 1)}
    records = [
        (level, int(n < bads))
        for level, (cases, bads) in counts.items()
        for n in range(cases)
    ]
    train_df = create_local_table(spark, records, "x string, label int")
    bins_df = woe.bin_categorical_features(train_df, ["x"], "label", 3, 0.05)
    assert dict(rows(bins_df, "level", "group_id")) == {
        "(missing)": 0,
        "safe": 1,
        "risky": 2,
        "rare": 2,
    }
    new_df = create_local_table(spark, [(None,), ("rare",), ("unseen",)], "x string")
    woe_by_level = dict(rows(bins_df, "level", "woe"))
    expected = [
        (None, woe_by_level["(missing)"]),
        ("rare", woe_by_level["risky"]),
        ("unseen", 0.0),
    ]
    assert rows(woe.with_categorical_woe(new_df, bins_df, ["x"])) == expected
