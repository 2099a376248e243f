"""Tests for column pruning, predicate pushdown and the loss of an executor's shuffle files."""

import re

import pytest
from pyspark.sql import functions as F

from creditloom.operators.discrimination import count_by_score
from creditloom.operators.lookup import LookupTable
from creditloom.operators.ranking import with_row_number
from creditloom.operators.sampling import Shuffle, add_shuffled_rank
from creditloom.plans.cases import filter_matured, read_cases
from creditloom.sources.tables import read_table
from tests.support import get_physical_plan, settings


def test_metrics_prune_columns_and_push_down_filters(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            count_by_score(
                filter_matured(read_cases(spark, tiny_dir)), "label", "risk_score"
            )
        )
    assert "ReadSchema: struct<risk_score:double,fstqpd30:int,mature_120:int>" in plan
    assert re.search(r"PushedFilters: .*EqualTo\(mature_120,1\)", plan)


@pytest.mark.parametrize("order", [["id"], "shuffled"])
def test_offsets_are_broadcast_without_reshuffling_ranked_rows(spark, order):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = spark.range(20_000).withColumn("group", F.col("id") % 3)
    with settings(spark, large_table_conf):
        if order == "shuffled":
            plan = get_physical_plan(
                add_shuffled_rank(df, Shuffle.seeded(["id"], 1), ["group"])
            )
        else:
            plan = get_physical_plan(with_row_number(df, order, ["group"]))
    above_window = plan[: plan.index("Window")]
    assert "BroadcastHashJoin" in above_window and "Exchange" not in above_window


def test_lookup_with_few_but_wide_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("creditloom.operators.lookup.BROADCAST_BYTES", 1000)
    keys_df = spark.range(3)
    assert LookupTable(keys_df, ["id"]).is_small
    assert not LookupTable(
        keys_df.withColumn("list", F.expr("sequence(1, 500)")), ["id"]
    ).is_small
