"""Helpers that build small document DataFrames for text operator tests. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.sources.tables import create_local_table

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    anchor block check component_id content count digest end first group_size head host item_id
    keep_id kept label lane length lines n_tokens node offset path piece place row rule run salt
    score shape size spans start verdict winner leaks number ids _row _salt _slice
""".split()


def table(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_table(spark, records, schema)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def make_documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, records, "doc_id long, text string")


def random_text(seed: int, words: int) -> str:
    """Generate random lowercase words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(4, 7)))
        for _ in range(words)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
