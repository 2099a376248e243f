"""Store proximity and customer density features for each applicant's home location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.distances import equirectangular_km, haversine_km
from creditloom.functions.numbers import safe_divide
from creditloom.operators.cleaning import drop_invalid
from creditloom.operators.information import compute_predictive_power
from creditloom.operators.relational import join_features
from creditloom.operators.spatial.counts import (
    add_distance_rank,
    count_within_radii,
    snap_to_grid,
)
from creditloom.operators.spatial.neighbours import knn_join
from creditloom.plans.cases import is_located, filter_matured, read_cases
from creditloom.sources.tables import read_table, get_tables_fingerprint
from creditloom.sources.workspace import Workspace

RADII = {"005": 0.005, "010": 0.01, "020": 0.02, "030": 0.03, "050": 0.05}
STORE_RADII = {f"stores_{name}": degrees for name, degrees in RADII.items()}
CASE_RADII = {f"cases_{name}": degrees for name, degrees in RADII.items()}
DISTANCE_FEATURES = ("store_rank", "nearest_km", "used_km", "distance_ratio")
# Snapping to this grid keeps the distance error below 20% of the smallest radius.
DENSITY_GRID_STEP = 0.14 * min(RADII.values())

_NEIGHBOUR_PAIR_COORDINATES = ("lat", "lon", "neighbour_lat", "neighbour_lon")


def with_nearest_store(homes: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `nearest_store_id` and `nearest_km`. Return no rows if `stores` is empty."""
    return knn_join(homes, stores, 1, "store_id").select(
        *homes.columns,
        F.col("neighbour_store_id").alias("nearest_store_id"),
        haversine_km(*_NEIGHBOUR_PAIR_COORDINATES).alias("nearest_km"),
    )


def with_used_store(homes: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `store_rank` and `used_km` for the cases whose `store_id` matches a geocoded store."""
    return add_distance_rank(homes, stores, "case_id", "store_id").select(
        *homes.columns,
        F.col("rank").alias("store_rank"),
        haversine_km("lat", "lon", "point_lat", "point_lon").alias("used_km"),
    )


def nearest_stores(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """List each applicant's nearest stores, with three distance metrics and no distance limit."""
    neighbours = knn_join(
        _read_home_locations(spark, data_dir),
        _read_stores(spark, data_dir),
        count,
        "store_id",
    )
    return neighbours.select(
        "case_id",
        F.col("rank").alias("store_rank"),
        F.col("neighbour_store_id").alias("store_id"),
        "degrees",
        haversine_km(*_NEIGHBOUR_PAIR_COORDINATES).alias("great_circle_km"),
        equirectangular_km(*_NEIGHBOUR_PAIR_COORDINATES).alias("flat_km"),
    )


def store_proximity_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute store counts, store distances and the distance rank of the store used, per case.

    Applying at a distant store when others are closer can signal risk. The three feature blocks
    are persisted, and a restart reuses the completed ones as long as the inputs are unchanged.
    """
    workspace = Workspace(spark, out_dir)
    homes = _read_home_locations(spark, data_dir)
    stores = _read_stores(spark, data_dir)
    input_fingerprint = get_tables_fingerprint(spark, data_dir, "loan_cases", "stores")
    builders = {
        "nearest_store": lambda: with_nearest_store(homes, stores),
        "used_store": lambda: with_used_store(
            _read_home_locations(spark, data_dir, "store_id"), stores
        ),
        "store_counts": lambda: count_within_radii(homes, stores, STORE_RADII),
    }
    nearest_store, used_store, store_counts = (
        workspace.stage(f"blocks/{name}", build, input_fingerprint).drop("lat", "lon")
        for name, build in builders.items()
    )
    features = _with_distance_ratio(
        join_features(store_counts, [nearest_store, used_store], "case_id")
    )
    columns = ["case_id", "nearest_store_id", *DISTANCE_FEATURES, *STORE_RADII]
    return workspace.save(features.select(*columns), "store_proximity")


def customer_density(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the applications within five radii of each home, including the applicant's own."""
    homes = _read_home_locations(spark, data_dir)
    counts = count_within_radii(homes, homes, CASE_RADII).drop("lat", "lon")
    return Workspace(spark, out_dir).save(counts, "customer_density")


def approx_customer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate `customer_density` on a fine grid, so cost scales with area rather than row count.

    Each estimate lies between the exact counts for 0.8 and 1.2 times its radius.
    """
    homes = snap_to_grid(_read_home_locations(spark, data_dir), DENSITY_GRID_STEP)
    return count_within_radii(homes, homes, CASE_RADII).drop("lat", "lon")


def store_feature_power(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the store and density features by their univariate predictive power for default."""
    workspace = Workspace(spark, out_dir)
    stores = _read_stores(spark, data_dir)
    cohort = filter_matured(read_cases(spark, data_dir)).where(is_located())
    cohort = with_used_store(
        cohort.select("case_id", "lat", "lon", "store_id", "label"), stores
    )
    cohort = _with_distance_ratio(with_nearest_store(cohort, stores))
    cohort = drop_invalid(cohort, ["distance_ratio"], zero=True)
    cohort = count_within_radii(cohort, stores, STORE_RADII)
    cohort = count_within_radii(
        cohort, _read_home_locations(spark, data_dir), CASE_RADII
    )
    predictive_power = compute_predictive_power(
        cohort, [*DISTANCE_FEATURES, *STORE_RADII, *CASE_RADII], "label"
    )
    return workspace.deliver_ranking(
        predictive_power, "store_feature_power", "gini"
    ).drop("woe_gini")


def _read_home_locations(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return (
        read_cases(spark, data_dir)
        .where(is_located())
        .select("case_id", "lat", "lon", *extra_cols)
    )


def _read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stores").where(is_located())


def _with_distance_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("distance_ratio", safe_divide("used_km", "nearest_km"))
