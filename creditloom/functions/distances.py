"""Distances in kilometres between latitude/longitude coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.319


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.sin(F.radians(lat2 - lat1) / 2)
    lon_term = F.sin(F.radians(lon2 - lon1) / 2)
    a = (
        lat_term * lat_term
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term * lon_term
    )
    # Cap at 1: for antipodal points, floating-point error can push `a` outside the domain of asin.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def equirectangular_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Approximate the distance using an equirectangular projection at the mean latitude."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    scaled_dlon = (lon2 - lon1) * F.cos(F.radians((lat1 + lat2) / 2))
    return KM_PER_DEGREE * F.hypot(lat2 - lat1, scaled_dlon)
