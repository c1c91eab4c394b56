"""Great-circle distance."""

from pyspark.sql import Column, functions as F

from tapline.functions._cols import col

# Earth radii used by the jobs: the trip mart's kilometre sphere, and the
# mile sphere of the packaged distance helper with its mile-to-km factor.
EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two positions given in degrees.

    NULL when any coordinate is NULL.  The argument of ``asin`` is clamped to
    1 so that rounding noise on antipodal points cannot yield NaN.
    """
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dlat = p2 - p1
    dlon = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    clamped = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(clamped))
