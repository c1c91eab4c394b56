"""Trips: staged taps enriched with time, duration, distance and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tapline.functions import haversine, minutes_between
from tapline.functions.geo import EARTH_RADIUS_KM

TRIP_FEATURE_COLUMNS = [
    "trip_date", "hour_of_day", "day_of_week", "duration_min", "distance_km", "is_complete_trip",
]


def trip_time_features(df: DataFrame) -> DataFrame:
    """``trip_date``, ``hour_of_day`` (0-23) and ``day_of_week`` (Monday 1 to
    Sunday 7) from the tap-in time."""
    return df.withColumns(
        {
            "trip_date": F.to_date("tap_in_time"),
            "hour_of_day": F.hour("tap_in_time").cast("long"),
            "day_of_week": (F.weekday("tap_in_time") + 1).cast("long"),
        }
    )


def trip_duration(df: DataFrame) -> DataFrame:
    """``duration_min``: minute boundaries crossed between the taps; negative
    values kept; NULL without a tap-out stop or tap-out time."""
    has_out = F.col("has_tap_out") & F.col("tap_out_time").isNotNull()
    return df.withColumn("duration_min", F.when(has_out, minutes_between("tap_in_time", "tap_out_time")))


def trip_distance(df: DataFrame, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """``distance_km``: haversine from the tap's own positions, 3 decimals;
    NULL without a tap-out stop or any of the four coordinates."""
    coords = ["tap_in_lat", "tap_in_lon", "tap_out_lat", "tap_out_lon"]
    ok = F.col("has_tap_out")
    for c in coords:
        ok = ok & F.col(c).isNotNull()
    return df.withColumn("distance_km", F.when(ok, F.round(haversine(*coords, radius=radius), 3)))


def trip_completeness(df: DataFrame) -> DataFrame:
    """``is_complete_trip``: a tap-out stop and both latitudes present
    (longitudes and times are not checked)."""
    flag = F.col("has_tap_out") & F.col("tap_in_lat").isNotNull() & F.col("tap_out_lat").isNotNull()
    return df.withColumn("is_complete_trip", flag)


def enrich_trips(clean: DataFrame) -> DataFrame:
    """Staged taps plus the six trip columns, one row per tap.

    Positions come from the tap rows themselves, never from the stop
    dimension.  All four steps are projections, fused into one stage.
    """
    return clean.transform(trip_time_features).transform(trip_duration).transform(trip_distance).transform(
        trip_completeness
    )


def attach_stop_positions(clean: DataFrame, stops: DataFrame) -> DataFrame:
    """Each staged tap with the stop dimension's position of its tap-in stop.

    A left join on the exact stop id; the stop dimension is a bounded
    dimension (thousands of rows), and the join strategy is left to adaptive
    execution, which broadcasts it when its measured size is small.  Stop ids
    are unique in the dimension, so every tap is kept exactly once.
    """
    dim = stops.select(
        F.col("stop_id").alias("__stop_id"),
        F.col("lat").alias("tap_in_stop_lat"),
        F.col("lon").alias("tap_in_stop_lon"),
    )
    return clean.join(dim, clean["tap_in_stop_id"] == dim["__stop_id"], "left").drop("__stop_id")
