"""The four published marts, computed from trips.

Each mart is a single grouped aggregation, so Spark runs it as a partial
(map-side) aggregate followed by one shuffle on the mart's key; hot keys are
reduced before they are shuffled.  Distinct counts over small bounded
domains (days of a corridor, corridors of a stop) use the size of a collected
set, which avoids the row-multiplying ``Expand`` that several exact distinct
counts would need; distinct riders stay a true ``count(DISTINCT)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tapline.functions import exact_mean_rounded, round_half_away
from tapline.operators.stats import with_global_aggregates


def _bounded_distinct(c: str):
    """Exact distinct count of a column whose domain per group is small."""
    return F.size(F.collect_set(c)).cast("long")


def daily_ridership(trips: DataFrame) -> DataFrame:
    """Per (trip_date, corridor_id): trips, completions, revenue, fare, riders.

    ``complete_trips`` counts taps with a tap-out stop; ``total_revenue`` is
    NULL when every fare is NULL; ``avg_fare`` ignores NULL fares and counts
    zeros, rounded to 2 decimals.
    """
    return trips.groupBy("trip_date", "corridor_id").agg(
        F.max("corridor_name").alias("corridor_name"),
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if("has_tap_out").alias("complete_trips"),
        F.count_if(~F.col("has_tap_out")).alias("incomplete_trips"),
        F.sum("pay_amount").alias("total_revenue"),
        round_half_away(F.avg("pay_amount"), 2).alias("avg_fare"),
        F.countDistinct("card_id").alias("unique_riders"),
    )


def corridor_stats(trips: DataFrame) -> DataFrame:
    """Per corridor: trips, completion rate, active days, riders, revenue,
    mean distance (of the rounded distances) and mean duration.

    Completion here follows ``is_complete_trip`` (tap-out stop and both
    latitudes), not ``has_tap_out``.  The mean distance is summed in whole
    metres, so it rounds the same however the trips are partitioned.
    """
    total = F.count(F.lit(1))
    complete = F.count_if("is_complete_trip")
    return trips.groupBy("corridor_id").agg(
        F.max("corridor_name").alias("corridor_name"),
        total.alias("total_trips"),
        complete.alias("complete_trips"),
        round_half_away(F.lit(100.0) * complete / total, 2).alias("completion_rate_pct"),
        _bounded_distinct("trip_date").alias("active_days"),
        F.countDistinct("card_id").alias("unique_riders"),
        F.sum("pay_amount").alias("total_revenue"),
        exact_mean_rounded("distance_km", 3).alias("avg_distance_km"),
        round_half_away(F.avg("duration_min"), 1).alias("avg_duration_min"),
    )


def stop_performance(trips: DataFrame, volume_weight: float = 0.5, revenue_weight: float = 0.5) -> DataFrame:
    """Boardings, revenue, riders and corridors per tap-in stop, with scores.

    One row per distinct (stop id, name, lat, lon) among taps with a stop id,
    so a stop spelled two ways gives two rows.  Scores are min-max scaled to
    0-100 over all rows: ``v`` on boardings, ``r`` on revenue (NULL revenue
    counts as 0 in the numerator but is ignored by the minimum, so ``r`` can
    be negative), and ``performance_score = w_v * v + w_r * r`` from the
    unrounded parts.  A zero or undefined range makes its scores NULL.

    The range is a one-row global aggregate of the stop rows, broadcast back
    (the only data broadcast is that single row); the trips are aggregated
    once, and the range is taken from the kept stop rows.
    """
    stops = (
        trips.where(F.col("tap_in_stop_id").isNotNull())
        .groupBy(
            F.col("tap_in_stop_id").alias("stop_id"),
            F.col("tap_in_stop_name").alias("stop_name"),
            F.col("tap_in_lat").alias("lat"),
            F.col("tap_in_lon").alias("lon"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_boardings"),
            F.sum("pay_amount").alias("total_revenue"),
            F.countDistinct("card_id").alias("unique_riders"),
            _bounded_distinct("corridor_id").alias("corridors_served"),
        )
    )
    scored = with_global_aggregates(
        stops,
        __min_b=F.min("total_boardings"),
        __max_b=F.max("total_boardings"),
        __min_r=F.min("total_revenue"),
        __max_r=F.max("total_revenue"),
    )
    b_range = F.col("__max_b") - F.col("__min_b")
    r_range = F.col("__max_r") - F.col("__min_r")
    v = F.lit(100.0) * (F.col("total_boardings") - F.col("__min_b")) / F.when(b_range != 0, b_range)
    r = (
        F.lit(100.0)
        * (F.coalesce(F.col("total_revenue"), F.lit(0.0)) - F.col("__min_r"))
        / F.when(r_range != 0, r_range)
    )
    return scored.select(
        "stop_id", "stop_name", "lat", "lon", "total_boardings", "total_revenue",
        "unique_riders", "corridors_served",
        round_half_away(v, 2).alias("volume_score"),
        round_half_away(r, 2).alias("revenue_score"),
        round_half_away(F.lit(volume_weight) * v + F.lit(revenue_weight) * r, 2).alias("performance_score"),
    )


def surge_analysis(trips: DataFrame) -> DataFrame:
    """Trips per observed (corridor, weekday, hour) slot with a demand index.

    ``demand_index`` is the slot's trips over the mean trips of the
    corridor's observed slots (empty slots are not filled in), 3 decimals.
    The mean is a window partitioned by corridor over the aggregated slots,
    at most 168 rows per corridor.
    """
    slots = trips.groupBy("corridor_id", "day_of_week", "hour_of_day").agg(
        F.max("corridor_name").alias("corridor_name"),
        F.count(F.lit(1)).alias("trip_count"),
        F.countDistinct("card_id").alias("unique_riders"),
    )
    mean = F.avg("trip_count").over(Window.partitionBy("corridor_id"))
    return slots.select(
        "corridor_id", "corridor_name", "day_of_week", "hour_of_day", "trip_count", "unique_riders",
        round_half_away(F.col("trip_count") / mean, 3).alias("demand_index"),
    )


MARTS = {
    "daily_ridership": daily_ridership,
    "corridor_stats": corridor_stats,
    "stop_performance": stop_performance,
    "surge_analysis": surge_analysis,
}
