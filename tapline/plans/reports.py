"""Report queries over the marts: headline figures, trends, rankings,
histograms and the weekday-by-hour demand views.

Every function returns a DataFrame; only the final, small result is ever
collected by a caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tapline.operators.stats import count_greater, equal_width_histogram, top_n, with_global_aggregates

# English three-letter weekday labels, Monday first (day_of_week 1 to 7).
DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def day_label(day_of_week: str = "day_of_week"):
    """``Mon``..``Sun`` for day numbers 1..7."""
    return F.element_at(F.array(*[F.lit(x) for x in DAY_LABELS]), F.col(day_of_week).cast("int"))


def read_mart(df: DataFrame, name: str, limit: int | None = None) -> DataFrame:
    """A mart in report order, optionally only its first rows.

    Daily ridership by date and corridor, corridors by trips descending,
    stops by score descending (NULL last); surge analysis by index
    descending.  Key columns break ties.
    """
    orders = {
        "daily_ridership": [F.col("trip_date").asc(), F.col("corridor_id").asc()],
        "corridor_stats": [F.col("total_trips").desc(), F.col("corridor_id").asc()],
        "stop_performance": [
            F.col("performance_score").desc_nulls_last(),
            *[F.col(c).asc() for c in ["stop_id", "stop_name", "lat", "lon"]],
        ],
        "surge_analysis": [
            F.col("demand_index").desc(),
            *[F.col(c).asc() for c in ["corridor_id", "day_of_week", "hour_of_day"]],
        ],
    }
    out = df.orderBy(*orders[name])
    return out.limit(limit) if limit is not None else out


def daily_ridership_page(daily: DataFrame, limit: int = 1000) -> DataFrame:
    """First page of the daily mart in report order."""
    return read_mart(daily, "daily_ridership", limit)


def network_kpis(trips: DataFrame) -> DataFrame:
    """Headline figures in one row.

    ``rider_corridor_days`` sums the daily per-corridor distinct riders (a
    card counts once per day and corridor); ``unique_riders`` is the true
    distinct card count over all trips.  All of them follow from one pass that
    sums the trips by card, corridor and day.
    """
    used = trips.groupBy("trip_date", "corridor_id", "card_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("pay_amount").alias("revenue")
    )
    return used.agg(
        F.sum("trips").alias("total_trips"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("corridor_id").alias("corridor_count"),
        F.count("card_id").alias("rider_corridor_days"),
        F.count_distinct("card_id").alias("unique_riders"),
    )


def daily_totals(daily: DataFrame) -> DataFrame:
    """Network trips and revenue per day; all-NULL revenue sums to 0."""
    return daily.groupBy("trip_date").agg(
        F.sum("total_trips").cast("long").alias("total_trips"),
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def completion_histogram(corridors: DataFrame, bins: int = 20) -> DataFrame:
    """Corridor completion rates in equal-width bins."""
    return equal_width_histogram(corridors, "completion_rate_pct", bins, "corridors")


def score_histogram(stops: DataFrame, bins: int = 25) -> DataFrame:
    """Stop performance scores in equal-width bins."""
    return equal_width_histogram(stops, "performance_score", bins, "stops")


def network_demand(surge: DataFrame) -> DataFrame:
    """Network trips per (weekday, hour) with an unrounded index against the mean slot."""
    slots = surge.groupBy("day_of_week", "hour_of_day").agg(F.sum("trip_count").cast("long").alias("trip_count"))
    with_mean = with_global_aggregates(slots, __mean=F.avg("trip_count"))
    return with_mean.select(
        "day_of_week",
        day_label().alias("day_label"),
        "hour_of_day",
        "trip_count",
        (F.col("trip_count") / F.col("__mean")).alias("demand_index"),
    )


def corridor_demand(surge: DataFrame, corridor_id: str) -> DataFrame:
    """One corridor's slots with their stored index."""
    return surge.where(F.col("corridor_id") == F.lit(corridor_id)).select(
        "day_of_week", day_label().alias("day_label"), "hour_of_day", "trip_count", "demand_index"
    )


def demand_heatmap(slots: DataFrame) -> DataFrame:
    """Weekday-by-hour matrix of the mean demand index, columns ``0``..``23``.

    The hours are listed explicitly, so the pivot needs no extra pass to
    discover them.
    """
    labelled = slots.withColumn("day_label", day_label())
    return labelled.groupBy("day_of_week", "day_label").pivot("hour_of_day", list(range(24))).agg(
        F.avg("demand_index")
    )


def hourly_profile(slots: DataFrame) -> DataFrame:
    """Trips per hour of day, all weekdays together."""
    return slots.groupBy("hour_of_day").agg(F.sum("trip_count").cast("long").alias("trip_count"))


def corridor_list(surge: DataFrame) -> DataFrame:
    """Distinct corridor ids in ascending order."""
    return surge.select("corridor_id").distinct().orderBy("corridor_id")


def top_corridors(corridors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` corridors with the most trips."""
    order = [F.col("total_trips").desc(), F.col("corridor_id").asc()]
    return top_n(corridors, order, n).select("rank", "corridor_id", "corridor_name", "total_trips")


def top_corridor_revenue(corridors: DataFrame, n: int = 15, by: str = "total_trips") -> DataFrame:
    """Revenue of the top ``n`` corridors chosen by ``by`` (trips, as the chart does)."""
    order = [F.col(by).desc(), F.col("corridor_id").asc()]
    return top_n(corridors, order, n).select("rank", "corridor_id", "total_trips", "total_revenue")


def top_stops(stops: DataFrame, n: int = 200) -> DataFrame:
    """Best-scoring stops with positions (NULL scores last)."""
    order = [F.col("performance_score").desc_nulls_last()] + [
        F.col(c).asc() for c in ["stop_id", "stop_name", "lat", "lon"]
    ]
    return top_n(stops, order, n).select(
        "rank", "stop_id", "stop_name", "lat", "lon", "total_boardings", "performance_score"
    )


def peak_slots(slots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` slots with the highest demand index."""
    order = [F.col("demand_index").desc(), F.col("day_of_week").asc(), F.col("hour_of_day").asc()]
    return top_n(slots, order, n).select("rank", "day_label", "hour_of_day", "trip_count", "demand_index")


def corridor_report(corridors: DataFrame) -> DataFrame:
    """Corridor statistics relabelled for the corridor table and scatter plot."""
    return corridors.select(
        F.col("corridor_id").alias("Corridor"),
        F.col("corridor_name").alias("Name"),
        F.col("total_trips").alias("Trips"),
        F.col("completion_rate_pct").alias("Completion %"),
        F.col("unique_riders").alias("Riders"),
        F.col("total_revenue").alias("Revenue"),
        F.col("avg_distance_km").alias("Avg Distance (km)"),
        F.col("avg_duration_min").alias("Avg Duration (min)"),
    )


def network_slot_rank(surge: DataFrame) -> DataFrame:
    """Rank of every corridor slot among all slots by trip count (ties share a rank)."""
    ranked = count_greater(surge, "trip_count", "__larger")
    return ranked.select(
        "corridor_id", "day_of_week", "hour_of_day", "trip_count",
        (F.col("__larger") + 1).cast("long").alias("system_rank"),
    )


def stop_score_percentile(stops: DataFrame) -> DataFrame:
    """Percentile rank of each stop row by boardings and by revenue (NULL as 0).

    ``(rows with a smaller value) / (N - 1)``, 0 when there is one row.
    """
    base = stops.withColumn("__rev", F.coalesce(F.col("total_revenue"), F.lit(0.0)))
    with_b = count_greater(base, "total_boardings", "__smaller_b", smaller=True)
    with_r = count_greater(with_b, "__rev", "__smaller_r", smaller=True)
    with_n = with_global_aggregates(with_r, __n=F.count(F.lit(1)))
    denom = F.when(F.col("__n") > 1, F.col("__n") - 1)
    return with_n.select(
        "stop_id", "stop_name", "lat", "lon", "total_boardings",
        F.coalesce(F.col("__smaller_b") / denom, F.lit(0.0)).alias("boardings_pct"),
        F.coalesce(F.col("__smaller_r") / denom, F.lit(0.0)).alias("revenue_pct"),
    )


def mart_reconciliation(trips: DataFrame, daily: DataFrame) -> DataFrame:
    """Trips per date in the trips against those the daily mart counts.

    A date found on only one side has 0 on the other; any ``difference`` but 0
    means that the mart was made from other trips.
    """
    counted = trips.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"))
    in_mart = daily.groupBy("trip_date").agg(F.sum("total_trips").alias("mart_trips"))
    both = counted.join(in_mart, "trip_date", "full").fillna(0, ["trips", "mart_trips"])
    return both.select("trip_date", "trips", "mart_trips", (F.col("trips") - F.col("mart_trips")).alias("difference"))
