"""Trips to expect on the coming days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def ridership_forecast(daily: DataFrame, last_day: str, days: int = 7, usual: float = 0.7) -> DataFrame:
    """Daily trips of each corridor for the ``days`` after ``last_day``, from
    the days up to it.

    ``plain_trips`` is the corridor's mean on the same weekday.
    ``predicted_trips`` is its mean over all usual days times the weekday's
    share in the whole network, so that a single quiet day or a small corridor's
    chance doesn't pass for a pattern.  Days on which the network had less than
    ``usual`` of that weekday's median, such as holidays, teach nothing.  Counts
    scatter around their mean by chance; predicted is their median, about a third
    below it, which is off by the fewest trips.
    """
    end = F.lit(last_day).cast("date")
    known = daily.where(F.col("trip_date") <= end).select("corridor_id", "trip_date", "total_trips")
    network = known.groupBy("trip_date").agg(F.sum("total_trips").alias("trips"))
    span = network.agg(F.min("trip_date").alias("first"))
    calendar = span.select(F.explode(F.sequence("first", end)).alias("trip_date"))
    # One row per day from here on.
    network = calendar.join(network, "trip_date", "left").fillna(0, ["trips"]).withColumn("weekday", F.weekday("trip_date"))
    median = F.median("trips").over(Window.partitionBy("weekday"))
    network = network.withColumn("is_usual", F.col("trips") >= F.lit(usual) * median)
    weekdays = network.groupBy("weekday").agg(F.count("*").alias("days"), F.avg(F.when(F.col("is_usual"), F.col("trips"))).alias("level"))
    overall = network.agg(F.avg(F.when(F.col("is_usual"), F.col("trips"))).alias("overall"), F.count_if("is_usual").alias("usual_days"))
    ahead = F.sequence(F.date_add(end, 1), F.date_add(end, days))
    future = overall.select("*", F.explode(ahead).alias("trip_date")).withColumn("weekday", F.weekday("trip_date"))
    future = future.join(weekdays, "weekday", "left")

    learned = known.join(F.broadcast(network.select("trip_date", "weekday", "is_usual")), "trip_date")
    corridors = learned.groupBy("corridor_id").agg(
        F.sum(F.when(F.col("is_usual"), F.col("total_trips")).otherwise(0)).alias("usual_trips"),
        *[F.sum(F.when(F.col("weekday") == day, F.col("total_trips")).otherwise(0)).alias(f"on_{day}") for day in range(7)],
    )
    same_weekday = F.element_at(F.array(*[f"on_{day}" for day in range(7)]), F.col("weekday") + 1)
    predicted = F.col("usual_trips") / F.col("usual_days") * F.col("level") / F.col("overall")
    plain = F.coalesce(same_weekday / F.col("days"), F.lit(0.0))
    return corridors.crossJoin(F.broadcast(future)).select(
        "corridor_id", "trip_date", plain.alias("plain_trips"), F.floor(F.coalesce(predicted, plain) + 1 / 3).cast("double").alias("predicted_trips")
    )


def forecast_errors(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Total absolute error of the forecast beside that of the plain means, over
    the days for which trips are known."""
    actual = F.coalesce("total_trips", F.lit(0))
    known = daily.select("trip_date").distinct()
    judged = forecast.join(F.broadcast(known), "trip_date").join(daily.select("corridor_id", "trip_date", "total_trips"), ["corridor_id", "trip_date"], "left")
    return judged.agg(*[F.sum(F.abs(F.col(f"{kind}_trips") - actual)).alias(f"{kind}_error") for kind in ("predicted", "plain")])
