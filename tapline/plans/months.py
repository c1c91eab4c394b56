"""Trips of several months in one table, the older export included.

The older export names its columns like the current feed, but holds numbers as
text and has no positions; :func:`archive_trips` brings it into the layout of
the trips made from the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tapline.functions.numeric import parse_number
from tapline.operators.stats import with_global_aggregates
from tapline.plans.staging import stage_columns
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import RAW_TAPS_SCHEMA, bind_by_name
from tapline.storage import replace_partitions, stored

TRIP_COLUMNS = [
    "source", "transaction_id", "card_id", "card_bank", "card_sex", "birth_year", "age_years", "corridor_id",
    "corridor_name", "direction", "tap_in_stop_id", "tap_in_time", "tap_out_stop_id", "tap_out_time", "pay_amount",
    "has_tap_out", "trip_date", "hour_of_day", "day_of_week", "duration_min", "distance_km",
]


def _month(trips: DataFrame, source: str) -> DataFrame:
    age = F.year("tap_in_time") - F.col("birth_year")
    return trips.withColumns({"source": F.lit(source), "age_years": age}).select(*TRIP_COLUMNS)


def feed_trips(trips: DataFrame, source: str = "taps") -> DataFrame:
    """Trips of the current feed in the common layout."""
    return _month(trips, source)


def archive_trips(archive: DataFrame, stops: DataFrame, source: str = "taps_archive") -> DataFrame:
    """Trips of the older export in the common layout.

    Its repeats are exact copies, so any one of them stays.  Text that is no
    number becomes NULL.  Both ends take their position from the stop with
    exactly that id.
    """
    numbers = {c: parse_number(c) for c in ["payCardBirthDate", "direction", "payAmount"]}
    kept = archive.where(F.col("corridorID").isNotNull()).dropDuplicates(["transID"]).withColumns(numbers)
    staged = stage_columns(bind_by_name(kept, RAW_TAPS_SCHEMA))
    for end in ["tap_in", "tap_out"]:
        positions = stops.select(
            F.col("stop_id").alias("__stop"), F.col("lat").alias("__lat"), F.col("lon").alias("__lon")
        )
        found = staged.join(positions, F.col(f"{end}_stop_id") == F.col("__stop"), "left")
        staged = found.withColumns({f"{end}_lat": F.col("__lat"), f"{end}_lon": F.col("__lon")}).drop(*positions.columns)
    return _month(enrich_trips(staged), source)


class MonthlyTrips:
    """The stored trips of all months, in folders by source and trip date.

    Loading a source replaces all of its trips, days that it no longer has
    included, and leaves the other sources' files as they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, root

    def load(self, trips: DataFrame, source: str) -> None:
        """Store ``trips`` as the trips of ``source``."""
        rows, earlier = trips.where(F.col("source") == source), self.read()
        if earlier is not None:
            # An empty row replaces a day that has no trips any more.
            days = earlier.where(F.col("source") == source).select("source", "trip_date").distinct()
            rows = rows.unionByName(days, allowMissingColumns=True)
        replace_partitions(rows, self.path, "source", "trip_date")

    def read(self) -> DataFrame | None:
        """All stored trips, or None while there are none."""
        rows = stored(self.spark, self.path)
        return None if rows is None else rows.where("has_tap_out IS NOT NULL").select(*TRIP_COLUMNS)


def weekly_revenue_anomalies(
    trips: DataFrame, trend_weeks: int = 4, rise: float = 3.0, fall: float = 2.0
) -> DataFrame:
    """Weeks in which a corridor's revenue leaves the trend of the weeks before.

    A week (Monday to Sunday, wholly covered by the trips) is judged by its
    change: the logarithm of its revenue less that of the week before, where
    no revenue counts as 0.  It is reported when the change lies more than
    ``rise`` deviations above or ``fall`` below the mean change of the
    ``trend_weeks`` weeks before it.

    Trips are summed by corridor and week first; the calendar of weeks and all
    windows are built from those sums.
    """
    weekly = trips.groupBy("corridor_id", F.trunc("trip_date", "week").alias("week_start")).agg(
        F.sum("pay_amount").alias("revenue"), F.min("trip_date").alias("first_day"), F.max("trip_date").alias("last_day")
    )
    weekly = with_global_aggregates(weekly, start=F.min("first_day"), end=F.max("last_day"))
    first, last = F.trunc(F.date_add("start", 6), "week"), F.trunc(F.date_add("end", -6), "week")
    # A span without a whole week ends before it starts and has no Monday.
    mondays = F.when(first <= last, F.sequence(first, F.greatest(first, last), F.expr("interval 7 days")))
    calendar = weekly.select("corridor_id", "start", "end").distinct().select("corridor_id", F.explode(mondays).alias("week_start"))
    weeks = calendar.join(weekly.select("corridor_id", "week_start", "revenue"), ["corridor_id", "week_start"], "left")
    weeks = weeks.fillna(0.0, ["revenue"])
    order = Window.partitionBy("corridor_id").orderBy("week_start")
    trend = order.rowsBetween(-trend_weeks, -1)
    level = F.when(F.col("revenue") > 0, F.ln("revenue")).otherwise(F.lit(0.0))
    changes = weeks.withColumn("level", level).withColumn("change", F.col("level") - F.lag("level").over(order))
    usual = changes.withColumns(
        {"mean": F.avg("change").over(trend), "spread": F.stddev_samp("change").over(trend)}
    )
    sigma = F.when(F.col("spread") >= 1e-9, (F.col("change") - F.col("mean")) / F.col("spread"))
    scored = usual.withColumn("sigma", sigma)
    return scored.where((F.col("sigma") > rise) | (F.col("sigma") < -fall)).select(
        "corridor_id", "week_start", "revenue", "change", "sigma"
    )
