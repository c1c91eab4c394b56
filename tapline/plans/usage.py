"""How stops, corridors and riders use the network over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tapline.functions.time import micros_since_epoch

#: Registers of a distinct-count sketch as a power of two: estimates lie within
#: 5 percent in all but one of a billion cases.
SKETCH_SIZE = 14


def rider_sketches(trips: DataFrame) -> DataFrame:
    """Per corridor and day the number of trips and a sketch of the riders.

    Sketches of several days merge into one that counts each rider once, so a
    new day needs none of the earlier taps.
    """
    return trips.groupBy("corridor_id", "trip_date").agg(F.count("*").alias("trips"), F.hll_sketch_agg("card_id", SKETCH_SIZE).alias("riders"))


def active_riders(daily: DataFrame) -> DataFrame:
    """Riders of each corridor on every day, and in the 7 and 30 days ending
    with it, from :func:`rider_sketches`.

    ``trips_30d`` is exact; ``unique_share`` is the number of riders per trip
    over the same 30 days.  Every corridor has every day of the table.
    """
    span = daily.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("trip_date"))
    # The calendar is one row per day.
    calendar = daily.select("corridor_id").distinct().crossJoin(F.broadcast(days))
    filled = calendar.join(daily, ["corridor_id", "trip_date"], "left").withColumn("number", F.unix_date("trip_date"))
    order = Window.partitionBy("corridor_id").orderBy("number")

    def riders(length: int):
        merged = F.hll_union_agg("riders").over(order.rangeBetween(1 - length, 0))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("long")

    counted = filled.select(
        "corridor_id",
        "trip_date",
        *[riders(length).alias(f"riders_{length}d") for length in (1, 7, 30)],
        F.coalesce(F.sum("trips").over(order.rangeBetween(-29, 0)), F.lit(0)).alias("trips_30d"),
    )
    return counted.withColumn("unique_share", F.when(F.col("trips_30d") > 0, F.col("riders_30d") / F.col("trips_30d")))


def off_route_taps(staged: DataFrame, archive: DataFrame) -> DataFrame:
    """Taps at stops that their corridor never served in the older export.

    A new stop has many of them (``pair_taps``), a wrongly assigned tap few;
    ``known_corridors`` counts those that did serve the stop.

    Taps are first counted by corridor and stop, so the comparison works on a
    few pairs however many taps the busiest corridor has.  Only unknown pairs
    go back to the taps, each of them in several copies that share the taps of
    a busy pair between tasks.
    """
    ends = F.explode(F.array("tapInStops", "tapOutStops")).alias("tap_in_stop_id")
    served = archive.where(F.col("corridorID").isNotNull()).select(F.col("corridorID").alias("corridor_id"), ends)
    served = served.where(F.col("tap_in_stop_id").isNotNull()).distinct()
    known = served.groupBy("tap_in_stop_id").agg(F.count("*").alias("known_corridors"))

    pair = ["corridor_id", "tap_in_stop_id"]
    taps = staged.where(F.col("tap_in_stop_id").isNotNull()).select("transaction_id", *pair)
    counted = taps.groupBy(*pair).agg(F.count("*").alias("pair_taps")).join(served, pair, "left_anti")
    unknown = counted.join(known, "tap_in_stop_id", "left").fillna(0, ["known_corridors"])

    copies = 16
    shared = unknown.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dealt = taps.withColumn("copy", F.pmod(F.xxhash64("transaction_id"), F.lit(copies)).cast("int"))
    return dealt.join(shared, [*pair, "copy"]).select("transaction_id", *pair, "pair_taps", "known_corridors")


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per day the greatest number of trips under way at one moment, the first
    such moment, and the hours travelled.

    A trip past midnight counts on each of its days with its own part.  Starts
    and ends are summed by instant first; running totals are taken within hours
    and add up what the hours before left under way, so no task needs more than
    the instants of an hour.
    """
    valid = trips.where(F.col("tap_out_time") > F.col("tap_in_time")).select(
        micros_since_epoch("tap_in_time").alias("begin"), micros_since_epoch("tap_out_time").alias("end")
    )
    day, hour = 86_400_000_000, 3_600_000_000
    first, last = F.expr(f"begin div {day}"), F.expr(f"(end - 1) div {day}")
    parts = valid.select("begin", "end", F.explode(F.sequence(first, last)).alias("day")).select(
        "day", F.greatest("begin", F.col("day") * day).alias("begin"), F.least("end", (F.col("day") + 1) * day).alias("end")
    )
    change = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    length = F.when(F.col("c.change") == 1, F.col("end") - F.col("begin")).otherwise(0)
    instants = parts.withColumn("c", change).groupBy("day", "c.at").agg(F.sum("c.change").alias("change"), F.sum(length).alias("travelled"))
    hours = instants.withColumn("hour", F.expr(f"at div {hour}"))

    left = hours.groupBy("day", "hour").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select("day", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("day", "hour").orderBy("at")
    under_way = hours.withColumn("so_far", F.sum("change").over(within)).join(left, ["day", "hour"])
    # The greatest number, and among its moments the first.
    moment = F.struct((F.col("so_far") + F.col("before")).alias("trips"), (-F.col("at")).alias("at"))
    days = under_way.groupBy("day").agg(F.max(moment).alias("peak"), F.sum("travelled").alias("travelled"))
    return days.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("travel_date"),
        F.col("peak.trips").alias("peak_trips"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(-F.col("peak.at") / 1e6).cast("decimal(18,6)"))).alias("peak_at"),
        (F.col("travelled") / 3.6e9).alias("travel_hours"),
    )
