"""Analyses over trips beyond the four marts: origin-destination flows,
rider summaries, duration quantiles, approximate counts and dimension
back-fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tapline.functions import exact_mean_rounded, round_half_away
from tapline.functions.time import floor_div, micros_since_epoch
from tapline.operators.sequence import previous_in_sequence
from tapline.operators.stats import approx_quantiles, exact_quantiles, top_n


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Trips between each tap-in and tap-out stop with riders, mean duration and distance."""
    flows = trips.where(F.col("has_tap_out") & F.col("tap_in_stop_id").isNotNull())
    return flows.groupBy(
        F.col("tap_in_stop_id").alias("origin_stop_id"), F.col("tap_out_stop_id").alias("destination_stop_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("card_id").alias("unique_riders"),
        round_half_away(F.avg("duration_min"), 1).alias("avg_duration_min"),
        exact_mean_rounded("distance_km", 3).alias("avg_distance_km"),
    )


def rider_summary(trips: DataFrame) -> DataFrame:
    """Per card: trips, active days, corridors used, spending, first and last tap-in.

    A heavy card is reduced map-side like any other key; days and corridors
    of a card are small bounded sets.
    """
    return trips.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.size(F.collect_set("trip_date")).cast("long").alias("active_days"),
        F.size(F.collect_set("corridor_id")).cast("long").alias("corridors_used"),
        F.sum("pay_amount").alias("total_spent"),
        F.min("tap_in_time").alias("first_tap_in"),
        F.max("tap_in_time").alias("last_tap_in"),
    )


def frequent_values(df: DataFrame, column: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent values (NULL is a value), ties by value with NULL first.

    Columns ``rank``, ``value`` and ``n``.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(column).asc_nulls_first()]
    return top_n(counts, order, n).select("rank", F.col(column).alias("value"), "n")


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip duration per corridor.

    The exact percentile keeps a value-to-count map per corridor; durations
    are whole minutes, so even the busiest corridor holds at most a few
    thousand entries however many trips it has.
    """
    q = exact_quantiles(
        trips, ["corridor_id"], "duration_min", {"median_duration_min": 0.5, "p90_duration_min": 0.9}
    )
    return q.select(
        "corridor_id", F.col("n_values").alias("trips_with_duration"), "median_duration_min", "p90_duration_min"
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per corridor (rank error about 1/accuracy)."""
    q = approx_quantiles(
        trips, ["corridor_id"], "duration_min", {"median_duration_min": 0.5, "p90_duration_min": 0.9}, accuracy
    )
    return q.select(
        "corridor_id", F.col("n_values").alias("trips_with_duration"), "median_duration_min", "p90_duration_min"
    )


def approx_unique_riders(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct riders per day and corridor estimated with HyperLogLog++.

    The sketch has a fixed size per group, so memory does not grow with the
    group; ``rsd`` is the relative standard deviation of the estimate.
    """
    return trips.groupBy("trip_date", "corridor_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.approx_count_distinct("card_id", rsd).alias("approx_riders"),
    )


def stop_id_backfill(clean: DataFrame, stops: DataFrame) -> DataFrame:
    """Fill missing tap-in stop ids by a stop name that names exactly one stop id."""
    by_name = stops.groupBy(F.col("stop_name").alias("__name")).agg(
        F.count_distinct("stop_id").alias("__ids"), F.min("stop_id").alias("__stop_id")
    ).where("__ids = 1")
    missing = clean.where(F.col("tap_in_stop_id").isNull()).select("transaction_id", "tap_in_stop_name")
    joined = missing.join(by_name, missing["tap_in_stop_name"] == by_name["__name"], "left")
    return joined.select(
        "transaction_id",
        "tap_in_stop_name",
        F.col("__stop_id").alias("stop_id"),
        F.col("__stop_id").isNotNull().alias("backfilled"),
    )


def corridor_name_backfill(clean: DataFrame, corridors: DataFrame) -> DataFrame:
    """Fill NULL corridor names from the corridor dimension; present names stay."""
    dim = corridors.select(F.col("corridor_id").alias("__id"), F.col("corridor_name").alias("__name"))
    joined = clean.join(dim, clean["corridor_id"] == dim["__id"], "left")
    missing = F.col("corridor_name").isNull()
    return joined.select(
        "transaction_id",
        "corridor_id",
        F.when(missing, F.col("__name")).otherwise(F.col("corridor_name")).alias("corridor_name"),
        (missing & F.col("__id").isNotNull()).alias("backfilled"),
    )


def late_arrival_profile(taps: DataFrame) -> DataFrame:
    """How late rows reach the feed, per load day.

    Lateness is ``loadedAt`` minus the row's last tap (tap-out time when
    present, else tap-in time).  Per day of ``loadedAt``: all rows, rows
    loaded before their last tap, and rows up to 2 hours, 2 hours to 3 days,
    3 to 10 days and over 10 days late, with the largest lateness in hours.
    It sizes how far back an incremental refresh has to reach.
    """
    last_tap = F.coalesce(F.col("tapOutTime"), F.col("tapInTime"))
    late_s = F.timestamp_diff("SECOND", last_tap, F.col("loadedAt"))
    hours = late_s / F.lit(3600.0)
    return (
        taps.select(F.to_date("loadedAt").alias("load_date"), hours.alias("__h"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__h") < 0).alias("rows_loaded_before_last_tap"),
            F.count_if(F.col("__h") <= 2).alias("rows_up_to_2h"),
            F.count_if((F.col("__h") > 2) & (F.col("__h") <= 72)).alias("rows_2h_to_3d"),
            F.count_if((F.col("__h") > 72) & (F.col("__h") <= 240)).alias("rows_3d_to_10d"),
            F.count_if(F.col("__h") > 240).alias("rows_over_10d"),
            F.max("__h").alias("max_lateness_hours"),
        )
    )


def stop_flow_balance(trips: DataFrame) -> DataFrame:
    """Boardings against alightings per trip day and stop.

    Boardings count trips tapping in at the stop; alightings count trips
    with a tap-out stop there (dated by their tap-in).  Both sides are
    stacked and summed in one aggregation rather than joined.  A stop whose
    alightings stay far below its boardings loses its tap-outs.
    """
    ins = trips.where(F.col("tap_in_stop_id").isNotNull()).select(
        "trip_date", F.col("tap_in_stop_id").alias("stop_id"), F.lit(1).alias("__b"), F.lit(0).alias("__a")
    )
    outs = trips.where(F.col("has_tap_out") & F.col("tap_out_stop_id").isNotNull()).select(
        "trip_date", F.col("tap_out_stop_id").alias("stop_id"), F.lit(0).alias("__b"), F.lit(1).alias("__a")
    )
    flows = ins.unionByName(outs).groupBy("trip_date", "stop_id").agg(
        F.sum("__b").cast("long").alias("boardings"), F.sum("__a").cast("long").alias("alightings")
    )
    return flows.withColumn("net_flow", F.col("boardings") - F.col("alightings"))


#: What linking trips into journeys reads, several times over.
JOURNEY_COLUMNS = [
    "card_id", "transaction_id", "tap_in_time", "tap_out_time", "tap_in_stop_id", "tap_out_stop_id", "corridor_id",
    "pay_amount",
]


#: Trips from which a card's are spread over many tasks.
BUSY_CARD = 100_000


def transfer_journeys(trips: DataFrame, max_gap_minutes: int = 60, busy_card: int = BUSY_CARD) -> DataFrame:
    """Link each card's consecutive trips into journeys.

    A trip continues the card's journey when it taps in at or after the
    previous trip's tap-out and at most ``max_gap_minutes`` later (cards
    ordered by tap-in time, then transaction id); any other trip starts a new
    journey.  One row per journey: the card, ``journey_id`` (its first
    transaction), date and time of the first tap-in, the last leg's tap-out
    time, legs, transfers, first tap-in stop, last tap-out stop, distinct
    corridors and total fare.

    The trips of a card meet in one task, where they are linked and summed up
    after a single shuffle.  Cards with more than :data:`BUSY_CARD` trips, such as
    a number that stands for many riders, are spread over many tasks instead.
    """
    rows = trips.select(*JOURNEY_COLUMNS)
    # Few cards can have that many trips.
    busy = F.broadcast(rows.groupBy("card_id").count().where(F.col("count") > busy_card).select("card_id"))
    usual = rows.where("card_id IS NOT NULL").join(busy, "card_id", "left_anti")
    others = rows.join(busy, "card_id", "left_semi").unionByName(rows.where("card_id IS NULL"))
    return _journeys(_linked(usual, max_gap_minutes)).unionByName(_journeys(_linked_by_hour(others, max_gap_minutes)))


def _with_start(rows: DataFrame, max_gap_minutes: int) -> DataFrame:
    """``__start``: the transaction, where it begins a journey."""
    prev = F.col("__prev_out")
    continues = (
        prev.isNotNull()
        & (F.col("tap_in_time") >= prev)
        & (F.col("tap_in_time") <= F.timestamp_add("MINUTE", F.lit(max_gap_minutes), prev))
    )
    return rows.withColumn("__start", F.when(~continues, F.col("transaction_id")))


def _linked(rows: DataFrame, max_gap_minutes: int) -> DataFrame:
    """The trips with their ``journey_id``, by windows over each card.  Trips
    without a time come last and continue no earlier journey."""
    rows = rows.withColumn("__undated", F.col("tap_in_time").isNull())
    card = Window.partitionBy("card_id").orderBy("__undated", "tap_in_time", "transaction_id")
    flagged = _with_start(rows.withColumn("__prev_out", F.lag("tap_out_time").over(card)), max_gap_minutes)
    so_far = Window.partitionBy("card_id", "__undated").orderBy("tap_in_time", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("journey_id", F.last("__start", ignorenulls=True).over(so_far))


def _linked_by_hour(rows: DataFrame, max_gap_minutes: int) -> DataFrame:
    """The same per card and hour of tap-in: the previous tap-out comes from
    :func:`~tapline.operators.sequence.previous_in_sequence`, the journey start
    is carried forward inside each hour by a window, and into later hours from a
    small per-hour table.
    """
    order = ["tap_in_time", "transaction_id"]
    rows = rows.withColumn("__seg", floor_div(micros_since_epoch("tap_in_time"), 3_600_000_000))
    flagged = _with_start(previous_in_sequence(rows, ["card_id"], order, "tap_out_time", "__prev_out", F.col("__seg")), max_gap_minutes)
    in_seg = Window.partitionBy("card_id", "__seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("__local", F.last("__start", ignorenulls=True).over(in_seg))
    key = F.struct(*[F.col(c) for c in order])
    seg_last = (
        flagged.where(F.col("__start").isNotNull())
        .groupBy("card_id", "__seg")
        .agg(F.max_by("__start", key).alias("__seg_last"))
    )
    segs = flagged.select("card_id", "__seg").distinct().join(seg_last, ["card_id", "__seg"], "left")
    earlier = Window.partitionBy("card_id").orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = segs.select("card_id", "__seg", F.last("__seg_last", ignorenulls=True).over(earlier).alias("__carry"))
    return local.join(carry, ["card_id", "__seg"], "left").withColumn(
        "journey_id", F.coalesce(F.col("__local"), F.col("__carry"))
    )


def _journeys(linked: DataFrame) -> DataFrame:
    """One row per journey of the linked trips."""
    key = F.struct("tap_in_time", "transaction_id")
    return linked.groupBy("card_id", "journey_id").agg(
        F.to_date(F.min("tap_in_time")).alias("journey_date"),
        F.min("tap_in_time").alias("start_time"),
        F.max_by("tap_out_time", key).alias("end_time"),
        F.count(F.lit(1)).alias("legs"),
        (F.count(F.lit(1)) - 1).alias("transfers"),
        F.min_by("tap_in_stop_id", key).alias("first_stop_id"),
        F.max_by("tap_out_stop_id", key).alias("last_stop_id"),
        F.size(F.collect_set("corridor_id")).cast("long").alias("corridors"),
        F.sum("pay_amount").alias("total_fare"),
    )


# Fare levels of the network in rupiah: free, the flat fare and the premium fare.
FARE_LEVELS = {"free_trips": 0.0, "flat_fare_trips": 3500.0, "premium_trips": 20000.0}


def card_fare_profile(trips: DataFrame) -> DataFrame:
    """Per card, trips at each fare level, to tell concession cards from regular ones.

    Columns: ``card_id``, ``trips``, one count per fare level (free, flat
    3500, premium 20000), ``other_fare_trips`` (any other recorded fare),
    ``unknown_fare_trips`` (no fare recorded), ``total_spent`` and
    ``free_share`` (free trips over trips).  One aggregation, combined
    map-side, so a very active card costs no more than any other.
    """
    fare = F.col("pay_amount")
    levels = list(FARE_LEVELS.values())
    counts = [F.count_if(fare == F.lit(v)).alias(name) for name, v in FARE_LEVELS.items()]
    out = trips.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("trips"),
        *counts,
        F.count_if(fare.isNotNull() & ~fare.isin(levels)).alias("other_fare_trips"),
        F.count_if(fare.isNull()).alias("unknown_fare_trips"),
        F.sum("pay_amount").alias("total_spent"),
    )
    return out.withColumn("free_share", F.col("free_trips") / F.col("trips"))


def fare_class_revenue(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Trips, riders and revenue per day and fare class, to tell free
    corridors from missing revenue.

    A trip takes the class its corridor had on the trip's day by the validity
    ranges of ``history``; trips that no range covers have none.  Trips without
    a fare and trips with an unknown fare are counted apart.
    """
    ranges = history.select(F.col("corridor_id").alias("__corridor"), "fare_class", "is_active", "valid_from", "valid_to")
    valid = (F.col("valid_from") <= F.col("trip_date")) & (F.col("valid_to").isNull() | (F.col("trip_date") < F.col("valid_to")))
    classed = trips.select("trip_date", "corridor_id", "card_id", "pay_amount").join(
        ranges, (F.col("corridor_id") == F.col("__corridor")) & valid, "left"
    )
    return classed.groupBy("trip_date", "fare_class", "is_active").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("card_id").alias("unique_riders"),
        F.sum("pay_amount").alias("total_revenue"),
        F.count_if(F.col("pay_amount") == 0).alias("zero_fare_trips"),
        F.count_if(F.col("pay_amount").isNull()).alias("unknown_fare_trips"),
    )


def corridor_revenue_per_km(trips: DataFrame) -> DataFrame:
    """Revenue per kilometre travelled on each corridor.

    Only trips with both a fare and a distance are measured.  A corridor on
    which no trip has a fare above 0 is marked as free.
    """
    measured = F.col("pay_amount").isNotNull() & F.col("distance_km").isNotNull()
    per_corridor = trips.groupBy("corridor_id").agg(
        (F.count_if(F.col("pay_amount") > 0) == 0).alias("is_free"),
        F.count_if(measured).alias("measured_trips"),
        F.coalesce(F.sum(F.when(measured, F.col("distance_km"))), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum(F.when(measured, F.col("pay_amount"))), F.lit(0.0)).alias("revenue"),
    )
    return per_corridor.withColumn("revenue_per_km", F.try_divide("revenue", "total_km"))
