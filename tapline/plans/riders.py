"""How riders use the corridors: who they are, who comes back, where they
change, and how full each stretch of a corridor is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tapline.functions.time import floor_div, micros_since_epoch
from tapline.operators.sequence import next_in_sequence

# Ages outside this range come from birth years nobody checked.
TRUSTED_AGES = (15, 80)
MICROS_PER_MINUTE = 60_000_000


def rider_demographics(trips: DataFrame) -> DataFrame:
    """Trips, riders and spending by corridor, sex and ten-year age band.

    Sex ignores letter case.  Riders of unknown age, or of an age outside
    :data:`TRUSTED_AGES`, form a band of their own (NULL), so that a
    corridor's groups add up to all of its trips.
    """
    band = F.when(F.col("age_years").between(*TRUSTED_AGES), (F.floor(F.col("age_years") / 10) * 10).cast("int"))
    groups = trips.groupBy("corridor_id", F.upper("card_sex").alias("sex"), band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("card_id").alias("unique_riders"),
        F.sum("pay_amount").alias("total_spent"),
    )
    of_corridor = F.sum("trips").over(Window.partitionBy("corridor_id"))
    return groups.withColumn("trip_share", F.col("trips") / of_corridor)


def rider_retention(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per corridor, riders kept, gained and lost between two periods.

    Both inputs have ``card_id`` and ``corridor_id``; rows without a corridor
    count nowhere.  Gained riders either rode other corridors before
    (``switched_in``) or none (``new_riders``); lost ones ride others now
    (``switched_out``) or none (``lost_riders``).

    Rows shrink to one per card and corridor first, so a card's window holds
    at most as many rows as there are corridors.
    """
    sides = [(current, True), (earlier, False)]
    rides = [
        df.where(F.col("corridor_id").isNotNull()).select(
            "card_id", "corridor_id", F.lit(is_now).alias("now"), F.lit(not is_now).alias("before")
        )
        for df, is_now in sides
    ]
    per_corridor = rides[0].unionByName(rides[1]).groupBy("card_id", "corridor_id")
    cards = per_corridor.agg(F.max("now").alias("now"), F.max("before").alias("before"))
    card = Window.partitionBy("card_id")
    cards = cards.withColumns({"rides_now": F.max("now").over(card), "rode_before": F.max("before").over(card)})
    now, before = F.col("now"), F.col("before")
    return cards.groupBy("corridor_id").agg(
        F.count_if(now).alias("current_riders"),
        F.count_if(before).alias("earlier_riders"),
        F.count_if(now & before).alias("retained"),
        F.count_if(now & ~before & F.col("rode_before")).alias("switched_in"),
        F.count_if(now & ~F.col("rode_before")).alias("new_riders"),
        F.count_if(before & ~now & F.col("rides_now")).alias("switched_out"),
        F.count_if(before & ~F.col("rides_now")).alias("lost_riders"),
    )


def corridor_flow(trips: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """How often riders change from one corridor to another, and how long it takes.

    A change is a card's trip followed by its very next one within
    ``max_gap_minutes`` of the tap-out.  ``flow_share`` is a change's share of
    all changes that leave its corridor.  Each card's sequence is cut by the
    hour, so that a very busy card is spread over many tasks.
    """
    legs = trips.select(
        "card_id", "transaction_id", "corridor_id", "tap_in_time", "tap_out_time",
        F.struct("tap_in_time", "corridor_id").alias("boarding"),
    )
    hour = floor_div(micros_since_epoch("tap_in_time"), 60 * MICROS_PER_MINUTE)
    linked = next_in_sequence(legs, ["card_id"], ["tap_in_time", "transaction_id"], "boarding", "next", segment=hour)
    gap = micros_since_epoch("next.tap_in_time") - micros_since_epoch("tap_out_time")
    changes = linked.withColumn("gap", gap).where(F.col("gap").between(0, max_gap_minutes * MICROS_PER_MINUTE))
    flows = changes.groupBy(
        F.col("corridor_id").alias("from_corridor_id"), F.col("next.corridor_id").alias("to_corridor_id")
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("card_id").alias("unique_riders"),
        (F.avg("gap") / MICROS_PER_MINUTE).alias("avg_gap_min"),
    )
    leaving = F.sum("changes").over(Window.partitionBy("from_corridor_id"))
    return flows.withColumn("flow_share", F.col("changes") / leaving)


def corridor_load_profile(trips: DataFrame) -> DataFrame:
    """Passengers aboard after each stop of a corridor and direction.

    Trips count when they end at a later position than they start.  They are
    summed to one row per position before the running total, whose windows
    are therefore as long as a corridor, however many trips it has.
    """
    ridden = trips.where(F.col("direction").isNotNull() & (F.col("tap_out_seq") > F.col("tap_in_seq")))
    ends = F.array(
        F.struct(F.col("tap_in_seq").alias("stop_seq"), F.lit(1).alias("on"), F.lit(0).alias("off")),
        F.struct(F.col("tap_out_seq").alias("stop_seq"), F.lit(0).alias("on"), F.lit(1).alias("off")),
    )
    positions = (
        ridden.select("corridor_id", "direction", F.inline(ends))
        .groupBy("corridor_id", "direction", "stop_seq")
        .agg(F.sum("on").alias("boardings"), F.sum("off").alias("alightings"))
    )
    line = Window.partitionBy("corridor_id", "direction")
    so_far = line.orderBy("stop_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = positions.withColumn("load", F.sum(F.col("boardings") - F.col("alightings")).over(so_far))
    return loads.withColumn("is_peak", F.col("load") == F.max("load").over(line))
