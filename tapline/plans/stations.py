"""What stop positions tell: platforms that form a station, and where riders
without a tap-out got off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tapline.operators.places import linked_groups, pairs_within
from tapline.storage import checkpoint_root


def interchange_stations(stops: DataFrame, trips: DataFrame, walk_km: float = 0.15) -> DataFrame:
    """Stops within walking distance joined into stations, however long the
    chain, with boardings, riders and corridors per station.

    A stop without a known position is a station by itself.
    """
    a, b = (stops.select(F.col("stop_id").alias(f"{n}_id"), F.col("lat").alias(f"{n}_lat"), F.col("lon").alias(f"{n}_lon")) for n in "ab")
    near = pairs_within(a, b, walk_km, ["a_lat", "a_lon"], ["b_lat", "b_lon"]).where("a_id != b_id")
    members = linked_groups(stops.select(F.col("stop_id").alias("node")).distinct(), near.select(F.col("a_id").alias("node"), F.col("b_id").alias("near")))
    members = members.select(F.col("node").alias("tap_in_stop_id"), F.col("group").alias("station_id"))

    used = trips.select("tap_in_stop_id", "card_id", "corridor_id").join(members, "tap_in_stop_id").groupBy("station_id").agg(
        F.count("*").alias("boardings"), F.count_distinct("card_id").alias("unique_riders"), F.count_distinct("corridor_id").alias("corridors_served")
    )
    stations = members.groupBy("station_id").agg(F.sort_array(F.collect_list("tap_in_stop_id")).alias("stop_ids"))
    return stations.join(used, "station_id", "left").fillna(0, ["boardings", "unique_riders", "corridors_served"])


#: Trips without any trace of a tap-out.
WITHOUT_TAP_OUT = "tap_out_stop_id IS NULL AND tap_out_time IS NULL"


def with_inferred_stops(trips: DataFrame, inferred: DataFrame) -> DataFrame:
    """All trips of a table partitioned by day with their ``inferred_stop_id``.

    Only trips without a tap-out are looked up and moved; the others stay in the
    order of the table.
    """
    recorded = trips.where(f"NOT ({WITHOUT_TAP_OUT})").withColumn("inferred_stop_id", F.lit(None).cast("string"))
    unknown = trips.where(WITHOUT_TAP_OUT).join(inferred.select("transaction_id", "inferred_stop_id"), "transaction_id", "left")
    return unknown.hint("rebalance", "trip_date").unionByName(recorded)


def inferred_tap_outs(trips: DataFrame, stops: DataFrame, walk_km: float = 1.0) -> DataFrame:
    """Where riders without a recorded tap-out got off.

    Riders mostly go on from near where they left.  So the stop is that of the
    trip's corridor which is nearest to the card's next tap-in of the day; after
    the last trip, to the first one, since riders return.  Both ``inferred_stop_id``
    and ``walk_km`` are NULL where no such stop lies within ``walk_km``.
    """
    day = Window.partitionBy("card_id", "trip_date").orderBy("tap_in_time", "transaction_id")
    tap = F.struct("transaction_id", "tap_in_lat", "tap_in_lon")
    first = F.first(tap).over(day)
    following = F.coalesce(F.lead(tap).over(day), F.when(F.row_number().over(day) > 1, first))
    ordered = trips.select("transaction_id", "corridor_id", "tap_in_stop_id", "tap_out_stop_id", "tap_out_time", following.alias("next"))
    unknown = ordered.where(WITHOUT_TAP_OUT).select(
        "transaction_id", "corridor_id", "tap_in_stop_id", F.col("next.transaction_id").alias("next_transaction_id"),
        F.col("next.tap_in_lat").alias("next_lat"), F.col("next.tap_in_lon").alias("next_lon"),
    )
    # Read twice: for the stops near by, and for the trips without any.
    checkpoint_root(trips.sparkSession)
    unknown = unknown.checkpoint()

    ends = F.explode(F.array("tap_in_stop_id", "tap_out_stop_id")).alias("stop_id")
    served = trips.select("corridor_id", ends).distinct().join(stops.select("stop_id", "lat", "lon"), "stop_id")
    near = pairs_within(unknown, served, walk_km, ["next_lat", "next_lon"], ["lat", "lon"], on=["corridor_id"])
    near = near.where(~F.col("stop_id").eqNullSafe(F.col("tap_in_stop_id")))
    nearest = near.groupBy("transaction_id").agg(F.min(F.struct("km", "stop_id")).alias("nearest"))
    return unknown.join(nearest, "transaction_id", "left").select(
        "transaction_id", "corridor_id", "next_transaction_id", F.col("nearest.stop_id").alias("inferred_stop_id"), F.col("nearest.km").alias("walk_km")
    )
