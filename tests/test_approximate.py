"""Approximate answers stay within their promised error of the exact ones."""

import math

from pyspark.sql import functions as F

from tapline.plans import analyses as A
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import read_taps


def test_approx_quantiles_rank_error(spark, sf001):
    trips = enrich_trips(clean_taps(read_taps(spark, f"{sf001}/taps.parquet")))
    approx = {r["corridor_id"]: r for r in A.approx_duration_quantiles(trips).collect()}
    values = {}
    for r in trips.where(F.col("duration_min").isNotNull()).select("corridor_id", "duration_min").collect():
        values.setdefault(r[0], []).append(r[1])
    for cid, xs in values.items():
        n = len(xs)
        assert approx[cid]["trips_with_duration"] == n
        for q, col in [(0.5, "median_duration_min"), (0.9, "p90_duration_min")]:
            v = approx[cid][col]
            assert v in xs
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            assert below <= math.ceil((q + 0.01) * n)
            assert at_or_below >= math.floor((q - 0.01) * n)


def test_approx_riders_relative_error(spark, sf001):
    trips = enrich_trips(clean_taps(read_taps(spark, f"{sf001}/taps.parquet")))
    exact = {
        (r[0], r[1]): r[2]
        for r in trips.groupBy("trip_date", "corridor_id").agg(F.count_distinct("card_id")).collect()
    }
    for r in A.approx_unique_riders(trips).collect():
        e = exact[(r["trip_date"], r["corridor_id"])]
        assert abs(r["approx_riders"] - e) <= max(0.05 * e, 2)
