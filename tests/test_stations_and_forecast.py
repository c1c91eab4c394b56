"""Stations, inferred tap-outs and the forecast."""

import pytest
from pyspark.sql import functions as F

from tapline import jobs
from tapline.operators.places import linked_groups, pairs_within
from tapline.plans.deliveries import file_row_counts
from tapline.plans.forecast import forecast_errors, ridership_forecast
from tapline.plans.marts import daily_ridership
from tapline.plans.stations import with_inferred_stops
from tapline.storage import Warehouse


def test_a_long_chain_is_one_group(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 100), (1, 2)]
    links = spark.createDataFrame(chain + [(b, a) for a, b in chain], "node long, near long")
    nodes = spark.createDataFrame([(n,) for n in {*range(100, 161), 1, 2, 3, 7}], "node long")
    found = {r.node: r.group for r in linked_groups(nodes, links).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 7: 7} | {n: 7 for n in range(100, 161)}


def test_pairs_are_found_anywhere_on_earth(spark):
    # Made-up places: by the date line, a pole, the equator, and one without a position.
    places = [(1, 10.0, 179.9999), (2, 10.0, -179.9999), (3, 89.9999, 0.5), (4, 89.9999, 179.0), (5, 0.0, 0.0), (6, 0.0, 0.001), (7, None, 3.0), (8, 0.0, 0.002)]
    one = spark.createDataFrame(places, "a int, a_lat double, a_lon double")
    other = one.toDF("b", "b_lat", "b_lon")
    found = pairs_within(one, other, 0.15, ["a_lat", "a_lon"], ["b_lat", "b_lon"]).where("a < b")
    assert {(r.a, r.b) for r in found.collect()} == {(1, 2), (3, 4), (6, 8)}


def test_recorded_stops_stay_beside_inferred_ones(spark, sf0001):
    inferred = jobs.infer_tap_outs(spark, sf0001)
    published = Warehouse(spark).table("intermediate", "trips_with_inferred_stops")
    assert published.count() == jobs.trips(spark, sf0001).count()
    assert published.where("inferred_stop_id IS NOT NULL").count() == inferred.where("inferred_stop_id IS NOT NULL").count() > 0
    assert published.where("tap_out_stop_id IS NOT NULL AND inferred_stop_id IS NOT NULL").count() == 0


def test_only_trips_without_a_tap_out_are_moved(spark):
    """Made-up trips; those with a recorded stop or time are passed on as they are."""
    trips = spark.createDataFrame([("a", "S1", None, 1), ("b", None, 5, 1), ("c", None, None, 1), ("d", None, None, 2)], "transaction_id string, tap_out_stop_id string, tap_out_time int, trip_date int")
    inferred = spark.createDataFrame([("c", "S9"), ("d", None)], "transaction_id string, inferred_stop_id string")
    found = with_inferred_stops(trips, inferred)
    assert sorted((r.transaction_id, r.inferred_stop_id) for r in found.collect()) == [("a", None), ("b", None), ("c", "S9"), ("d", None)]


@pytest.mark.parametrize("which", ["sf0001", "sf001"])
def test_the_forecast_beats_weekday_means_and_sees_no_later_day(spark, which, request):
    daily = daily_ridership(jobs.trips(spark, request.getfixturevalue(which))).checkpoint()
    found = ridership_forecast(daily, "2023-04-23")
    errors = forecast_errors(found, daily).first()
    assert 0 < errors["predicted_error"] < errors["plain_error"]
    rows = sorted(map(tuple, found.collect()))
    assert len(rows) == 7 * daily.where("trip_date <= '2023-04-23'").select("corridor_id").distinct().count()
    blind = ridership_forecast(daily.where("trip_date <= '2023-04-23'").orderBy(F.rand(1)), "2023-04-23")
    assert sorted(map(tuple, blind.collect())) == rows


def test_files_are_counted_without_reading_columns(spark, scratch_dir):
    for rows in (10, 10, 10, 7):
        spark.range(rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    counts = file_row_counts(spark.read.parquet(f"{scratch_dir}/feed"))
    assert sorted(r.difference for r in counts.collect()) == [-3, 0, 0, 0]
    assert "ReadSchema: struct<>" in counts._jdf.queryExecution().toString()
    assert {r.difference for r in file_row_counts(spark.read.parquet(f"{scratch_dir}/feed"), 7).collect()} == {0, 3}
