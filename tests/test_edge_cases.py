"""Hand-made taps covering the pipeline's edge cases.  All rows are made up
for the test."""

import datetime as dt

import pytest
from pyspark.sql import Row

from tapline.plans import marts as M
from tapline.plans import reports as R
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import RAW_TAPS_SCHEMA

T0 = dt.datetime(2023, 4, 3, 10, 0, 59)


def tap(tid, card="C1", corridor="1", t_in=T0, t_out=None, out_stop="H00002", lat_in=-6.2, lon_in=106.8,
        lat_out=-6.21, lon_out=106.81, fare=3500.0, loaded=None, stop="H00001", name="Stop A"):
    t_out = t_out if t_out is not None else T0 + dt.timedelta(seconds=2)
    return Row(
        transID=tid, payCardID=card, payCardBank="DKI", payCardName="made-up rider", payCardSex="F",
        payCardBirthDate=1990, corridorID=corridor, corridorName=f"Corridor {corridor}", direction=0.5,
        tapInStops=stop, tapInStopsName=name, tapInStopsLat=lat_in, tapInStopsLon=lon_in, stopStartSeq=2.5,
        tapInTime=t_in, tapOutStops=out_stop, tapOutStopsName="Stop B", tapOutStopsLat=lat_out,
        tapOutStopsLon=lon_out, stopEndSeq=-2.5, tapOutTime=t_out, payAmount=fare,
        loadedAt=loaded or (t_in + dt.timedelta(hours=1)),
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TAPS_SCHEMA)


def trips_of(spark, rows):
    return {r["transaction_id"]: r for r in enrich_trips(clean_taps(frame(spark, rows))).collect()}


def test_minute_boundaries_and_rounding(spark):
    t = trips_of(spark, [tap("A")])["A"]
    assert t["duration_min"] == 1
    assert t["direction"] == 1 and t["tap_in_seq"] == 3 and t["tap_out_seq"] == -3
    assert t["card_bank"] == "dki" and t["age_years"] == 33


def test_sunday_night_trip(spark):
    t_in = dt.datetime(2023, 4, 2, 23, 50)
    t = trips_of(spark, [tap("A", t_in=t_in, t_out=t_in + dt.timedelta(minutes=20))])["A"]
    assert t["trip_date"] == dt.date(2023, 4, 2)
    assert (t["day_of_week"], t["hour_of_day"], t["duration_min"]) == (7, 23, 20)


def test_distance_equator_degree(spark):
    t = trips_of(spark, [tap("A", lat_in=0.0, lon_in=0.0, lat_out=0.0, lon_out=1.0)])["A"]
    assert t["distance_km"] == pytest.approx(111.195)


def test_completeness_flags(spark):
    rows = [
        tap("no_stop", out_stop=None),
        tap("no_lat", lat_out=None),
        tap("no_lon", lon_out=None),
    ]
    t = trips_of(spark, rows)
    assert not t["no_stop"]["has_tap_out"] and t["no_stop"]["duration_min"] is None
    assert t["no_stop"]["distance_km"] is None
    assert t["no_lat"]["has_tap_out"] and not t["no_lat"]["is_complete_trip"]
    assert t["no_lon"]["is_complete_trip"] and t["no_lon"]["distance_km"] is None


def test_resent_version_wins_and_corridorless_version_drops(spark):
    first = tap("A", out_stop=None, fare=None, loaded=dt.datetime(2023, 4, 3, 11))
    later = tap("A", loaded=dt.datetime(2023, 4, 3, 12))
    gone_first = tap("B", loaded=dt.datetime(2023, 4, 3, 11))
    gone_later = tap("B", corridor=None, loaded=dt.datetime(2023, 4, 3, 12))
    t = trips_of(spark, [first, later, later, gone_first, gone_later])
    assert set(t) == {"A"}
    assert t["A"]["has_tap_out"] and t["A"]["pay_amount"] == 3500.0


def test_all_null_fares(spark):
    trips = enrich_trips(clean_taps(frame(spark, [tap("A", fare=None), tap("B", fare=None)])))
    d = M.daily_ridership(trips).first()
    assert d["total_revenue"] is None and d["avg_fare"] is None
    assert R.daily_totals(M.daily_ridership(trips)).first()["total_revenue"] == 0.0


def test_stop_scores(spark):
    rows = [tap("a", stop="H1", fare=None), tap("b", stop="H2", fare=100.0), tap("c", stop="H3", fare=200.0)]
    rows += [tap("d", stop="H3", fare=None)]
    sp = {r["stop_id"]: r for r in M.stop_performance(enrich_trips(clean_taps(frame(spark, rows)))).collect()}
    assert sp["H1"]["revenue_score"] == -100.0
    assert sp["H2"]["revenue_score"] == 0.0 and sp["H3"]["revenue_score"] == 100.0
    assert sp["H1"]["volume_score"] == 0.0 and sp["H3"]["volume_score"] == 100.0


def test_equal_boardings_give_null_scores(spark):
    rows = [tap("a", stop="H1"), tap("b", stop="H2")]
    sp = M.stop_performance(enrich_trips(clean_taps(frame(spark, rows)))).collect()
    assert all(r["volume_score"] is None and r["performance_score"] is None for r in sp)


def test_one_stop_two_spellings(spark):
    rows = [tap("a", stop="H1", name="Halte"), tap("b", stop="H1", name="HALTE")]
    sp = M.stop_performance(enrich_trips(clean_taps(frame(spark, rows)))).collect()
    assert len(sp) == 2


def test_demand_index(spark):
    base = dt.datetime(2023, 4, 3, 8)
    rows = [tap("x1", t_in=base)] + [tap(f"y{i}", t_in=base + dt.timedelta(hours=1)) for i in range(3)]
    surge = M.surge_analysis(enrich_trips(clean_taps(frame(spark, rows)))).collect()
    assert sorted(r["demand_index"] for r in surge) == [0.5, 1.5]


def test_rider_counts(spark):
    rows = [tap("a", t_in=T0), tap("b", t_in=T0 + dt.timedelta(days=1))]
    trips = enrich_trips(clean_taps(frame(spark, rows)))
    kpi = R.network_kpis(trips).first()
    assert kpi["rider_corridor_days"] == 2 and kpi["unique_riders"] == 1


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from tapline.sources.tables import read_taps

    taps = read_taps(spark, f"{sf0001}/taps.parquet")
    a = M.daily_ridership(enrich_trips(clean_taps(taps))).collect()
    b = M.daily_ridership(enrich_trips(clean_taps(taps.repartition(13)))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
