"""Invariants that tie the marts to the trips and the rule reports together."""

from pyspark.sql import functions as F

from tapline import jobs
from tapline.plans import marts as M
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import read_taps


def trips_of(spark, source):
    return enrich_trips(clean_taps(read_taps(spark, f"{source}/taps.parquet")))


def test_mart_totals_equal_trip_count(spark, odd_dir):
    trips = trips_of(spark, odd_dir)
    n = trips.count()
    assert M.daily_ridership(trips).agg(F.sum("total_trips")).first()[0] == n
    assert M.corridor_stats(trips).agg(F.sum("total_trips")).first()[0] == n
    assert M.surge_analysis(trips).agg(F.sum("trip_count")).first()[0] == n
    with_stop = trips.where("tap_in_stop_id is not null").count()
    assert M.stop_performance(trips).agg(F.sum("total_boardings")).first()[0] == with_stop


def test_corridor_mean_demand_index_is_one(spark, odd_dir):
    surge = M.surge_analysis(trips_of(spark, odd_dir))
    means = surge.groupBy("corridor_id").agg(F.avg("demand_index").alias("m"), F.count(F.lit(1)).alias("k"))
    for r in means.collect():
        assert abs(r["m"] - 1.0) <= 0.0005 + 1e-9, r


def test_rule_report_agrees_with_staging_report(spark, sf001):
    full = {(r["table_name"], r["rule"]): r for r in jobs.validate_rules(spark, sf001).collect()}
    assert len(full) == 62
    staging = {r["rule"]: r for r in jobs.validate_clean_taps(spark, sf001).collect()}
    for rule, r in staging.items():
        assert full[("clean_taps", rule)]["failures"] == r["failures"]
        assert full[("clean_taps", rule)]["status"] == r["status"]
    assert full[("clean_taps", "not_null_tap_in_stop_id")]["severity"] == "warn"
    trips = trips_of(spark, sf001)
    assert full[("trips", "range_duration_min")]["failures"] == trips.where(
        "duration_min < 0 or duration_min > 300"
    ).count()
    dup_stops = M.stop_performance(trips).groupBy("stop_id").count().where("count > 1").count()
    assert full[("stop_performance", "unique_stop_id")]["failures"] == dup_stops
