"""Checks of deliveries on small feeds made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline import jobs
from tapline.plans import deliveries, usage
from tapline.plans.deliveries import DeliveredTransactions, export_csv, out_of_order_taps, table_differences
from tapline.plans.staging import clean_taps
from tapline.quality.deviations import moving_deviations
from tapline.storage import Warehouse

NAMES = ["feed_rows", "csv_rows", "missing_rows", "extra_rows"]


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return jobs.taps(spark, sf0001)


def at(day, hour=0, second=0):
    return dt.datetime(2023, 4, day, hour, 0, second)


def test_texts_survive_the_csv_export(spark):
    texts = [None, "", " ", " both ", '"', 'a "b", c', "\\", "\\N", "\\\\n", "\\n", "line\nbreak", "\r\n", "\r", ",", "'", "é😀", "#", "null", "x\\", '\\"']
    rows = [(t, 0.1 + i / 3, i if i % 2 else None, at(1, 5).replace(microsecond=i)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "t string, d double, i int, at timestamp_ntz")
    back = export_csv(table, "made_up", Warehouse(spark))
    assert back.schema.simpleString() == table.schema.simpleString()
    assert sorted(back.collect(), key=lambda r: r.d) == [tuple(r) for r in rows]
    assert [tuple(r) for r in table_differences(table, back, "at", NAMES).collect()] == [(dt.date(2023, 4, 1), len(texts), len(texts), 0, 0)]


def test_changed_lost_and_doubled_rows_are_found(spark):
    rows = [(f"{d}-{i}", None if i == 3 else "x", at(d)) for d in (1, 2, 3, 4, 5) for i in range(5)]
    table = spark.createDataFrame(rows, "id string, v string, at timestamp_ntz")
    changed = [r for r in rows if r[0] != "2-1"] + [rows[10]]
    changed = [(i, "" if i == "4-3" else v, t) for i, v, t in changed if t != at(5)]
    found = table_differences(table, spark.createDataFrame(changed, table.schema), "at", NAMES)
    assert sorted(map(tuple, found.collect())) == [
        (dt.date(2023, 4, 1), 5, 5, 0, 0),
        (dt.date(2023, 4, 2), 5, 4, 1, 0),
        (dt.date(2023, 4, 3), 5, 6, 0, 1),
        (dt.date(2023, 4, 4), 5, 5, 1, 1),
        (dt.date(2023, 4, 5), 5, 0, 5, 0),
    ]


def test_lost_doubled_and_foreign_trips_show_up(spark, feed):
    trips = clean_taps(feed).select("transaction_id")
    first, second = [r[0] for r in trips.orderBy("transaction_id").limit(2).collect()]
    published = trips.where(F.col("transaction_id") != first).unionByName(trips.where(F.col("transaction_id") == second))
    published = published.unionByName(spark.createDataFrame([("never delivered",)], "transaction_id string"))
    found = deliveries.delivery_reconciliation(feed, published).collect()
    assert sum(abs(r.difference) for r in found) in (1, 3)  # the first two may share a day
    assert [(r.raw_rows, r.trips, r.difference) for r in found if r.load_date is None] == [(0, 1, -1)]


def test_a_delivery_meets_its_history_without_a_shuffle(spark, feed):
    log = DeliveredTransactions(spark, "made_up_deliveries")
    days = [r[0] for r in feed.select(deliveries.load_date()).distinct().orderBy("load_date").collect()]
    for day in days[:3]:
        log.store(feed.where(F.to_date("loadedAt") == F.lit(day)))
    found = log.repeated(days[2], days[2])
    before = sorted(found.collect())
    assert "Exchange" not in found._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange hashpartitioning(transID" not in found._jdf.queryExecution().executedPlan().toString()
    log.store(feed.where(F.to_date("loadedAt") == F.lit(days[2])))
    log.store(feed.where(F.to_date("loadedAt") == F.lit(days[3])))
    assert sorted(log.repeated(days[2], days[2]).collect()) == before


def test_buckets_grow_with_the_deliveries(spark):
    few, many = (DeliveredTransactions(spark, f"made_up_{n}", expected_rows=n) for n in (10, 20_000_001))
    assert (few.buckets, many.buckets) == (8, 21)


def test_repeats_with_and_without_news(spark):
    rows = [("a", 1.0, at(1)), ("a", 1.0, at(2)), ("a", 1.0, at(2, 1)), ("a", None, at(3)), ("a", None, at(4)), ("b", 1.0, at(2)), ("b", 1.0, at(2))]
    log = DeliveredTransactions(spark, "made_up_repeats")
    log.store(spark.createDataFrame(rows, "transID string, payAmount double, loadedAt timestamp_ntz"))
    day = lambda d: dt.date(2023, 4, d)
    assert sorted(map(tuple, log.repeated(day(1), day(4)).collect())) == [
        ("a", day(2), day(1), 2, 1, True),
        ("a", day(3), day(1), 1, 3, False),
        ("a", day(4), day(1), 1, 4, True),
    ]


def test_only_taps_more_than_a_day_behind_are_out_of_order(spark):
    rows = [("first", at(9), at(1)), ("same instant", at(1), at(1)), ("a day", at(8), at(2)), ("more", at(7, 23, 59), at(2)), ("newest", at(20), at(2)), ("later", at(12), at(3))]
    feed = spark.createDataFrame([(i, tap, load) for i, tap, load in rows], "transID string, tapInTime timestamp_ntz, loadedAt timestamp_ntz")
    found = {r.transID: r.behind_hours for r in out_of_order_taps(feed).collect()}
    assert found == {"more": pytest.approx(24 + 3541 / 3600), "later": 192.0}


def test_periods_are_judged_by_day_week_and_month(spark):
    def rows(period, values):
        start = dt.date(2022, 1, 3)
        step = {"day": lambda i: start + dt.timedelta(i), "week": lambda i: start + dt.timedelta(7 * i + 6), "month": lambda i: dt.date(2022 + i // 12, i % 12 + 1, 28)}
        return spark.createDataFrame([("g", step[period](i), float(v)) for i, v in enumerate(values) if v], "g string, d date, v double")

    first_day = {"day": dt.date(2022, 1, 15), "week": dt.date(2022, 3, 28), "month": dt.date(2023, 1, 1)}
    for period in first_day:
        # Steady but for the last but one; nothing in the fourth period.
        table = rows(period, [10, 12, 10, 0, 10, 12, 10, 12, 10, 12, 10, 12, 90, 10])
        found = moving_deviations(table, F.sum("v"), "d", ["g"], period=period, trend=6, differences=False).collect()
        assert [(r.period, r.total) for r in found] == [(first_day[period], 90.0)]
        assert found[0].sigma == pytest.approx((90 - 11) / (6 / 5) ** 0.5)
    # Against two periods before, the alternation is no change at all, but for one.
    table = rows("day", [10, 20, 11, 20, 10, 21, 10, 20, 40, 20])
    found = moving_deviations(table, F.sum("v"), "d", ["g"], lookback=2, trend=5).collect()
    assert [(r.total, r.judged) for r in found] == [(40.0, 30.0)]
    found = moving_deviations(table, F.sum("v"), "d", ["g"], lookback=2, trend=5, logs=True).collect()
    assert [round(r.judged, 3) for r in found] == [1.386]


def test_riders_of_any_window_come_from_daily_sketches(spark):
    trips = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "busy").when(F.col("id") < 60, "quiet").otherwise("busy").alias("corridor_id"),
        F.date_add(F.lit("2023-04-01").cast("date"), (F.col("id") % 40).cast("int")).alias("trip_date"),
        (F.xxhash64("id") % 20_000).cast("string").alias("card_id"),
    )
    found = usage.active_riders(usage.rider_sketches(trips)).collect()
    assert len(found) == 80
    rows = trips.collect()
    for r in found[::7] + [r for r in found if r.corridor_id == "quiet"]:
        for length, estimate in ((1, r.riders_1d), (7, r.riders_7d), (30, r.riders_30d)):
            within = [x.card_id for x in rows if x.corridor_id == r.corridor_id and 0 <= (r.trip_date - x.trip_date).days < length]
            exact = len(set(within))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
        assert r.trips_30d == len(within)
        assert r.unique_share == (r.riders_30d / r.trips_30d if r.trips_30d else None)


def test_a_trip_past_midnight_counts_on_both_days(spark):
    rows = [(at(1, 23), at(2, 1)), (at(1, 22), at(1, 23)), (at(2, 0), at(2, 2)), (at(2, 5), at(2, 5)), (at(2, 6), None), (at(2, 8), at(4, 0))]
    trips = spark.createDataFrame(rows, "tap_in_time timestamp_ntz, tap_out_time timestamp_ntz")
    assert sorted(map(tuple, usage.trips_under_way(trips).collect())) == [
        (dt.date(2023, 4, 1), 1, at(1, 22), 2.0),
        (dt.date(2023, 4, 2), 2, at(2), 19.0),
        (dt.date(2023, 4, 3), 1, at(3), 24.0),
    ]


def test_an_empty_feed_gives_empty_reports(spark, feed, sf0001, scratch_dir):
    feed.limit(0).write.parquet(f"{scratch_dir}/taps.parquet")
    for name in ("stops", "taps_archive"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.redelivered_transactions, jobs.incremental_marts, jobs.out_of_order_taps, jobs.active_riders, jobs.off_route_taps, jobs.trips_under_way):
        assert job(spark, scratch_dir).count() == 0
