"""Months load apart from each other, quarantined taps are stored beside the
accepted ones, and weeks are judged by the weeks before them."""

import datetime as dt

from pyspark.sql import functions as F

from tapline import jobs
from tapline.functions.numeric import parse_number
from tapline.plans.months import MonthlyTrips, weekly_revenue_anomalies
from tapline.quality.rules import broken_rules, in_range, not_null, unique


def test_reloading_a_month_leaves_the_other(spark, sf0001, scratch_dir):
    both = jobs._months(spark, sf0001)
    store = MonthlyTrips(spark, scratch_dir)
    assert store.read() is None
    for source, rows in both.items():
        store.load(rows, source)
    before = {r["source"]: r["count"] for r in store.read().groupBy("source").count().collect()}
    files = set(store.read().where("source = 'taps'").inputFiles())

    one_day = both["taps_archive"].where(F.col("trip_date") == dt.date(2023, 3, 15))
    store.load(one_day, "taps_archive")
    store.load(one_day, "taps_archive")
    after = store.read()
    assert after.where("source = 'taps'").count() == before["taps"]
    assert {f for f in after.inputFiles() if "source=taps/" in f} == {f for f in files if "source=taps/" in f}
    assert after.where("source = 'taps_archive'").count() == one_day.count() < before["taps_archive"]


def test_accepted_and_quarantined_taps_are_all_staged_taps(spark, odd_dir):
    quarantined = jobs.quarantine_taps(spark, odd_dir).count()
    accepted = spark.table("staging.accepted_taps")
    staged = jobs.clean_taps(spark, odd_dir)
    assert accepted.columns == staged.columns
    assert accepted.count() + quarantined == staged.count()
    named = spark.table("staging.quarantined_taps").select(F.explode("broken_rules").alias("rule")).groupBy("rule").count()
    report = jobs.validate_clean_taps(spark, odd_dir).where("severity = 'error' AND failures > 0 AND rule NOT LIKE 'unique%'")
    assert {tuple(r) for r in named.collect()} == {(r["rule"], r["failures"]) for r in report.collect()}


def test_broken_rules_of_a_row(spark):
    rules = [not_null("t", "n"), in_range("t", "n", 1, 5), in_range("t", "n", hi=7, name="at_most_7")]
    rows = spark.createDataFrame([(3,), (9,), (None,)], "n int").select("n", broken_rules(rules).alias("broken"))
    assert {r["n"]: r["broken"] for r in rows.collect()} == {3: [], 9: ["at_most_7", "range_n"], None: ["not_null_n"]}
    try:
        broken_rules([unique("t", "n")])
    except ValueError as error:
        assert "unique_n" in str(error)
    else:
        raise AssertionError("a rule on whole tables was taken")


def test_weeks_are_judged_by_the_weeks_before(spark):
    monday = dt.date(2023, 1, 2)
    revenue = [100.0, 110.0, 100.0, 110.0, 100.0, 5000.0, 100.0]
    rows = [("1", monday + dt.timedelta(weeks=i), r) for i, r in enumerate(revenue)]
    rows += [("2", monday, 50.0), ("2", monday + dt.timedelta(weeks=7, days=2), 9e9)]
    trips = spark.createDataFrame(rows, "corridor_id string, trip_date date, pay_amount double")
    found = {(r["corridor_id"], r["week_start"]) for r in weekly_revenue_anomalies(trips).collect()}
    # The jump and the fall back.  Corridor 2 earns nothing after its first week, and its last week isn't over.
    assert found == {("1", monday + dt.timedelta(weeks=n)) for n in (5, 6)}
    short = trips.where(F.col("trip_date") == monday)
    assert weekly_revenue_anomalies(short).count() == 0
    assert weekly_revenue_anomalies(trips.limit(0)).count() == 0


def test_numbers_written_in_text(spark):
    texts = ["3500.0", "-2", ".5", "", "NaN", "5d", "1\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number("t").alias("n"))
    assert [r["n"] for r in rows.collect()] == [3500.0, -2.0, 0.5, None, None, None, None, None]
