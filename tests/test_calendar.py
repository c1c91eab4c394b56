"""Calendar tables and date attributes against hand-computed values."""

import datetime as dt

from pyspark.sql import functions as F

from tapline.operators import calendar as C
from tapline.operators.reshape import date_spine, generate_series


def dim_for(spark, lo, hi):
    bounds = spark.createDataFrame([(lo, hi)], "lo date, hi date")
    return C.date_dimension(C.dates_between(bounds, "lo", "hi"))


def test_date_dimension_known_days(spark):
    dim = {r["date_day"]: r for r in dim_for(spark, dt.date(2020, 11, 28), dt.date(2021, 1, 2)).collect()}
    sun = dim[dt.date(2020, 11, 29)]
    assert (sun["day_of_week"], sun["day_of_week_iso"], sun["day_of_week_name"]) == (1, 7, "Sunday")
    assert sun["week_start_date"] == dt.date(2020, 11, 29) and sun["iso_week_start_date"] == dt.date(2020, 11, 23)
    assert sun["prior_year_date_day"] == dt.date(2019, 11, 29)
    assert sun["prior_year_over_year_date_day"] == dt.date(2019, 12, 1)
    nyd = dim[dt.date(2021, 1, 1)]
    assert (nyd["iso_week_of_year"], nyd["week_of_year"], nyd["day_of_year"]) == (53, 1, 1)
    assert (nyd["quarter_of_year"], nyd["quarter_end_date"], nyd["month_name_short"]) == (1, dt.date(2021, 3, 31), "Jan")
    assert nyd["year_end_date"] == dt.date(2021, 12, 31) and nyd["month_end_date"] == dt.date(2021, 1, 31)
    assert len(dim_for(spark, dt.date(2020, 1, 1), dt.date(2020, 12, 31)).columns) == 36


def test_fiscal_years_have_52_or_53_weeks_and_454_periods(spark):
    fp = C.fiscal_periods(dim_for(spark, dt.date(2014, 1, 1), dt.date(2026, 12, 31)))
    years = fp.groupBy("fiscal_year_number").agg(
        F.count(F.lit(1)).alias("days"), F.max("fiscal_week_of_year").alias("weeks"),
        F.min("date_day").alias("first"), F.max("date_day").alias("last"),
    ).orderBy("fiscal_year_number").collect()
    # The first and the last fiscal year reach past the dimension's ends.
    years = years[1:-1]
    assert len(years) >= 10
    assert {r["days"] for r in years} <= {364, 371}
    assert any(r["weeks"] == 53 for r in years) and any(r["weeks"] == 52 for r in years)
    for a, b in zip(years, years[1:]):
        assert b["first"] == a["last"] + dt.timedelta(days=1)
        assert a["last"].weekday() == 5  # fiscal years end on a Saturday
    complete = fp.where(F.col("fiscal_year_number").isin([r["fiscal_year_number"] for r in years]))
    weeks_per_period = {
        (r["fiscal_period_number"], r["n"])
        for r in complete.where("fiscal_week_of_year <= 52")
        .groupBy("fiscal_year_number", "fiscal_period_number")
        .agg((F.count(F.lit(1)) / 7).cast("int").alias("n"))
        .collect()
    }
    assert {p: n for p, n in weeks_per_period} == {1: 4, 2: 5, 3: 4, 4: 4, 5: 5, 6: 4, 7: 4, 8: 5, 9: 4, 10: 4, 11: 5, 12: 4}
    w53 = complete.where("fiscal_week_of_year = 53").select("fiscal_period_number", "fiscal_quarter_number").distinct().collect()
    assert [tuple(r) for r in w53] == [(12, 4)]


def test_fiscal_years_worked_by_hand(spark):
    # Saturdays nearest to 31 December: 28 Dec 2019, 2 Jan 2021, 1 Jan 2022, 31 Dec 2022, 30 Dec 2023.
    days = {
        dt.date(2019, 12, 28): (2018, 52), dt.date(2019, 12, 29): (2019, 1), dt.date(2021, 1, 2): (2019, 53),
        dt.date(2021, 1, 3): (2020, 1), dt.date(2022, 1, 1): (2020, 52), dt.date(2022, 12, 31): (2021, 52),
        dt.date(2023, 12, 30): (2022, 52), dt.date(2023, 12, 31): (2023, 1),
    }
    dim = spark.createDataFrame([(d,) for d in days], "date_day date")
    found = {r["date_day"]: (r["fiscal_year_number"], r["fiscal_week_of_year"]) for r in C.fiscal_periods(dim).collect()}
    assert found == days


def test_spines_and_base_dates(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 10))], "lo date, hi date")
    days = [r[0] for r in date_spine(bounds, "lo", "hi").collect()]
    assert days[0] == dt.date(2024, 1, 1) and days[-1] == dt.date(2024, 1, 9) and len(days) == 9
    base = C.base_dates(spark, n_dateparts=3, datepart="day", as_of=dt.date(2024, 1, 10)).collect()
    assert [r[0].date() for r in base] == [dt.date(2024, 1, d) for d in (7, 8, 9, 10)]
    assert generate_series(spark, 5).count() == 5


def test_relative_tags(spark):
    df = spark.createDataFrame([(dt.date(2023, 4, 24),), (dt.date(2023, 3, 31),)], "d date")
    tags = {r["d"]: r for r in C.relative_period_tags(df, "d", dt.date(2023, 5, 1)).collect()}
    assert tags[dt.date(2023, 4, 24)]["is_last_week"] and tags[dt.date(2023, 4, 24)]["days_offset"] == -7
    assert tags[dt.date(2023, 3, 31)]["month_offset"] == -2 and not tags[dt.date(2023, 3, 31)]["is_last_month"]
