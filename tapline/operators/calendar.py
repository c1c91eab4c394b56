"""Calendar attributes, relative period tags, a date dimension and a
52/53-week fiscal calendar with 4-5-4 periods.

All tables are derived from a DataFrame of dates inside Spark; nothing is
collected to size them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.functions.time import iso_day_of_week, iso_week_start, ntz_literal, week_start_sunday


def _d(c) -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def day_attributes(df: DataFrame, date: str) -> DataFrame:
    """Weekday numbers (ISO Monday 1, and Sunday 1), day of month and year,
    English short day and month names, year and month."""
    d = _d(date)
    return df.withColumns(
        {
            "iso_day_of_week": iso_day_of_week(d),
            "day_of_week": F.dayofweek(d).cast("int"),
            "day_of_month": F.dayofmonth(d).cast("int"),
            "day_of_year": F.dayofyear(d).cast("int"),
            "day_name": F.date_format(d, "EEE"),
            "month_name": F.date_format(d, "MMM"),
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("int"),
        }
    )


def week_attributes(df: DataFrame, date: str) -> DataFrame:
    """Sunday-start week bounds with ``ceil(day_of_year / 7)``, and ISO week
    bounds with the ISO 8601 week number."""
    d = _d(date)
    ws = week_start_sunday(d)
    iws = iso_week_start(d)
    return df.withColumns(
        {
            "week_start": ws,
            "week_end": F.date_add(ws, 6),
            "week_of_year": F.ceil(F.dayofyear(d) / 7).cast("int"),
            "iso_week_start": iws,
            "iso_week_end": F.date_add(iws, 6),
            "iso_week_of_year": F.weekofyear(d).cast("int"),
        }
    )


def relative_period_tags(df: DataFrame, date: str, as_of: _dt.date) -> DataFrame:
    """Distance of each date from ``as_of`` in days, Monday weeks and months."""
    d = _d(date)
    ref = F.to_date(ntz_literal(as_of))
    week_offset = (F.datediff(iso_week_start(d), iso_week_start(ref)) / 7).cast("int")
    month_offset = ((F.year(d) - F.year(ref)) * 12 + F.month(d) - F.month(ref)).cast("int")
    return df.withColumns(
        {
            "days_offset": F.datediff(d, ref).cast("int"),
            "week_offset": week_offset,
            "month_offset": month_offset,
            "is_last_week": week_offset == -1,
            "is_last_month": month_offset == -1,
        }
    )


def relative_month(as_of: _dt.date, n: int) -> dict[str, Column]:
    """First day, English name and number of the month ``n`` months from ``as_of``."""
    start = F.trunc(F.add_months(F.to_date(ntz_literal(as_of)), n), "month")
    return {"month_start": start, "month_name": F.date_format(start, "MMMM"), "month_number": F.month(start)}


def shift_days(df: DataFrame, date: str, n: int, out: str) -> DataFrame:
    """A date moved by ``n`` days (negative for the past)."""
    return df.withColumn(out, F.date_add(_d(date), n))


def dates_between(bounds: DataFrame, lo: str, hi: str, name: str = "date_day") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive, for each bounds row."""
    return bounds.select(F.explode(F.sequence(_d(lo), _d(hi))).alias(name))


def base_dates(
    spark, start_date: _dt.date | None = None, end_date: _dt.date | None = None,
    n_dateparts: int | None = None, datepart: str = "day", as_of: _dt.date | None = None,
) -> DataFrame:
    """Timestamp spine ``date_<part>`` from ``start_date`` up to, not
    including, ``end_date``; or from ``n_dateparts`` periods before ``as_of``
    up to the day after it."""
    from tapline.operators.reshape import date_spine_between

    if n_dateparts is not None:
        ref = F.to_date(ntz_literal(as_of or _dt.date.today()))
        months = {"day": None, "week": None, "month": 1, "quarter": 3, "year": 12}[datepart]
        lo = F.date_sub(ref, n_dateparts * (7 if datepart == "week" else 1)) if months is None else F.add_months(
            ref, -n_dateparts * months
        )
        hi = F.date_add(ref, 1)
    else:
        lo, hi = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    one = spark.range(1).select(lo.alias("lo"), hi.alias("hi"))
    spine = one.select(F.explode(date_spine_between(F.col("lo"), F.col("hi"), datepart)).alias("d"))
    return spine.select(F.col("d").cast("timestamp_ntz").alias(f"date_{datepart}"))


def _last_day_of(unit: str, d: Column) -> Column:
    start = F.trunc(d, unit)
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    return F.date_sub(F.add_months(start, months), 1)


def date_dimension(days: DataFrame, date: str = "date_day") -> DataFrame:
    """The 36-column calendar dimension of the given days.

    Prior-year days are one year back and 364 days back; weeks start on
    Sunday (``week_*``) and Monday (``iso_week_*``); week numbers are
    ``ceil(day_of_year / 7)`` and ISO; month, quarter and year bounds.
    """
    d = _d(date)
    base = days.select(
        d.alias("date_day"),
        F.add_months(d, -12).alias("prior_year_date_day"),
        F.date_sub(d, 364).alias("prior_year_over_year_date_day"),
    )
    dd, py, pyoy = F.col("date_day"), F.col("prior_year_date_day"), F.col("prior_year_over_year_date_day")
    return base.select(
        "date_day",
        F.date_sub(dd, 1).alias("prior_date_day"),
        F.date_add(dd, 1).alias("next_date_day"),
        "prior_year_date_day",
        "prior_year_over_year_date_day",
        F.dayofweek(dd).cast("int").alias("day_of_week"),
        iso_day_of_week(dd).alias("day_of_week_iso"),
        F.date_format(dd, "EEEE").alias("day_of_week_name"),
        F.date_format(dd, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(dd).cast("int").alias("day_of_month"),
        F.dayofyear(dd).cast("int").alias("day_of_year"),
        week_start_sunday(dd).alias("week_start_date"),
        F.date_add(week_start_sunday(dd), 6).alias("week_end_date"),
        week_start_sunday(pyoy).alias("prior_year_week_start_date"),
        F.date_add(week_start_sunday(pyoy), 6).alias("prior_year_week_end_date"),
        F.ceil(F.dayofyear(dd) / 7).cast("int").alias("week_of_year"),
        iso_week_start(dd).alias("iso_week_start_date"),
        F.date_add(iso_week_start(dd), 6).alias("iso_week_end_date"),
        iso_week_start(pyoy).alias("prior_year_iso_week_start_date"),
        F.date_add(iso_week_start(pyoy), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(dd).cast("int").alias("iso_week_of_year"),
        F.ceil(F.dayofyear(pyoy) / 7).cast("int").alias("prior_year_week_of_year"),
        F.weekofyear(pyoy).cast("int").alias("prior_year_iso_week_of_year"),
        F.month(dd).cast("int").alias("month_of_year"),
        F.date_format(dd, "MMMM").alias("month_name"),
        F.date_format(dd, "MMM").alias("month_name_short"),
        F.trunc(dd, "month").alias("month_start_date"),
        _last_day_of("month", dd).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        _last_day_of("month", py).alias("prior_year_month_end_date"),
        F.quarter(dd).cast("int").alias("quarter_of_year"),
        F.trunc(dd, "quarter").alias("quarter_start_date"),
        _last_day_of("quarter", dd).alias("quarter_end_date"),
        F.year(dd).cast("int").alias("year_number"),
        F.trunc(dd, "year").alias("year_start_date"),
        _last_day_of("year", dd).alias("year_end_date"),
    )


def fiscal_year_close(year: Column, month: int = 12, week_start_day: int = 1) -> Column:
    """Last day of the fiscal year that closes around the end of ``month``.

    It is the last day of a week, and the one nearest the month's end: never
    more than three days off, so it is found by stepping back from three days
    after the month's end to the end of a week.
    """
    latest = F.date_add(F.last_day(F.make_date(year, F.lit(month), F.lit(1))), 3)
    return F.date_sub(latest, F.pmod(F.dayofweek(latest) - week_start_day + 1, F.lit(7)))


def fiscal_year_dates(
    dim: DataFrame, year_end_month: int = 12, week_start_day: int = 1, shift_year: int = 1
) -> DataFrame:
    """Fiscal year and week of every ``date_day``; years have 52 or 53 weeks.

    Weeks start on ``week_start_day`` (1 = Sunday).  A day after the close of
    its calendar year belongs to the next fiscal year, one up to the close of
    the year before to the previous.  A fiscal year bears the number of the
    calendar year it closes in, less ``shift_year``.  All of it is arithmetic
    on the day itself, so any range of days can be labelled.
    """
    day, year = F.col("date_day"), F.year("date_day")

    def close(of: Column) -> Column:
        return fiscal_year_close(of, year_end_month, week_start_day)

    closing = F.when(day > close(year), year + 1).when(day <= close(year - 1), year - 1).otherwise(year)
    labelled = dim.select("date_day", closing.alias("closing"))
    start = F.date_add(close(F.col("closing") - 1), 1)
    week = F.date_sub(day, F.pmod(F.dayofweek(day) - week_start_day, F.lit(7)))
    return labelled.select(
        "date_day",
        (F.col("closing") - shift_year).cast("int").alias("fiscal_year_number"),
        start.alias("fiscal_year_start_date"),
        close(F.col("closing")).alias("fiscal_year_end_date"),
        week.alias("week_start_date"),
        F.date_add(week, 6).alias("week_end_date"),
        (F.floor(F.datediff(day, start) / 7) + 1).cast("int").alias("fiscal_week_of_year"),
    )


def fiscal_periods(
    dim: DataFrame, year_end_month: int = 12, week_start_day: int = 1, shift_year: int = 1
) -> DataFrame:
    """Quarters of 13 weeks in periods of 4, 5 and 4 weeks; a 53rd week is
    the fifth of the year's last period."""
    years = fiscal_year_dates(dim, year_end_month, week_start_day, shift_year)
    quarter = F.least(F.floor((F.col("fiscal_week_of_year") - 1) / 13), F.lit(3)).cast("int")
    weeks = years.withColumn("quarter", quarter).withColumn("week", F.col("fiscal_week_of_year") - F.col("quarter") * 13)
    week = F.col("week")
    period = F.when(week <= 4, 1).when(week <= 9, 2).otherwise(3)
    before = F.when(week <= 4, 0).when(week <= 9, 4).otherwise(9)
    return weeks.select(
        "date_day", "fiscal_year_number", "week_start_date", "week_end_date", "fiscal_week_of_year",
        (week - before).cast("int").alias("fiscal_week_of_period"),
        (F.col("quarter") * 3 + period).cast("int").alias("fiscal_period_number"),
        (F.col("quarter") + 1).cast("int").alias("fiscal_quarter_number"),
        period.cast("int").alias("fiscal_period_of_quarter"),
    )
