"""Generic checks returning violating rows or groups.

Conventions: ``row_condition`` (a SQL string or Column) filters rows first;
``group_by`` makes a check per group; a predicate that evaluates to NULL
passes unless stated otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tapline.functions.time import ntz_literal
from tapline.operators.stats import with_global_aggregates


def _cond(c):
    return F.expr(c) if isinstance(c, str) else c


def _filter(df: DataFrame, row_condition) -> DataFrame:
    return df if row_condition is None else df.where(_cond(row_condition))


def _out_of_bounds(c: Column, lo=None, hi=None, strictly: bool = False) -> Column:
    if lo is None and hi is None:
        raise ValueError("at least one bound is required")
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c > F.lit(lo)) if strictly else (c >= F.lit(lo)))
    if hi is not None:
        ok = ok & ((c < F.lit(hi)) if strictly else (c <= F.lit(hi)))
    return ~ok


# ----------------------------------------------------------------- row checks


def column_pair_greater(df: DataFrame, a: str, b: str, or_equal: bool = False, row_condition=None) -> DataFrame:
    """Rows where ``a`` is not above (or equal to) ``b``; NULL comparisons pass."""
    cmp = (F.col(a) >= F.col(b)) if or_equal else (F.col(a) > F.col(b))
    return _filter(df, row_condition).where(~cmp)


def values_in_set(df: DataFrame, column: str, values: Sequence, row_condition=None) -> DataFrame:
    """Rows whose value is outside the set; NULL fails."""
    return _filter(df, row_condition).where(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def distinct_values_in_set(df: DataFrame, column: str, values: Sequence, row_condition=None) -> DataFrame:
    """Distinct values outside the set (one row each); a NULL value fails too."""
    return values_in_set(_filter(df, row_condition).select(column).distinct(), column, values)


def unique_within_record(
    df: DataFrame, columns: Sequence[str], ignore_row_if: str = "all_values_are_missing", row_condition=None
) -> DataFrame:
    """Rows whose listed columns hold fewer distinct non-NULL values than columns.

    Rows where all (or, with ``any_value_is_missing``, any) listed values are
    NULL are skipped; a partly NULL row otherwise fails.
    """
    rows = _skip_missing(_filter(df, row_condition), columns, ignore_row_if)
    distinct = F.size(F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in columns]))))
    return rows.where(distinct < len(columns))


def _skip_missing(df: DataFrame, columns: Sequence[str], ignore_row_if: str) -> DataFrame:
    if ignore_row_if == "all_values_are_missing":
        keep = F.lit(False)
        for c in columns:
            keep = keep | F.col(c).isNotNull()
    elif ignore_row_if == "any_value_is_missing":
        keep = F.lit(True)
        for c in columns:
            keep = keep & F.col(c).isNotNull()
    else:
        raise ValueError(f"unknown ignore_row_if: {ignore_row_if}")
    return df.where(keep)


def compound_unique(
    df: DataFrame, columns: Sequence[str], ignore_row_if: str = "all_values_are_missing", row_condition=None
) -> DataFrame:
    """Tuples occurring more than once, with ``n_records``; NULLs group together."""
    rows = _skip_missing(_filter(df, row_condition), columns, ignore_row_if)
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")


def like_any(column: str, patterns: Sequence[str]) -> Column:
    """True when the value matches at least one LIKE pattern (case-sensitive)."""
    hit = F.lit(False)
    for p in patterns:
        hit = hit | F.col(column).like(p)
    return hit


def matches_regex(column: str, regex: str, flags: str = "") -> Column:
    """Unanchored regular-expression search; flag ``i`` ignores case."""
    prefix = "(?i)" if "i" in flags else ""
    return F.col(column).rlike(prefix + regex)


# --------------------------------------------------------------- group checks


def not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside ``[at_least, at_most]``.

    Columns: the group keys, ``rows`` and ``share``.
    """
    g = df.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.count(column).cast("double"), F.count(F.lit(1))).alias("share"),
    )
    return g.where(_out_of_bounds(F.col("share"), at_least, at_most))


def multicolumn_sum_to_equal(
    df: DataFrame, columns: Sequence[str], sum_total, group_by: Sequence[str] = ()
) -> DataFrame:
    """Groups where the column totals do not add up to ``sum_total``.

    ``sum_total`` is a number or an aggregate Column; the comparison is on
    group totals, not single rows.  Columns: keys, ``parts_total``, ``total``.
    """
    parts = None
    for c in columns:
        s = F.sum(c)
        parts = s if parts is None else parts + s
    total = sum_total if isinstance(sum_total, Column) else F.lit(sum_total)
    g = df.groupBy(*group_by).agg(parts.alias("parts_total"), total.alias("total"))
    return g.where(~(F.col("parts_total") == F.col("total")))


def row_count_between(df: DataFrame, lo=None, hi=None, group_by: Sequence[str] = (), row_condition=None) -> DataFrame:
    """Groups (or the table) whose row count lies outside the inclusive bounds; column ``rows``."""
    g = _filter(df, row_condition).groupBy(*group_by).agg(F.count(F.lit(1)).alias("rows"))
    return g.where(_out_of_bounds(F.col("rows"), lo, hi))


def most_common_value_in_set(df: DataFrame, column: str, values: Sequence, top_n: int = 1) -> DataFrame:
    """The value ranked exactly ``top_n`` by frequency (ties by value), if outside the set.

    Columns ``value`` and ``n``; no rows when it is in the set.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.orderBy(F.col("n").desc(), F.col(column).asc()).offset(top_n - 1).limit(1)
    return ranked.select(F.col(column).alias("value"), "n").where(~F.col("value").isin(list(values)))


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values are all equal.

    Columns: keys, the single ``value`` and the group's ``rows``.  Groups with
    only NULLs pass.
    """
    g = df.groupBy(*group_by).agg(
        F.count_distinct(column).alias("__distinct"),
        F.min(column).alias("value"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where("__distinct = 1").drop("__distinct")


def distinct_count_equal(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """One row comparing distinct non-NULL counts of two columns in two tables."""
    a = df.agg(F.count_distinct(column).alias("left_count"))
    b = other.agg(F.count_distinct(other_column).alias("right_count"))
    return a.crossJoin(b).withColumn("passed", F.col("left_count") == F.col("right_count"))


def _nonzero_deviation(stddev: Column, mean: Column) -> Column:
    """A deviation that is not zero up to floating error.

    Identical values can leave a standard deviation of about 1e-17 rather
    than 0; anything below 1e-12 of the mean's magnitude counts as zero, so
    such groups pass instead of scoring enormous z-values.
    """
    return stddev > F.lit(1e-12) * F.greatest(F.lit(1.0), F.abs(mean))


def within_n_stdevs(df: DataFrame, column: str, group_by: Sequence[str], sigma: float = 3.0) -> DataFrame:
    """Groups whose sum has a z-score beyond ``sigma`` across groups.

    Mean and sample standard deviation are taken over the non-NULL group
    sums; NULL sums, and every group when the deviation is 0 (up to floating
    error) or undefined, pass.  Columns: keys, ``total``, ``z_score``.
    """
    sums = df.groupBy(*group_by).agg(F.sum(column).alias("total"))
    with_stats = with_global_aggregates(sums, __m=F.avg("total"), __s=F.stddev_samp("total"))
    z = (F.col("total") - F.col("__m")) / F.when(_nonzero_deviation(F.col("__s"), F.col("__m")), F.col("__s"))
    return with_stats.select(*group_by, "total", z.alias("z_score")).where(F.abs("z_score") > sigma)


def consistent_casing(df: DataFrame, column: str) -> DataFrame:
    """Distinct values that differ from another value only by letter case.

    One row per original value: ``value`` and ``lowered``.
    """
    distinct = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    groups = distinct.withColumn("lowered", F.lower("value"))
    counts = groups.groupBy("lowered").agg(F.count(F.lit(1)).alias("__k"))
    return groups.join(counts.where("__k > 1"), "lowered", "left_semi").select("value", "lowered")


def relationships(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, row_condition=None, parent_condition=None
) -> DataFrame:
    """Rows whose non-NULL key has no parent row (exact match).

    The conditions choose which rows need a parent and which can be one.
    """
    keys = _filter(parent, parent_condition).select(F.col(parent_column).alias("__parent")).distinct()
    child = _filter(df, row_condition).where(F.col(column).isNotNull())
    return child.join(keys, child[column] == keys["__parent"], "left_anti")


def equality(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Distinct rows found in only one table, tagged ``a_minus_b`` or ``b_minus_a``.

    Compares ``columns`` (default all of ``a``) but those in ``exclude``.
    With ``precision``, fractional numbers are rounded to so many decimals first.
    """
    cols = [c for c in columns or a.columns if c not in exclude]

    def rows(df: DataFrame) -> DataFrame:
        fractional = {f.name for f in df.schema if isinstance(f.dataType, T.FractionalType)} if precision is not None else ()
        return df.select(*[F.round(c, precision).alias(c) if c in fractional else F.col(c) for c in cols]).distinct()

    left, right = rows(a), rows(b)
    return left.subtract(right).select(F.lit("a_minus_b").alias("which_diff"), *cols).unionByName(
        right.subtract(left).select(F.lit("b_minus_a").alias("which_diff"), *cols)
    )


def recent_data(df: DataFrame, column: str, as_of: _dt.datetime, interval: _dt.timedelta) -> DataFrame:
    """Whole-table freshness.

    Rows after ``as_of`` are ignored.  One row: ``latest`` (NULL when none
    remain) and ``stale`` (true when ``latest`` is NULL or older than
    ``as_of - interval``).
    """
    as_of_lit = ntz_literal(as_of)
    threshold = ntz_literal(as_of - interval)
    latest = df.where(F.col(column) <= as_of_lit).agg(F.max(column).alias("latest"))
    return latest.withColumn("stale", F.col("latest").isNull() | (F.col("latest") < threshold))


def grouped_recent_data(
    df: DataFrame, group_by: Sequence[str], column: str, as_of: _dt.datetime, interval: _dt.timedelta
) -> DataFrame:
    """Groups whose latest value at or before ``as_of`` is older than ``as_of - interval``.

    Groups with no such row, or a NULL key, are not reported.
    """
    as_of_lit = ntz_literal(as_of)
    threshold = ntz_literal(as_of - interval)
    rows = df.where(F.col(column) <= as_of_lit)
    for k in group_by:
        rows = rows.where(F.col(k).isNotNull())
    latest = rows.groupBy(*group_by).agg(F.max(column).alias("latest"))
    return latest.where(F.col("latest") < threshold)


def sequential_values(
    df: DataFrame, column: str, group_by: Sequence[str] = (), interval: int = 1, datepart: str | None = None
) -> DataFrame:
    """Rows whose value is not the previous value (per group) plus the step.

    ``datepart`` (``day``) makes the step a number of days on a date column.
    Columns: the input's plus ``previous_value``.  Repeated values fail.
    """
    w = Window.partitionBy(*group_by).orderBy(F.col(column).asc_nulls_last())
    prev = F.lag(column).over(w)
    with_prev = df.withColumn("previous_value", prev)
    if datepart == "day":
        expected = F.date_add(F.col("previous_value"), interval)
    elif datepart is None:
        expected = F.col("previous_value") + F.lit(interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col("previous_value"))
    return with_prev.where(F.col("previous_value").isNotNull() & ~(F.col(column) == expected))


def range_overlaps(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
    gaps: str = "allowed",
    segment: Column | None = None,
) -> DataFrame:
    """Flag ranges that are inverted, empty or clash with the partition's next range.

    Rows are ordered per partition by ``lower``, ``upper`` and the tie
    breakers; ``next_lower`` is the following row's lower bound.  With
    ``gaps='allowed'`` a range clashes when ``upper > next_lower``;
    ``not_allowed`` requires ``upper = next_lower`` and ``required`` requires
    ``upper < next_lower``.  ``segment`` (non-decreasing in ``lower``) splits
    a partition's sequence so a hot partition is spread over many tasks.
    Adds ``next_lower``, ``is_inverted``, ``is_zero_length`` and
    ``overlaps_next`` and keeps every row; filter on the flags for failures.
    A range without one of its bounds counts as inverted.
    """
    from tapline.operators.sequence import next_in_sequence

    with_next = next_in_sequence(df, partition_by, [lower, upper, *tie_breakers], lower, "next_lower", segment)
    up, nxt = F.col(upper), F.col("next_lower")
    clash = {"allowed": up > nxt, "not_allowed": up != nxt, "required": up >= nxt}[gaps]
    return with_next.withColumns(
        {
            "is_inverted": F.coalesce(F.col(lower) > up, F.lit(True)),
            "is_zero_length": F.coalesce(F.col(lower) == up, F.lit(False)),
            "overlaps_next": F.coalesce(clash, F.lit(False)),
        }
    )


def unusual_days(
    df: DataFrame,
    value: Column,
    date_column: str,
    group_by: Sequence[str],
    trend_days: int = 7,
    fall: float = 3.0,
    rise: float = 3.0,
) -> DataFrame:
    """Days on which a group's total jumps or falls unusually.

    A day is judged by its growth: the logarithm of its total less that of
    the group's previous day with a positive total.  It is unusual when the
    growth lies more than ``fall`` deviations below or ``rise`` above the mean
    growth of the ``trend_days`` calendar days before it.  A group's first day
    has no growth, and a day whose trend has no spread isn't judged.

    Returns the group, ``day``, ``total``, ``growth``, ``usual_growth``,
    ``deviation`` and ``sigma``.  Windows run over one row per group and day.
    """
    days = df.groupBy(*group_by, F.to_date(date_column).alias("day")).agg(F.sum(value).alias("total"))
    days = days.withColumn("number", F.unix_date("day"))
    order = Window.partitionBy(*group_by).orderBy("number")
    level = F.when(F.col("total") > 0, F.ln(F.col("total").cast("double")))
    earlier = F.last(level, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    trend = order.rangeBetween(-trend_days, -1)
    grown = days.withColumn("growth", level - earlier)
    judged = grown.withColumns({"usual_growth": F.avg("growth").over(trend), "deviation": F.stddev_samp("growth").over(trend)})
    spread = F.when(_nonzero_deviation(F.col("deviation"), F.col("usual_growth")), F.col("deviation"))
    scored = judged.withColumn("sigma", (F.col("growth") - F.col("usual_growth")) / spread)
    return scored.where((F.col("sigma") < -fall) | (F.col("sigma") > rise)).drop("number")


def missing_days(df: DataFrame, date_column: str, start=None, end=None) -> DataFrame:
    """Days from ``start`` (inclusive) to ``end`` (exclusive) without any row.

    Bounds default to the data's smallest and largest date; the spine is
    built inside Spark from a one-row aggregate.  Column ``missing_date``.
    """
    from tapline.operators.reshape import date_spine_between

    dates = df.select(F.to_date(date_column).alias("__d")).where(F.col("__d").isNotNull())
    lo = F.lit(start).cast("date") if start is not None else F.min("__d")
    hi = F.lit(end).cast("date") if end is not None else F.max("__d")
    bounds = dates.agg(lo.alias("__lo"), hi.alias("__hi"))
    spine = bounds.select(F.explode(date_spine_between(F.col("__lo"), F.col("__hi"))).alias("missing_date"))
    present = dates.distinct()
    return spine.join(present, spine["missing_date"] == present["__d"], "left_anti")


def failing_values(df: DataFrame, rules: dict[str, tuple[str, Column]]) -> DataFrame:
    """Failing values of several row rules in one pass.

    ``rules`` maps a rule name to (column, failure predicate).  One row per
    (rule, failing value) with ``n`` rows holding it.
    """
    tagged = F.array_compact(
        F.array(
            *[
                F.when(bad, F.struct(F.lit(name).alias("rule"), F.col(c).cast("string").alias("value")))
                for name, (c, bad) in rules.items()
            ]
        )
    )
    hits = df.select(F.explode(tagged).alias("__hit")).select("__hit.rule", "__hit.value")
    return hits.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n"))


def aggregates_between(
    df: DataFrame, group_by: Sequence[str], aggregates: dict[str, tuple[Column, float | None, float | None]]
) -> DataFrame:
    """Groups whose named aggregates are non-NULL and out of inclusive bounds.

    One aggregation computes all of them; one row per (group, aggregate
    name) failing, with ``rule`` and ``value``.
    """
    g = df.groupBy(*group_by).agg(*[agg.alias(name) for name, (agg, _, _) in aggregates.items()])
    entries = ", ".join(f"'{name}', CAST(`{name}` AS DOUBLE)" for name in aggregates)
    long = g.select(*group_by, F.expr(f"stack({len(aggregates)}, {entries}) AS (rule, value)"))
    bad = F.lit(False)
    for name, (_, lo, hi) in aggregates.items():
        out = _out_of_bounds(F.col("value"), lo, hi)
        bad = bad | ((F.col("rule") == name) & out)
    return long.where(F.col("value").isNotNull() & bad)
