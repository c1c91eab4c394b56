"""More generic expectations, each returning violating rows or groups.

Companions to :mod:`tapline.quality.checks`: set membership, aggregate bounds, ordered values, string shapes and row
counts.  Every check is a single DataFrame plan; grouped checks aggregate
map-side before shuffling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tapline.functions.time import ntz_literal
from tapline.quality.checks import _filter, _out_of_bounds, matches_regex, values_in_set


def _agg(df: DataFrame, expression: Column, group_by: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*group_by).agg(expression.alias(name)) if group_by else df.agg(expression.alias(name))


# ------------------------------------------------------------ column values


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Whole rows whose value lies outside the range; no bounds, no failures."""
    if min_value is None and max_value is None:
        return df.limit(0)
    return df.where(_out_of_bounds(F.col(column), min_value, max_value, strictly=not inclusive))


def expression_between(
    df: DataFrame, expression: Column, min_value=None, max_value=None, group_by: Sequence[str] = (),
    row_condition=None, strictly: bool = False,
) -> DataFrame:
    """Rows, or groups when ``expression`` is an aggregate with ``group_by``,
    where the expression lies outside the bounds (NULL passes)."""
    rows = _filter(df, row_condition)
    if group_by:
        g = rows.groupBy(*group_by).agg(expression.alias("expression"))
        return g.where(_out_of_bounds(F.col("expression"), min_value, max_value, strictly))
    return rows.where(_out_of_bounds(expression, min_value, max_value, strictly))


def aggregate_between(
    df: DataFrame, column: str, fn: Callable[[Column], Column], min_value=None, max_value=None,
    group_by: Sequence[str] = (), row_condition=None, strictly: bool = False,
) -> DataFrame:
    """Minimum, maximum, sum, mean, median, quantile, deviation or distinct
    count (``fn``) of a column, per group or overall, outside the bounds."""
    rows = _filter(df, row_condition)
    g = _agg(rows, fn(F.col(column)), list(group_by), "value")
    return g.where(_out_of_bounds(F.col("value"), min_value, max_value, strictly))


def distinct_count_compare(
    df: DataFrame, column: str, op: str, value: int, group_by: Sequence[str] = (), row_condition=None
) -> DataFrame:
    """Groups whose distinct count is not ``op value`` (``==``, ``>`` or ``<``)."""
    g = _agg(_filter(df, row_condition), F.count_distinct(column), list(group_by), "distinct_count")
    ok = {"==": F.col("distinct_count") == value, ">": F.col("distinct_count") > value,
          "<": F.col("distinct_count") < value}[op]
    return g.where(~ok)


def proportion_unique_between(
    df: DataFrame, column: str, min_value=None, max_value=None, group_by: Sequence[str] = (), row_condition=None
) -> DataFrame:
    """Distinct count over non-NULL count outside the bounds."""
    ratio = F.try_divide(F.count_distinct(column).cast("double"), F.count(column))
    g = _agg(_filter(df, row_condition), ratio, list(group_by), "value")
    return g.where(_out_of_bounds(F.col("value"), min_value, max_value))


def values_null(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    """Rows whose value is not NULL."""
    return _filter(df, row_condition).where(F.col(column).isNotNull())


def values_not_null(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    """Rows whose value is NULL."""
    return _filter(df, row_condition).where(F.col(column).isNull())


def values_unique(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    """Repeated non-NULL values with ``n_records``."""
    rows = _filter(df, row_condition).where(F.col(column).isNotNull())
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")


def values_not_in_set(df: DataFrame, column: str, values: Sequence, row_condition=None) -> DataFrame:
    """Rows whose value is in the set."""
    return _filter(df, row_condition).where(F.col(column).isin(list(values)))


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values that are on the list."""
    return df.where(F.col(column).isin(list(values))).select(column).distinct()


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is the empty string (after trimming by default)."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == F.lit(""))


def consistent_casing_summary(df: DataFrame, column: str) -> DataFrame:
    """One row when distinct values outnumber their distinct lower-case forms.

    A NULL value counts as a value but not as a lower-case form, so any
    NULL makes this summary fail.
    """
    d = df.select(F.col(column).alias("v")).distinct()
    s = d.agg(F.count(F.lit(1)).alias("set_count"), F.count_distinct(F.lower("v")).alias("set_count_case_insensitive"))
    return s.where(F.col("set_count") != F.col("set_count_case_insensitive"))


def distinct_values_contain_set(df: DataFrame, column: str, values: Sequence, row_condition=None) -> DataFrame:
    """Set members absent from the column (one row each)."""
    spark = df.sparkSession
    wanted = spark.createDataFrame([(v,) for v in values], df.select(column).schema)
    present = _filter(df, row_condition).select(column).distinct()
    return wanted.join(present, column, "left_anti")


def distinct_values_equal_set(df: DataFrame, column: str, values: Sequence, row_condition=None) -> DataFrame:
    """Values found on one side only; NULL in the column fails."""
    missing = distinct_values_contain_set(df, column, values, row_condition)
    extra = values_in_set(_filter(df, row_condition).select(column).distinct(), column, values)
    return missing.unionByName(extra)


def pair_equal(df: DataFrame, a: str, b: str, row_condition=None) -> DataFrame:
    """Rows where the two columns differ (a NULL comparison passes)."""
    return _filter(df, row_condition).where(F.col(a) != F.col(b))


def pair_in_set(df: DataFrame, a: str, b: str, pairs: Sequence[tuple], row_condition=None) -> DataFrame:
    """Rows whose (a, b) matches no listed pair."""
    hit = F.lit(False)
    for x, y in pairs:
        hit = hit | ((F.col(a) == F.lit(x)) & (F.col(b) == F.lit(y)))
    return _filter(df, row_condition).where(~F.coalesce(hit, F.lit(False)))


# ---------------------------------------------------------------- ordering


def values_monotonic(
    df: DataFrame,
    column: str,
    sort_column: str | None = None,
    increasing: bool = True,
    strictly: bool = True,
    group_by: Sequence[str] = (),
    step=None,
    row_condition=None,
    segment: Column | None = None,
) -> DataFrame:
    """Rows whose value does not rise (or fall) from the previous row.

    Rows are ordered by ``sort_column`` (default the column) per group,
    NULL values skipped.  With ``step`` the change must equal it exactly.
    ``segment`` (non-decreasing in the sort order) spreads a large or
    ungrouped sequence over many tasks.  Adds ``previous_value``.
    """
    from tapline.operators.sequence import previous_in_sequence

    order = [sort_column or column]
    rows = _filter(df, row_condition).where(F.col(column).isNotNull())
    with_prev = previous_in_sequence(rows, list(group_by), order, column, "previous_value", segment)
    cur, prev = F.col(column), F.col("previous_value")
    delta = (cur - prev) if increasing else (prev - cur)
    if step is not None:
        bad = delta != F.lit(step)
    else:
        bad = (delta <= 0) if strictly else (delta < 0)
    return with_prev.where(prev.isNotNull() & bad)


# ----------------------------------------------------------------- strings


def value_lengths_between(df: DataFrame, column: str, min_value=None, max_value=None, row_condition=None) -> DataFrame:
    """Values whose length lies outside the bounds."""
    return _filter(df, row_condition).where(_out_of_bounds(F.length(column), min_value, max_value))


def value_lengths_equal(df: DataFrame, column: str, value: int, row_condition=None) -> DataFrame:
    """Values whose length differs from ``value``."""
    return _filter(df, row_condition).where(F.length(column) != value)


def like_patterns(
    df: DataFrame, column: str, patterns: Sequence[str], match_on: str = "any", negate: bool = False, row_condition=None
) -> DataFrame:
    """LIKE-pattern expectations (case-sensitive; backslash is literal).

    Without ``negate``: values matching no pattern (``any``) or missing one
    (``all``).  With ``negate``: values matching every pattern (``any``) or
    at least one (``all``).
    """
    escaped = [p.replace("\\", "\\\\") for p in patterns]
    return _pattern_check(df, column, [F.col(column).like(p) for p in escaped], match_on, negate, row_condition)


def regex_patterns(
    df: DataFrame, column: str, regexes: Sequence[str], match_on: str = "any", negate: bool = False,
    flags: str = "", row_condition=None,
) -> DataFrame:
    """Regular-expression expectations with the same logic as :func:`like_patterns`."""
    return _pattern_check(df, column, [matches_regex(column, r, flags) for r in regexes], match_on, negate, row_condition)


def _pattern_check(df, column, hits, match_on, negate, row_condition):
    if match_on not in ("any", "all"):
        raise ValueError("match_on is 'any' or 'all'")
    rows = _filter(df, row_condition)
    if not negate:
        combined = F.lit(match_on == "all")
        for h in hits:
            combined = (combined & h) if match_on == "all" else (combined | h)
        return rows.where(~combined)
    if match_on == "any":
        every = F.lit(True)
        for h in hits:
            every = every & h
        return rows.where(every)
    some = F.lit(False)
    for h in hits:
        some = some | h
    return rows.where(some)


# ------------------------------------------------------------- row counts


def row_count_equal(df: DataFrame, value: int, group_by: Sequence[str] = (), row_condition=None) -> DataFrame:
    """Groups (or the table) whose row count differs from ``value``."""
    g = _agg(_filter(df, row_condition), F.count(F.lit(1)), list(group_by), "row_count")
    return g.where(F.col("row_count") != value)


# ---------------------------------------------------------- more table rules


def expression_is_true(df: DataFrame, expression: Column, group_by: Sequence[str] = (), row_condition=None) -> DataFrame:
    """Rows, or groups when ``expression`` aggregates over ``group_by``, where
    the expression is false (NULL passes)."""
    rows = _filter(df, row_condition)
    if group_by:
        g = rows.groupBy(*group_by).agg(expression.alias("expression"))
        return g.where(~F.col("expression"))
    return rows.where(~expression)


def recency(
    df: DataFrame, column: str, as_of, interval, group_by: Sequence[str] = (), ignore_time_component: bool = False
) -> DataFrame:
    """Groups whose latest value is older than ``as_of - interval``.

    An empty table has no groups and passes (unlike
    :func:`tapline.quality.checks.recent_data`, which fails it).  With
    ``ignore_time_component`` dates are compared.
    """
    value = F.to_date(column) if ignore_time_component else F.col(column)
    cutoff = as_of - interval
    threshold = F.to_date(ntz_literal(cutoff)) if ignore_time_component else ntz_literal(cutoff)
    g = _agg(df, F.max(value), list(group_by), "most_recent")
    return g.where(F.col("most_recent") < threshold)


def missing_periods(
    df: DataFrame,
    date_column: str,
    date_part: str = "day",
    interval: int = 1,
    test_start_date=None,
    test_end_date=None,
    row_condition=None,
    exclusion_condition=None,
) -> DataFrame:
    """Buckets of ``interval`` periods (day, week, month or year) with no row.

    The spine runs from the start (default the data's first date) up to, but
    excluding, the end (default the data's last date), stepping one period
    at a time; the start is aligned to its period, so weeks start on Monday
    and months on the 1st.  Each spine date falls in the bucket of
    ``interval`` periods counted from the start.  Each bucket without any
    row is returned once, as its first date ``date_<part>``;
    ``exclusion_condition`` (over that column) selects which gaps to report.
    """
    from tapline.operators.reshape import date_spine_between

    rows = _filter(df, row_condition).select(F.to_date(date_column).alias("__d")).where(F.col("__d").isNotNull())
    unit = {"day": "day", "week": "week", "month": "month", "year": "year"}[date_part]
    lo = F.lit(test_start_date).cast("date") if test_start_date is not None else F.min("__d")
    hi = F.lit(test_end_date).cast("date") if test_end_date is not None else F.max("__d")
    bounds = rows.agg(F.trunc(lo, unit).alias("__lo") if unit != "day" else lo.alias("__lo"), hi.alias("__hi"))
    name = f"date_{date_part}"
    spine = bounds.select("__lo", F.explode(date_spine_between(F.col("__lo"), F.col("__hi"), date_part)).alias(name))

    def bucket(d: Column, lo_col: Column) -> Column:
        if unit == "day":
            steps = F.datediff(d, lo_col)
        elif unit == "week":
            steps = F.floor(F.datediff(d, lo_col) / 7)
        elif unit == "month":
            steps = (F.year(d) - F.year(lo_col)) * 12 + F.month(d) - F.month(lo_col)
        else:
            steps = F.year(d) - F.year(lo_col)
        return F.floor(steps / interval)

    spine = spine.groupBy(bucket(F.col(name), F.col("__lo")).alias("__bucket")).agg(F.min(name).alias(name))
    present = rows.crossJoin(F.broadcast(bounds.select("__lo"))).select(bucket(F.col("__d"), F.col("__lo")).alias("__bucket")).distinct()
    gaps = spine.join(present, "__bucket", "left_anti").select(name)
    return gaps if exclusion_condition is None else gaps.where(_filter_expr(exclusion_condition))


def _filter_expr(c):
    return F.expr(c) if isinstance(c, str) else c
