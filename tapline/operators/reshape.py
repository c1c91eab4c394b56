"""Reshaping: column selection with exclusions, blank-to-NULL, pivot by
conditional aggregates, unpivot, number series and date spines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T


def select_except(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but the excluded ones (matched case-insensitively), in order,
    optionally renamed with a prefix and suffix."""
    dropped = {c.lower() for c in exclude}
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in dropped])


def columns_except(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Column names of ``df`` without the excluded ones (case-insensitive)."""
    dropped = {c.lower() for c in exclude}
    return [c for c in df.columns if c.lower() not in dropped]


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn ``''`` into NULL in every string column; nothing is trimmed."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        out.append(F.nullif(c, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    return df.select(*out)


def slugify(value: str) -> str:
    """A column-name-safe form of a value: lower case, non-word runs to ``_``,
    a leading digit prefixed by ``_``."""
    s = re.sub(r"[ -]+", "_", value.lower())
    s = re.sub(r"[^a-z0-9_]+", "", s)
    return "_" + s if s[:1].isdigit() else s


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    then_value=1,
    else_value=0,
    prefix: str = "",
    suffix: str = "",
    quote_identifiers: bool = True,
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate per listed value.

    Column ``prefix + value + suffix`` holds ``agg(case when column cmp value
    then then_value else else_value end)``, so a group without the value gets
    ``agg`` of ``else_value`` (0 for a sum), not NULL.  The value list is
    given explicitly, so no pass is needed to discover it.
    """
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
    fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}
    exprs = []
    for v in values:
        cond = ops[cmp](F.col(column), F.lit(v))
        inner = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct:
            aggregated = F.count_distinct(inner) if agg == "count" else fns[agg](inner)
        else:
            aggregated = fns[agg](inner)
        name = f"{prefix}{v}{suffix}" if quote_identifiers else slugify(f"{prefix}{v}{suffix}")
        exprs.append(aggregated.alias(name))
    return df.groupBy(*group_by).agg(*exprs)


def unpivot(
    df: DataFrame,
    exclude: Sequence[str],
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: T.DataType | str = "string",
) -> DataFrame:
    """Wide to long: one row per identifying row and remaining column.

    ``exclude`` names the identifying columns, ``remove`` drops columns; the
    other columns become (``field_name``, ``value``) rows with values cast to
    ``cast_to``.  NULL values are kept.
    """
    ids = list(exclude)
    gone = {c.lower() for c in remove} | {c.lower() for c in ids}
    measures = [c for c in df.columns if c.lower() not in gone]
    casted = df.select(*ids, *[F.col(f"`{c}`").cast(cast_to).alias(c) for c in measures])
    return casted.unpivot(ids, measures, field_name, value_name)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound``."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine_between(lo: Column, hi: Column, datepart: str = "day") -> Column:
    """Array of dates from ``lo`` up to but excluding ``hi`` in ``datepart`` steps."""
    step = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}[datepart]
    seq = F.sequence(lo, F.date_sub(hi, 1), F.expr(f"INTERVAL {step}"))
    return F.when(hi > lo, seq).otherwise(F.array().cast("array<date>"))


def date_spine(df_bounds: DataFrame, lo: str, hi: str, datepart: str = "day", name: str | None = None) -> DataFrame:
    """One row per period from ``lo`` (inclusive) to ``hi`` (exclusive).

    ``df_bounds`` holds the bounds as columns (typically a one-row aggregate
    of a table), so the spine is derived inside Spark without collecting.
    """
    out = name or f"date_{datepart}"
    return df_bounds.select(F.explode(date_spine_between(F.col(lo), F.col(hi), datepart)).alias(out))
