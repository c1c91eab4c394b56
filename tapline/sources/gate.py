"""Source gate and profile of the raw feed."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

log = logging.getLogger(__name__)

# The fifteen raw columns the feed must provide, matched exactly.
REQUIRED_COLUMNS = [
    "transID", "payCardBank", "payCardSex", "payCardBirthDate", "corridorID", "corridorName",
    "direction", "tapInStops", "tapInStopsName", "tapInStopsLat", "tapInStopsLon", "tapOutStops",
    "tapInTime", "tapOutTime", "payAmount",
]


class GateFailure(RuntimeError):
    """The raw feed failed one or more gate rules."""


def profile_source(df: DataFrame, ts: str = "tapInTime") -> DataFrame:
    """Row count and the earliest and latest non-NULL timestamp, in one row."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(ts).alias("first_tap_in"),
        F.max(ts).alias("last_tap_in"),
    )


def gate_report(
    raw: DataFrame,
    min_rows: int = 100_000,
    required: Sequence[str] = REQUIRED_COLUMNS,
    null_limits: dict[str, float] | None = None,
) -> DataFrame:
    """Evaluate the source gate in one aggregation pass.

    Rules: ``min_rows`` (row count at least ``min_rows``),
    ``required_columns`` (how many required names are absent, must be 0),
    and one ``<column>_nulls`` rule per entry of ``null_limits`` (share of
    NULLs at most the limit; an empty input has share 0).  Columns:
    ``rule, observed, limit_value, passed``.
    """
    limits = null_limits if null_limits is not None else {"tapInTime": 0.01, "payAmount": 0.05}
    names = set(raw.columns)
    missing = sum(1 for c in required if c not in names)
    n = F.count(F.lit(1))
    aggs = [n.cast("double").alias("__rows")]
    for c in limits:
        share = F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), n) if c in names else F.lit(1.0)
        aggs.append(F.coalesce(share, F.lit(0.0)).alias(f"__{c}"))
    row = raw.agg(*aggs)
    entries = [f"'min_rows', __rows, CAST({float(min_rows)} AS DOUBLE)",
               f"'required_columns', CAST({float(missing)} AS DOUBLE), CAST(0.0 AS DOUBLE)"]
    rules = ["min_rows", "required_columns"]
    for c, lim in limits.items():
        rule = _null_rule_name(c)
        rules.append(rule)
        entries.append(f"'{rule}', `__{c}`, CAST({float(lim)} AS DOUBLE)")
    stacked = row.select(F.expr(f"stack({len(entries)}, {', '.join(entries)}) AS (rule, observed, limit_value)"))
    passed = (
        F.when(F.col("rule") == "min_rows", F.col("observed") >= F.col("limit_value"))
        .otherwise(F.col("observed") <= F.col("limit_value"))
    )
    return stacked.withColumn("passed", passed)


def _null_rule_name(column: str) -> str:
    snake = "".join("_" + ch.lower() if ch.isupper() else ch for ch in column).lstrip("_")
    return f"{snake}_nulls"


def enforce_gate(report_rows) -> None:
    """Raise listing every failed rule of a collected gate report."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        listing = "; ".join(f"{r['rule']}: observed {r['observed']} against {r['limit_value']}" for r in failed)
        raise GateFailure(f"source gate failed: {listing}")


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("limit_value", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
