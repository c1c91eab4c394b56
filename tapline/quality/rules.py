"""Named rules with a severity, fused per table into one report."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Rule:
    """A data rule on one table.

    Exactly one of ``breaks`` and ``violations`` is set.  ``breaks`` makes the
    condition that a failing row meets; such rules of one table are counted in
    a single aggregation and can judge rows one by one.  ``violations`` maps
    the table to a DataFrame whose row count is the failure count.
    """

    table: str
    name: str
    severity: str = ERROR
    breaks: Callable[[], Column] | None = None
    violations: Callable[[DataFrame], DataFrame] | None = None


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def not_null(table: str, column: str, severity: str = ERROR) -> Rule:
    """Rows where the column is NULL."""
    return Rule(table, f"not_null_{column}", severity, breaks=lambda: _c(column).isNull())


def unique(table: str, column: str, severity: str = ERROR) -> Rule:
    """Distinct non-NULL values occurring more than once (one failure per value)."""

    def repeated(df: DataFrame) -> DataFrame:
        return (
            df.where(_c(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
        )

    return Rule(table, f"unique_{column}", severity, violations=repeated)


def accepted_values(table: str, column: str, values: Sequence, severity: str = ERROR) -> Rule:
    """Non-NULL values outside the list, compared exactly."""
    return Rule(
        table,
        f"accepted_values_{column}",
        severity,
        breaks=lambda: _c(column).isNotNull() & ~_c(column).isin(list(values)),
    )


def in_range(table: str, column: str, lo=None, hi=None, severity: str = ERROR, name: str | None = None) -> Rule:
    """Non-NULL values outside the inclusive range ``[lo, hi]``."""
    if lo is None and hi is None:
        raise ValueError("in_range needs at least one bound")

    def outside() -> Column:
        c = _c(column)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < F.lit(lo))
        if hi is not None:
            bad = bad | (c > F.lit(hi))
        return c.isNotNull() & bad

    return Rule(table, name or f"range_{column}", severity, breaks=outside)


def expression(table: str, name: str, predicate: Column | str, severity: str = ERROR) -> Rule:
    """Rows where the predicate is false; a NULL result passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return Rule(table, name, severity, breaks=lambda: ~pred)


def custom(table: str, name: str, violations: Callable[[DataFrame], DataFrame], severity: str = ERROR) -> Rule:
    """A rule given as a violations function."""
    return Rule(table, name, severity, violations=violations)


def broken_rules(rules: Iterable[Rule]) -> Column:
    """Names of the rules that a row breaks, in ascending order.

    Only rules that judge single rows can be asked; a rule on whole tables,
    such as uniqueness, is an error.
    """
    rules = sorted(rules, key=lambda r: r.name)
    unfit = [r.name for r in rules if r.breaks is None]
    if unfit:
        raise ValueError(f"rules that don't judge single rows: {unfit}")
    return F.array_compact(F.array(*[F.when(r.breaks(), F.lit(r.name)) for r in rules]))


REPORT_COLUMNS = ["table_name", "rule", "severity", "failures", "status"]


def validate(tables: Mapping[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Evaluate rules and return one row per rule.

    Columns: ``table_name, rule, severity, failures, status`` where status is
    ``pass`` when there are no failures and the severity otherwise.  All
    fusable rules of a table run in one aggregation over that table.
    """
    rules = list(rules)
    if not rules:
        raise ValueError("no rules to validate")
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.table not in tables:
            raise KeyError(f"rule {r.name} names unknown table {r.table}")
        by_table.setdefault(r.table, []).append(r)

    parts: list[DataFrame] = []
    for table, trs in by_table.items():
        df = tables[table]
        fused = [r for r in trs if r.breaks is not None]
        if fused:
            row = df.agg(*[F.count_if(r.breaks()).cast("long").alias(f"__r{i}") for i, r in enumerate(fused)])
            entries = ", ".join(
                f"'{r.name}', '{r.severity}', __r{i}" for i, r in enumerate(fused)
            )
            parts.append(
                row.select(
                    F.lit(table).alias("table_name"),
                    F.expr(f"stack({len(fused)}, {entries}) AS (rule, severity, failures)"),
                )
            )
        for r in trs:
            if r.violations is not None:
                parts.append(
                    r.violations(df)
                    .agg(F.count(F.lit(1)).alias("failures"))
                    .select(
                        F.lit(table).alias("table_name"),
                        F.lit(r.name).alias("rule"),
                        F.lit(r.severity).alias("severity"),
                        "failures",
                    )
                )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.select("table_name", "rule", "severity", F.col("failures").cast("long"), status.alias("status"))


class RuleFailure(RuntimeError):
    """Raised when error-level rules fail; carries the collected report rows."""

    def __init__(self, failed_rows):
        self.failed_rows = failed_rows
        names = ", ".join(f"{r['table_name']}.{r['rule']}={r['failures']}" for r in failed_rows)
        super().__init__(f"error-level data rules failed: {names}")
