"""Schema contracts: compare a table's columns and types with a declaration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, types as T

from tapline.sources.tables import RAW_TAPS_SCHEMA

# The raw feed contract: every raw column except the feed's own load time.
RAW_CONTRACT = T.StructType([f for f in RAW_TAPS_SCHEMA.fields if f.name != "loadedAt"])

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def schema_violations(actual: T.StructType, contract: T.StructType, case_sensitive: bool = False) -> list[tuple]:
    """Missing, mistyped and unexpected columns as (rule, column, expected, actual)."""
    norm = (lambda s: s) if case_sensitive else str.lower
    found = {norm(f.name): f for f in actual.fields}
    declared = {norm(f.name): f for f in contract.fields}
    out = []
    for key, f in declared.items():
        got = found.get(key)
        if got is None:
            out.append(("missing_column", f.name, f.dataType.simpleString(), None))
        elif got.dataType != f.dataType:
            out.append(("wrong_type", f.name, f.dataType.simpleString(), got.dataType.simpleString()))
    for key, f in found.items():
        if key not in declared:
            out.append(("unexpected_column", f.name, None, f.dataType.simpleString()))
    return out


def check_schema(spark: SparkSession, df: DataFrame, contract: T.StructType = RAW_CONTRACT) -> DataFrame:
    """Violations of a schema contract as a DataFrame (reads metadata only)."""
    return spark.createDataFrame(schema_violations(df.schema, contract), VIOLATION_SCHEMA)


def _names(schema: T.StructType, case_sensitive: bool) -> list[str]:
    return [f.name if case_sensitive else f.name.lower() for f in schema.fields]


def column_to_exist(schema: T.StructType, column: str, column_index: int | None = None, case_sensitive=False) -> bool:
    """Whether the column exists (at the 1-based position, when given)."""
    names = _names(schema, case_sensitive)
    key = column if case_sensitive else column.lower()
    if key not in names:
        return False
    return column_index is None or names.index(key) + 1 == column_index


def column_of_type(schema: T.StructType, column: str, types: Sequence[str], case_sensitive=False) -> bool:
    """Whether the column's type is one of ``types`` (simple names); an absent column passes."""
    for f in schema.fields:
        if (f.name if case_sensitive else f.name.lower()) == (column if case_sensitive else column.lower()):
            return f.dataType.simpleString() in {t.lower() for t in types}
    return True


def column_count_between(schema: T.StructType, min_value=None, max_value=None) -> bool:
    n = len(schema.fields)
    return (min_value is None or n >= min_value) and (max_value is None or n <= max_value)


def columns_missing(schema: T.StructType, columns: Sequence[str], case_sensitive=False) -> list[str]:
    """Listed columns that are absent."""
    names = set(_names(schema, case_sensitive))
    return [c for c in columns if (c if case_sensitive else c.lower()) not in names]


def columns_present(schema: T.StructType, columns: Sequence[str], case_sensitive=False) -> list[str]:
    """Listed columns that are present (for a not-contain rule)."""
    names = set(_names(schema, case_sensitive))
    return [c for c in columns if (c if case_sensitive else c.lower()) in names]


def columns_match_set(schema: T.StructType, columns: Sequence[str], case_sensitive=False) -> list[str]:
    """Names found on one side only."""
    norm = (lambda s: s) if case_sensitive else str.lower
    a, b = set(_names(schema, case_sensitive)), {norm(c) for c in columns}
    return sorted(a ^ b)


def columns_match_ordered(schema: T.StructType, columns: Sequence[str], case_sensitive=False) -> list[tuple]:
    """(name, position) pairs found on one side only."""
    norm = (lambda s: s) if case_sensitive else str.lower
    a = {(n, i + 1) for i, n in enumerate(_names(schema, case_sensitive))}
    b = {(norm(c), i + 1) for i, c in enumerate(columns)}
    return sorted(a ^ b)
