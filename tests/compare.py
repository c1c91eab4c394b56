"""Helpers comparing a Spark result with an expected pandas frame."""

import math

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ["taps", "taps_archive", "stops", "corridors", "corridor_snapshots", "pages"]


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df().map(_plain)


def _plain(v):
    """Lists of either engine as tuples, which compare by value."""
    return tuple(v) if isinstance(v, (list, np.ndarray)) else v


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not hasattr(v, "hour") or True else v
    return v


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6, rounding_slack: int = 0):
    """Same columns (names, order) and the same multiset of rows.

    Floating values compare with a tolerance; ``rounding_slack`` allows that
    many rows to differ by a rounding step (values within floating error of a
    rounding midpoint may round either way).
    """
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(_rows(actual), key=_key)
    e = sorted(_rows(expected), key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert len(bad) <= rounding_slack, bad[:5]


def spark_pandas(df) -> pd.DataFrame:
    """Collect a small Spark result as pandas with plain Python values."""
    rows = df.collect()
    return pd.DataFrame([tuple(_plain(v) for v in r) for r in rows], columns=df.columns, dtype=object)
