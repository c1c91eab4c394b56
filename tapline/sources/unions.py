"""Stacking several relations by column name."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def union_relations(
    relations: Sequence[tuple[str, DataFrame]],
    column_override: Mapping[str, T.DataType] | None = None,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    source_column_name: str | None = "_dbt_source_relation",
) -> DataFrame:
    """UNION ALL by column name over every column seen.

    Columns appear in order of first appearance; names match
    case-insensitively and keep their first spelling.  Each column takes the
    type it has in the first relation holding it unless overridden; values of
    other relations are converted with ``try_cast``, so unparsable text
    becomes NULL.  A column a relation lacks is NULL in its rows.  The source
    column (first) names each row's relation.  ``include`` and ``exclude``
    cannot be combined.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot be combined")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    names: dict[str, str] = {}
    types: dict[str, T.DataType] = {}
    for _, df in relations:
        for f in df.schema.fields:
            k = f.name.lower()
            if k not in names:
                names[k] = f.name
                types[k] = override.get(k, f.dataType)
    keys = list(names)
    if include:
        wanted = {c.lower() for c in include}
        keys = [k for k in keys if k in wanted]
    if exclude:
        dropped = {c.lower() for c in exclude}
        keys = [k for k in keys if k not in dropped]

    parts = []
    for rel_name, df in relations:
        present = {c.lower(): c for c in df.columns}
        cols = []
        if source_column_name:
            cols.append(F.lit(rel_name).alias(source_column_name))
        for k in keys:
            src = present.get(k)
            dtype = types[k]
            if src is None:
                cols.append(F.lit(None).cast(dtype).alias(names[k]))
            else:
                cols.append(F.col(f"`{src}`").try_cast(dtype).alias(names[k]))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def like_to_regex(pattern: str) -> re.Pattern:
    """A case-insensitive regular expression for a SQL LIKE pattern."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return re.compile("^" + "".join(out) + "$", re.IGNORECASE | re.DOTALL)


def tables_matching(spark: SparkSession, database: str, pattern: str, exclude: str | None = None) -> list[str]:
    """Names of the catalog tables of ``database`` matching a LIKE pattern, sorted."""
    rx = like_to_regex(pattern)
    ex = like_to_regex(exclude) if exclude else None
    names = [t.name for t in spark.catalog.listTables(database)]
    return sorted(n for n in names if rx.match(n) and not (ex and ex.match(n)))


def union_by_pattern(
    spark: SparkSession, database: str, pattern: str, exclude: str | None = None, **union_options
) -> DataFrame:
    """Read every table of ``database`` whose name matches ``pattern`` and stack them."""
    names = tables_matching(spark, database, pattern, exclude)
    if not names:
        raise ValueError(f"no table of {database} matches {pattern!r}")
    return union_relations([(n, spark.table(f"`{database}`.`{n}`")) for n in names], **union_options)


def source_tables(spark: SparkSession, source_dir: str, pattern: str = "%") -> list[str]:
    """Names of the Parquet tables in a source folder that match a LIKE pattern, sorted.

    Spark lists the folder, wherever it is stored, and reads no file.  A table
    is a file or a folder of files.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{source_dir.rstrip('/')}/*.parquet")
    folder = source_dir.rstrip("/").rsplit("/", 1)[-1]
    name = F.regexp_extract("path", rf"/{re.escape(folder)}/([^/]+)\.parquet(?:/|\z)", 1)
    rx = like_to_regex(pattern)
    return sorted(r["name"] for r in found.select(name.alias("name")).distinct().collect() if rx.match(r["name"]))


def register_source_tables(spark: SparkSession, source_dir: str, database: str, names: Sequence[str]) -> None:
    """Register Parquet tables of a source folder as external catalog tables (no copy)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{n}`")
        path = f"{source_dir.rstrip('/')}/{n}.parquet"
        # With its schema given, a table in partition folders is read whole without registering each folder.
        spark.catalog.createTable(f"{database}.{n}", path=path, source="parquet", schema=spark.read.parquet(path).schema)


__all__ = ["like_to_regex", "register_source_tables", "source_tables", "tables_matching", "union_by_pattern", "union_relations"]
