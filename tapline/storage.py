"""Publishing tables to shared storage.

A :class:`Warehouse` writes each table version to a fresh folder
``{root}/{layer}/{name}/{version}`` and points the catalog table
``{layer}.{name}`` at it.  Readers of the catalog name switch to the new
version only after its write has committed, so a failed build leaves the
earlier version in place, and no earlier file is ever deleted by a publish
(expiring old versions is left to the storage's retention policy).

The root defaults to a folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), falling back to ``spark.sql.warehouse.dir``;
never to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``); when unset, a folder
    under the SQL warehouse is used and, where the session exposes its
    SparkContext, registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if context is not None:
            context.setCheckpointDir(configured)
    return configured.rstrip("/")


def default_root(spark: SparkSession) -> str:
    """Default storage root for published tables."""
    return checkpoint_root(spark) + "/tapline"


def new_version() -> str:
    """A sortable, unique folder name for one write."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Versioned Parquet tables registered in the Spark catalog by layer."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def fresh_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/{new_version()}"

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] | None = None,
        fmt: str = "parquet",
        options: dict | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``layer.name`` and return it read back.

        ``gathered`` says that the rows of a partition value lie in few tasks
        already, as those of a table with the same partitions do.
        """
        path = self.fresh_path(layer, name)
        # Rows of a partition value meet in few tasks, and so in few files; large values are split.
        written = df.hint("rebalance", *partition_by) if partition_by and not gathered else df
        writer = written.write.mode("errorifexists").format(fmt)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        table = self.register(layer, name, path, fmt, options, schema=df.schema)
        # Partition columns come back last; restore the written order.
        return table.select(*[f"`{c}`" for c in df.columns])

    def publish_split(
        self, df: DataFrame, layer: str, tables: Mapping[str, tuple[Column, Sequence[str]]]
    ) -> dict[str, DataFrame]:
        """Publish the rows of ``df`` as several tables, written in one pass.

        ``tables`` gives each table's condition and the columns that it leaves
        out.  A row goes to the first table whose condition it meets, or to none.
        The tables are folders of the same write, so they always fit together.
        """
        path = self.fresh_path(layer, "_".join(tables))
        place = F.coalesce(*[F.when(condition, F.lit(name)) for name, (condition, _) in tables.items()])
        df.withColumn("_table", place).where("_table IS NOT NULL").write.partitionBy("_table").parquet(path)
        return {
            name: self.register(layer, name, f"{path}/_table={name}", schema=df.drop(*left_out).schema)
            for name, (_, left_out) in tables.items()
        }

    def register(self, layer, name, path, fmt="parquet", options=None, schema=None) -> DataFrame:
        """Point the catalog table ``layer.name`` at ``path``.

        Partition columns are discovered from the folder names, so filters
        on them prune folders when the table is read.  A table of the same
        columns and format is moved to the new path in one step, so that
        readers always find it; others are made anew.
        """
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        if schema is not None and self.exists(layer, name):
            kept = spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{name}`").where("col_name = 'Provider'").first()
            known = {f.name: f.dataType for f in spark.table(f"`{layer}`.`{name}`").schema}
            same_format = not options and kept is not None and kept["data_type"].lower() == fmt
            if same_format and known == {f.name: f.dataType for f in schema}:
                location = path.replace("'", "\\'")
                spark.sql(f"ALTER TABLE `{layer}`.`{name}` SET LOCATION '{location}'")
                spark.catalog.refreshTable(f"`{layer}`.`{name}`")
                return spark.table(f"`{layer}`.`{name}`")
        spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
        spark.catalog.createTable(
            f"{layer}.{name}", path=path, source=fmt, schema=schema, **(options or {})
        )
        return spark.table(f"`{layer}`.`{name}`")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"`{layer}`.`{name}`")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table in a folder, or None while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Replace those partitions of the table in ``path`` that ``rows`` has.

    Other partitions keep their files.  The rows may come from the same table:
    Spark writes the new files beside it and puts them in place once all of them
    are written, so that the earlier ones can be read until then.
    """
    ready = rows.hint("rebalance", *partition_by)
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
