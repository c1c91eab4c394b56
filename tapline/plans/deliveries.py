"""What the feed delivered, when, and whether all of it arrived."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tapline.operators.dedupe import file_position
from tapline.quality.counts import count_differences
from tapline.storage import Warehouse, checkpoint_root


def load_date() -> Column:
    """The day on which a row was delivered."""
    return F.to_date("loadedAt").alias("load_date")


def row_hash(columns: Sequence[str], seed: int = 0):
    """A number that stands for a row's values; NULL differs from all values."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])


def delivery_reconciliation(taps: DataFrame, trips: DataFrame) -> DataFrame:
    """The raw feed against the published trips, per load day.

    A transaction belongs to the day of its latest version.  Those that lack a
    corridor are no trips; for every other one there must be exactly one.
    ``difference`` is the number missing (negative: too many).  Published trips
    that the feed never delivered stand on a row without a ``load_date``.

    Deliveries and trips meet in one aggregation by transaction, which shrinks
    repeated deliveries before the shuffle.
    """
    file, row = file_position(taps) or (F.lit(""), F.lit(0))
    version = F.struct("loadedAt", F.xxhash64(file).alias("file"), row.alias("row"), F.col("corridorID").isNull().alias("without_corridor"))
    versions = taps.select(F.col("transID").alias("id"), version.alias("version"), F.lit(0).alias("trips"))
    published = trips.select(F.col("transaction_id").alias("id"), F.lit(None).alias("version"), F.lit(1).alias("trips"))
    transactions = versions.unionByName(published).groupBy("id").agg(F.max("version").alias("latest"), F.sum("trips").alias("trips"))
    figures = {
        "transactions": F.col("latest").isNotNull().cast("long"),
        "without_corridor": F.coalesce(F.col("latest.without_corridor"), F.lit(False)).cast("long"),
        "trips": F.col("trips"),
    }
    by_transaction = transactions.select(F.to_date("latest.loadedAt").alias("load_date"), F.lit(0).alias("raw_rows"), *[c.alias(n) for n, c in figures.items()])
    raw = taps.select(load_date(), F.lit(1).alias("raw_rows"), *[F.lit(0).alias(n) for n in figures])
    days = raw.unionByName(by_transaction).groupBy("load_date").agg(*[F.sum(n).alias(n) for n in ("raw_rows", *figures)])
    return days.withColumn("difference", F.col("transactions") - F.col("without_corridor") - F.col("trips"))


#: Delivered rows that share a bucket.
BUCKET_ROWS = 1_000_000


class DeliveredTransactions:
    """A table of all transactions that the feed has delivered, by delivery.

    It is bucketed by transaction, so that looking up a new delivery moves none
    of the history, and partitioned by load day, so that storing a delivery
    again replaces it.  Of a row's contents it keeps a hash.

    One task reads a bucket of all deliveries, so its memory follows from their
    number: ``expected_rows`` is how many rows the table will hold.
    """

    def __init__(self, spark: SparkSession, name: str = "delivered_transactions", expected_rows: int = 0):
        buckets = max(8, -(-expected_rows // BUCKET_ROWS))
        self.spark, self.buckets, self.table = spark, buckets, f"`raw`.`{name}`"
        location = Warehouse(spark).fresh_path("raw", name)
        spark.sql("CREATE DATABASE IF NOT EXISTS `raw`")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (transID STRING, contents BIGINT, delivered BIGINT, load_date DATE) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (load_date) CLUSTERED BY (transID) SORTED BY (transID) INTO {buckets} BUCKETS "
            f"LOCATION '{location}'"
        )

    def store(self, taps: DataFrame) -> None:
        """Keep whole deliveries: all rows of the load days among ``taps``."""
        contents = row_hash([c for c in taps.columns if c != "loadedAt"])
        rows = taps.groupBy("transID", contents.alias("contents"), load_date()).agg(F.count("*").alias("delivered"))
        rows = rows.repartition(self.buckets, "transID").select("transID", "contents", "delivered", "load_date")
        rows.write.insertInto(self.table, overwrite=True)

    def repeated(self, first: _dt.date, last: _dt.date) -> DataFrame:
        """Transactions in the deliveries of ``first`` to ``last`` that an
        earlier delivery held, too.

        ``adds_nothing`` says that every row was delivered before with the same
        contents.  Deliveries after ``last`` play no part, so that asking again
        later gives the same answer.
        """
        stored = self.spark.table(self.table).where(F.col("load_date") <= F.lit(last))
        new = stored.where(F.col("load_date") >= F.lit(first)).select("transID").distinct()
        seen = stored.join(new, "transID", "left_semi").withColumn("seen", F.min("load_date").over(Window.partitionBy("transID", "contents")))
        deliveries = seen.groupBy("transID", "load_date").agg(
            F.sum("delivered").alias("delivered_rows"), F.min(F.col("seen") < F.col("load_date")).alias("adds_nothing")
        )
        history = Window.partitionBy("transID").orderBy("load_date")
        placed = deliveries.withColumns(
            {
                "first_load_date": F.min("load_date").over(history),
                "earlier_rows": F.sum("delivered_rows").over(history.rowsBetween(Window.unboundedPreceding, -1)),
            }
        )
        repeats = placed.where((F.col("load_date") >= F.lit(first)) & (F.col("first_load_date") < F.col("load_date")))
        return repeats.select("transID", "load_date", "first_load_date", "delivered_rows", "earlier_rows", "adds_nothing")


def out_of_order_taps(taps: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Taps that arrived more than ``lateness`` behind the newest tap delivered
    before them.

    The order of delivery is a total order over the whole feed.  Each instant
    of delivery is reduced to its newest tap, the instants are sorted by range
    over all tasks, and a task only needs the newest tap of the tasks before
    it.  No task sees the whole feed.  Most taps are ruled out before that by
    the newest tap up to the end of their load day.
    """
    checkpoint_root(taps.sparkSession)
    instants = taps.groupBy("loadedAt").agg(F.max("tapInTime").alias("newest"))
    ordered = instants.orderBy("loadedAt").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task.
    carried = ordered.groupBy("part").agg(F.max("newest").alias("newest")).select("part", F.max("newest").over(before).alias("carried"))
    within = Window.partitionBy("part").orderBy("loadedAt").rowsBetween(Window.unboundedPreceding, -1)
    running = ordered.withColumn("running", F.max("newest").over(within)).join(F.broadcast(carried), "part")
    newest = running.select("loadedAt", F.greatest("running", "carried").alias("newest_tap"))

    # One row per load day.
    days = ordered.groupBy(F.to_date("loadedAt").alias("day")).agg(F.max("newest").alias("newest"))
    days = days.select("day", F.max("newest").over(Window.orderBy("day")).alias("by_evening"))
    rows = taps.select("transID", "loadedAt", "tapInTime", F.to_date("loadedAt").alias("day")).join(F.broadcast(days), "day")
    behind = F.expr(f"interval {lateness}")
    late = rows.where(F.col("tapInTime") < F.col("by_evening") - behind).join(newest, "loadedAt")
    hours = (F.expr("unix_micros(timestamp(newest_tap)) - unix_micros(timestamp(tapInTime))")) / 3.6e9
    return late.where(F.col("tapInTime") < F.col("newest_tap") - behind).select("transID", "loadedAt", "tapInTime", "newest_tap", hours.alias("behind_hours"))


def file_row_counts(table: DataFrame, expected: int | None = None) -> DataFrame:
    """Rows in each file of a table against the ``expected`` number, by default
    that of most files; an unusual file may be cut off or written twice.

    No column is read: Parquet files state their number of rows.
    """
    counts = table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("rows"))
    usual = F.lit(expected).cast("long") if expected is not None else F.mode("rows", True).over(Window.partitionBy())
    counted = counts.withColumn("expected_rows", usual)
    return counted.withColumn("difference", F.col("rows") - F.col("expected_rows"))


#: A CSV line per row: line breaks and backslashes are escaped, so that large
#: files can be read in parts.  NULL is a backslash and N, an empty text "".
CSV_FORMAT = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{name}`")).alias(name) if kind == "string" else F.col(f"`{name}`") for name, kind in df.dtypes])


def _escaped(text):
    for plain, escape in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escape))
    return text


def _unescaped(text):
    # A doubled backslash is set aside, so that it can't start another escape.
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")


def export_csv(df: DataFrame, name: str, warehouse: Warehouse) -> DataFrame:
    """Write a table as CSV files with a header, make them ``exports.name`` in
    the catalog, and return them read back under the table's schema.

    NULL, empty texts, blanks at either end, quotes and line breaks survive.  A
    rerun writes new files and moves ``exports.name`` to them.
    """
    written = warehouse.publish(_texts(df, _escaped), "exports", name, fmt="csv", options=CSV_FORMAT)
    return _texts(written, _unescaped)


def table_differences(one: DataFrame, other: DataFrame, day: str, names: Sequence[str]) -> DataFrame:
    """Per day the rows of both tables, and how many have no equal on the other
    side, all columns compared and NULLs being equal.

    Days are compared by their number of rows and by two sums of row hashes,
    which don't depend on the order.  Only days that differ are read again and
    matched row by row.  ``names`` are those of the four counts.
    """
    rows, other_rows, missing, extra = names
    columns = one.columns

    def summed(df: DataFrame, side: str) -> DataFrame:
        sums = [F.sum(row_hash(columns, seed).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
        return df.groupBy(F.to_date(day).alias("day")).agg(F.count("*").alias("rows"), *sums).withColumn("side", F.lit(side))

    figures = summed(one, "one").unionByName(summed(other, "other"))
    days = figures.groupBy("day").agg(
        *[F.sum(F.when(F.col("side") == side, F.col("rows")).otherwise(0)).alias(name) for side, name in (("one", rows), ("other", other_rows))],
        ((F.count("*") == 2) & F.min(F.struct("rows", "sum1", "sum2")).eqNullSafe(F.max(F.struct("rows", "sum1", "sum2")))).alias("same"),
    )
    checkpoint_root(one.sparkSession)
    days = days.checkpoint()
    # One row per day that differs.
    changed = F.broadcast(days.where("NOT same").select(F.col("day").alias("changed_day")))
    one, other = (df.join(changed, F.to_date(day).eqNullSafe(F.col("changed_day")), "left_semi") for df in (one, other))
    excess = F.col("difference").cast("long")
    unmatched = count_differences(one, other, [f"`{c}`" for c in columns]).groupBy(F.to_date(day).alias("changed_day")).agg(
        F.sum(F.greatest(excess, F.lit(0))).alias(missing), F.sum(F.greatest(-excess, F.lit(0))).alias(extra)
    )
    found = days.join(unmatched, F.col("day").eqNullSafe(F.col("changed_day")), "left")
    return found.select("day", rows, other_rows, F.coalesce(missing, F.lit(0)).alias(missing), F.coalesce(extra, F.lit(0)).alias(extra))
