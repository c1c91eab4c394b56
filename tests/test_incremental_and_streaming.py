"""Incremental and streaming maintenance converge to the batch results,
whatever the split of the feed and across restarts."""

import os

from tapline.functions.time import ntz_literal
from tapline.plans.history import HISTORY_COLUMNS, corridor_history, empty_history, merge_snapshots
from tapline.plans.marts import daily_ridership
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import read_taps


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def batch_daily(taps):
    return rows(daily_ridership(enrich_trips(clean_taps(taps))))


def cuts(spark, taps, n):
    ordered = sorted(r[0] for r in taps.select("loadedAt").distinct().collect())
    return [ordered[len(ordered) * i // n] for i in range(1, n)]


def split_feed(spark, taps, folder, n):
    bounds = cuts(spark, taps, n)
    edges = [None, *bounds, None]
    from pyspark.sql import functions as F

    for i in range(n):
        part = taps
        if edges[i] is not None:
            part = part.where(F.col("loadedAt") > ntz_literal(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("loadedAt") <= ntz_literal(edges[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(n)]


def moved_trip(spark, source, scratch_dir):
    """A feed of one day's only trip, and the same with the trip sent again on
    another day; made up from a real row."""
    from pyspark.sql import functions as F

    one = read_taps(spark, source).where("corridorID is not null and tapOutTime is not null").limit(1)
    later = one.withColumns({"tapInTime": F.expr("tapInTime + interval 2 days"), "loadedAt": F.expr("loadedAt + interval 5 days")})
    paths = [os.path.join(scratch_dir, n) for n in ("one", "later")]
    one.write.parquet(paths[0])
    later.write.parquet(paths[1])
    return [read_taps(spark, p) for p in paths]


def test_replaced_days_are_written_once(spark, scratch_dir, monkeypatch):
    """Made-up rows of a table replace some of its days without being copied first."""
    from tapline.storage import replace_partitions

    path = os.path.join(scratch_dir, "days")
    replace_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v int, day string"), path, "day")
    table = spark.read.parquet(path)
    monkeypatch.setattr(type(table), "checkpoint", None)
    replace_partitions(table.where("day < 'c'").selectExpr("v + 10 AS v", "day"), path, "day")
    assert rows(spark.read.parquet(path)) == [(11, "a"), (12, "b"), (3, "c")]


def test_snapshots_merge_in_any_order(spark, sf0001):
    from pyspark.sql import functions as F

    snapshots = spark.read.parquet(f"{sf0001}/corridor_snapshots.parquet").where("corridor_id < '2'")
    part = F.pmod(F.dayofmonth("snapshot_date") * 7, F.lit(3))
    history = empty_history(spark)
    for k in (2, 0, 1, 0):
        history = merge_snapshots(history, snapshots.where(part == k)).checkpoint()
    assert rows(history.select(*HISTORY_COLUMNS)) == rows(corridor_history(snapshots))
