"""Corridor attribute history (validity ranges) from daily snapshots.

A version is a maximal run of consecutive snapshots of one corridor with
equal (name, fare class, active flag); days without a snapshot do not break
a run.  ``valid_to`` is the first day of the next version, NULL for the
current one.  :func:`merge_snapshots` folds snapshot days into a stored
history: changed current versions are closed and new ones opened.  Every
version keeps the days it was seen on, so a day that arrives late, between
days merged before it, splits a version where it has to, and merging the days
in any order, or again, gives the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

ATTRIBUTES = ["corridor_name", "fare_class", "is_active"]
HISTORY_COLUMNS = ["corridor_id", *ATTRIBUTES, "valid_from", "valid_to"]

# Stored history: the output columns plus the snapshot days of each version.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("corridor_id", T.StringType()),
        T.StructField("corridor_name", T.StringType()),
        T.StructField("fare_class", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("seen", T.ArrayType(T.DateType())),
    ]
)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORED_SCHEMA)


def _runs(points: DataFrame) -> DataFrame:
    """Versions from per-corridor points (corridor, attributes, day).

    A window per corridor over its snapshot days (one row per day), which is
    bounded by the calendar, not by data volume.
    """
    w = Window.partitionBy("corridor_id").orderBy("day")
    changed = F.lit(False)
    for a in ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.lag("day").over(w).isNull()
    flagged = points.withColumn("__new", (first | changed).cast("int"))
    numbered = flagged.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("corridor_id", "__run", *ATTRIBUTES).agg(
        F.min("day").alias("valid_from"), F.sort_array(F.collect_set("day")).alias("seen")
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("corridor_id").orderBy("valid_from"))
    return runs.select("corridor_id", *ATTRIBUTES, "valid_from", nxt.alias("valid_to"), "seen")


def merge_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fold snapshot rows into a stored history (see the module notes).

    Versions of corridors without a new snapshot are kept as they are; the
    others are laid out anew from the days they hold and the new ones.
    """
    snaps = snapshots.select("corridor_id", *ATTRIBUTES, F.col("snapshot_date").alias("day")).distinct()
    touched = snaps.select("corridor_id").distinct()
    kept = history.join(touched, "corridor_id", "left_anti").select(*STORED_SCHEMA.fieldNames())
    known = history.join(touched, "corridor_id", "left_semi").select("corridor_id", *ATTRIBUTES, F.explode("seen").alias("day"))
    return kept.unionByName(_runs(known.unionByName(snaps).distinct()))


def corridor_history(snapshots: DataFrame) -> DataFrame:
    """Validity ranges built from all snapshots at once."""
    snaps = snapshots.select("corridor_id", *ATTRIBUTES, F.col("snapshot_date").alias("day")).distinct()
    return _runs(snaps).select(*HISTORY_COLUMNS)


def corridor_renames(taps: DataFrame, history: DataFrame) -> DataFrame:
    """Names that a renamed corridor's taps carry before and after each renaming.

    ``taps`` are staged taps, ``history`` the validity ranges of the corridors.
    The period before a renaming starts at the corridor's renaming before it,
    the one after it ends at the next.  The expected name of a period (the old
    or the new one) has a row even if no tap carries it.  ``other_id_taps``
    counts the period's taps with the same name under other corridors, which
    shows a corridor whose id changed with its name.

    Taps are counted per day, corridor and name first; only these counts are
    joined with the renamings.
    """
    versions = Window.partitionBy("corridor_id").orderBy("valid_from")
    named = history.select(
        "corridor_id", F.col("valid_from").alias("renamed_on"), F.col("corridor_name").alias("new_name"),
        F.lag("corridor_name").over(versions).alias("old_name"), F.lag("valid_from").over(versions).alias("earlier"),
    )
    renamed = named.where(F.col("earlier").isNotNull() & ~F.col("old_name").eqNullSafe(F.col("new_name")))
    renamings = Window.partitionBy("corridor_id").orderBy("renamed_on")
    day = F.col("renamed_on")
    sides = F.array(
        F.struct(F.lit("before").alias("period"), F.col("old_name").alias("expected"),
                 F.col("previous").alias("since"), day.alias("until")),
        F.struct(F.lit("after").alias("period"), F.col("new_name").alias("expected"),
                 day.alias("since"), F.col("following").alias("until")),
    )
    key = ["corridor_id", "renamed_on", "old_name", "new_name", "period"]
    periods = renamed.withColumns(
        {"previous": F.lag("renamed_on").over(renamings), "following": F.lead("renamed_on").over(renamings)}
    ).select(*key[:4], F.inline(sides))

    counts = taps.groupBy(
        F.col("corridor_id").alias("tap_corridor"), F.col("corridor_name").alias("tap_name"),
        F.to_date("tap_in_time").alias("tap_day"),
    ).agg(F.count(F.lit(1)).alias("n"))
    within = (F.col("since").isNull() | (F.col("tap_day") >= F.col("since"))) & (
        F.col("until").isNull() | (F.col("tap_day") < F.col("until"))
    )
    span = [*key, "since", "until"]
    carried = periods.join(counts, (F.col("corridor_id") == F.col("tap_corridor")) & within)
    expected = periods.select(*span, F.col("expected").alias("corridor_name"), F.lit(0).cast("long").alias("n"))
    names = carried.select(*span, F.col("tap_name").alias("corridor_name"), "n").unionByName(expected)
    own = names.groupBy(*span, "corridor_name").agg(F.sum("n").alias("taps"))
    elsewhere = (F.col("corridor_name") == F.col("tap_name")) & (F.col("corridor_id") != F.col("tap_corridor")) & within
    return (
        own.join(counts, elsewhere, "left")
        .groupBy(*key, "corridor_name", "taps")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("other_id_taps"))
        .select(*key, "corridor_name", "taps", "other_id_taps")
    )
