"""Tables are found by name in their folder, a stale mart shows, and tables
compare with a precision."""

from pyspark.sql import functions as F

from tapline import jobs
from tapline.quality import checks as Q
from tapline.sources.unions import register_source_tables, source_tables, union_by_pattern


def test_tables_of_a_folder_by_pattern(spark, sf0001, scratch_dir):
    assert source_tables(spark, sf0001, "TAPS%") == ["taps", "taps_archive"]
    spark.range(4).repartition(2).write.parquet(f"{scratch_dir}/taps_2024.parquet")
    spark.range(4).withColumn("day", F.col("id")).write.partitionBy("day").parquet(f"{scratch_dir}/taps_old.parquet")
    spark.range(4).write.parquet(f"{scratch_dir}/stops.parquet")
    assert source_tables(spark, scratch_dir + "/", "taps%") == ["taps_2024", "taps_old"]
    assert jobs.union_by_pattern(spark, scratch_dir).count() == 8
    register_source_tables(spark, scratch_dir, "found_by_name", ["taps_2024", "taps_old", "stops"])
    assert union_by_pattern(spark, "found_by_name", "taps%", exclude="%2024").count() == 4


def test_a_stale_mart_shows(spark, sf0001):
    day = jobs.trips(spark, sf0001).agg(F.min("trip_date")).first()[0]
    stale = jobs.daily_ridership(spark, sf0001).where(F.col("trip_date") != day)
    wrong = jobs.mart_reconciliation(spark, sf0001, stale).where("difference <> 0").collect()
    assert [(r["trip_date"], r["mart_trips"]) for r in wrong] == [(day, 0)]


def test_equality_with_precision_and_left_out_columns(spark):
    a = spark.createDataFrame([("x", 1.001, 1), ("y", 2.0, 1)], "k string, v double, n int")
    b = spark.createDataFrame([("x", 1.002, 2), ("y", 2.0, 2)], "k string, v double, n int")
    assert Q.equality(a, b, exclude=["n"]).count() == 2
    assert Q.equality(a, b, exclude=["n"], precision=2).count() == 0
    assert Q.equality(a, b, precision=2).count() == 4
