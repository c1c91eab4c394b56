"""Publishing new versions of catalog tables."""

from pyspark.sql import functions as F

from tapline.storage import Warehouse


def test_a_new_version_replaces_the_table_in_place(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/it's here")
    first = spark.range(10).withColumn("day", F.col("id") % 3)
    wh.publish(first, "storage_test", "numbers", partition_by=["day"])
    created = spark.sql("DESCRIBE EXTENDED storage_test.numbers").where("col_name = 'Created Time'").first()
    again = wh.publish(first.where("id < 4"), "storage_test", "numbers", partition_by=["day"])
    assert sorted(r.id for r in again.collect()) == [0, 1, 2, 3]
    assert wh.table("storage_test", "numbers").where("day = 0").count() == 2
    assert spark.sql("DESCRIBE EXTENDED storage_test.numbers").where("col_name = 'Created Time'").first() == created


def test_changed_columns_make_the_table_anew(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.publish(spark.range(3), "storage_test", "changing")
    found = wh.publish(spark.range(5).select(F.col("id").cast("string").alias("name")), "storage_test", "changing")
    assert found.columns == ["name"] and found.count() == 5


def test_a_table_split_in_one_write(spark, scratch_dir):
    numbers = spark.range(10).withColumn("note", F.lit("x"))
    tables = {"small": (F.col("id") < 4, ["note"]), "even": (F.col("id") % 2 == 0, []), "none": (F.col("id") < 0, [])}
    found = Warehouse(spark, scratch_dir).publish_split(numbers, "storage_test", tables)
    assert {name: sorted(r.id for r in df.collect()) for name, df in found.items()} == {"small": [0, 1, 2, 3], "even": [4, 6, 8], "none": []}
    assert found["small"].columns == ["id"] and found["even"].columns == ["id", "note"]
    assert spark.table("storage_test.even").count() == 3
