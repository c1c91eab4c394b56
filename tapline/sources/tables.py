"""Declared schemas and readers that bind columns by name.

Parquet columns are resolved by name by the reader itself; CSV is read as
text and each declared column is cast by name, so column order in the file
does not matter and undeclared columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()

# The raw fare feed as the fare system exports it (camelCase kept).
RAW_TAPS_SCHEMA = T.StructType(
    [
        T.StructField("transID", S),
        T.StructField("payCardID", S),
        T.StructField("payCardBank", S),
        T.StructField("payCardName", S),
        T.StructField("payCardSex", S),
        T.StructField("payCardBirthDate", I),
        T.StructField("corridorID", S),
        T.StructField("corridorName", S),
        T.StructField("direction", D),
        T.StructField("tapInStops", S),
        T.StructField("tapInStopsName", S),
        T.StructField("tapInStopsLat", D),
        T.StructField("tapInStopsLon", D),
        T.StructField("stopStartSeq", D),
        T.StructField("tapInTime", TS),
        T.StructField("tapOutStops", S),
        T.StructField("tapOutStopsName", S),
        T.StructField("tapOutStopsLat", D),
        T.StructField("tapOutStopsLon", D),
        T.StructField("stopEndSeq", D),
        T.StructField("tapOutTime", TS),
        T.StructField("payAmount", D),
        T.StructField("loadedAt", TS),
    ]
)

STOPS_SCHEMA = T.StructType(
    [
        T.StructField("stop_id", S),
        T.StructField("stop_name", S),
        T.StructField("lat", D),
        T.StructField("lon", D),
    ]
)

CORRIDORS_SCHEMA = T.StructType(
    [T.StructField("corridor_id", S), T.StructField("corridor_name", S)]
)


def table_path(source_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a source folder with its stored schema."""
    return spark.read.parquet(table_path(source_dir, name))


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Names match case-insensitively; a declared column the input lacks becomes
    NULL and input columns outside the schema are dropped.  Casts use
    ``try_cast`` so unparsable text becomes NULL instead of failing the job.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_taps(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType = RAW_TAPS_SCHEMA
) -> DataFrame:
    """Read the raw tap feed under a declared schema, columns bound by name.

    ``fmt`` is ``parquet`` or ``csv`` (with a header row).  A missing path is
    an error raised by the reader.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return bind_by_name(raw, schema)
    if fmt == "parquet":
        return bind_by_name(spark.read.parquet(path), schema)
    raise ValueError(f"unsupported format: {fmt}")
