"""Keep trips (and optionally the daily mart) current from the tap stream.

Each micro-batch is merged into the stored transaction versions with the
same merge the batch refresh uses (latest ``loadedAt`` wins, corridor-less
versions hide their transaction, late rows are never dropped); with the
daily mart enabled, the days a batch touches are recomputed from the stored
trips.  Progress lives in the query's checkpoint; a batch replayed after a
failure, or delivered again to a new query, finds its rows stored already and
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tapline.plans.incremental import TripStore, merge_taps, refresh_daily
from tapline.sources.tables import RAW_TAPS_SCHEMA


def read_tap_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int = 1000
) -> DataFrame:
    """The raw tap feed, a Parquet file or a folder of them, as a stream under
    a declared schema.

    Each row carries its delivery position (``_source_file``,
    ``_source_row``), which orders versions that share a load time exactly
    as the batch de-duplication does.
    """
    # A plain path has to be a folder; as a pattern it may be a single file, too.
    table = folder.rstrip("/")
    pattern = f"{table[:-1]}[{table[-1]}]"
    stream = (
        spark.readStream.schema(RAW_TAPS_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pattern)
    )
    return stream.select(
        "*",
        F.col("_metadata.file_path").alias("_source_file"),
        F.col("_metadata.row_index").alias("_source_row"),
    )


def start_tap_ingest(
    stream: DataFrame,
    store: TripStore,
    checkpoint: str,
    with_daily: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging the stream into ``store``.

    ``available_now`` processes everything present and stops; otherwise the
    query runs continuously with ``processing_time`` triggers.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_taps(store, batch)
            if with_daily:
                refresh_daily(store)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
