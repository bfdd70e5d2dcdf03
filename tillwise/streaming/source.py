"""Helpers for reading the purchase stream and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.tables import PURCHASES_SCHEMA


def read_purchase_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream purchases from Parquet files arriving in `folder` or its subdirectories."""
    reader = spark.readStream.schema(PURCHASES_SCHEMA).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch of `stream`, resuming from the checkpoint in `folder`.

    The query stops after processing all available data unless `trigger_interval` is set, e.g. to "5 minutes".
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()
