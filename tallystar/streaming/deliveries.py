"""Stream Parquet deliveries from a landing directory and pass each micro-batch to a job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystar.sources import files
from tallystar.sources.dataset import DELIVERY_SCHEMA


def read_deliveries(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of all existing and future rows in ``landing_path``, a directory or a single file."""
    files.require_input(spark, landing_path)
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, landing_path):
        # The file source accepts a directory or a glob but not a file, so use a glob that matches only this file.
        parent, name = files.qualify_path(spark, landing_path).rsplit("/", 1)
        landing_path = f"{parent}/{{{name}}}"
    return reader.parquet(landing_path)


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, with its checkpoint next to the tables in ``output_dir``.

    The query polls for new files every ``interval``, such as ``"10 minutes"``. Without an interval, it processes
    the available files and stops, which suits a nightly schedule.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
