"""Data quality checks that run on each delivery as it arrives, so a broken feed is detected immediately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tallystar.etl.fields import ERROR_REASONS, has_error, with_types
from tallystar.sources.batches import BatchTable
from tallystar.streaming.deliveries import for_each_batch, read_deliveries


def flag_errors(deliveries: DataFrame) -> DataFrame:
    """Return each row's delivery metadata and a boolean flag for each error reason."""
    error_flags = [has_error(reason).alias(reason) for reason in ERROR_REASONS]
    return with_types(deliveries).select(
        "arrival_no", "delivery_id", "received_at", *error_flags
    )


def count_errors(flagged_df: DataFrame) -> DataFrame:
    """Count each delivery's valid rows and its rows with each error reason. Redelivered rows are counted once."""
    return (
        flagged_df.dropDuplicates(["arrival_no"])
        .groupBy("delivery_id")
        .agg(
            F.min("received_at").alias("received_at"),
            count("*").alias("row_count"),
            *[count_if(reason).alias(f"{reason}_rows") for reason in ERROR_REASONS],
            count_if(~expr(" OR ".join(ERROR_REASONS))).alias("good_rows"),
        )
    )


class DeliveryQuality:
    """Upserts the output of ``count_errors`` into a stored table.

    The stream is stateless. Flagged rows are stored by delivery, and each batch recounts the affected deliveries.
    A redelivered row keeps its original delivery ID, so it is deduplicated there however late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._flagged = BatchTable(
            spark, f"{folder}/flagged_rows", sort_by="delivery_id"
        )
        self._counts = BatchTable(spark, f"{folder}/delivery_quality", ["delivery_id"])

    def follow(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Check files as they arrive in ``landing_path``. Without an ``interval``, stop after the available files."""
        flagged_df = flag_errors(
            read_deliveries(self.spark, landing_path, files_per_batch)
        )
        return for_each_batch(flagged_df, self.folder, self._store, interval)

    def _store(self, flagged_df: DataFrame, batch_id: int) -> None:
        self._flagged.write(batch_id, flagged_df)
        affected_deliveries = (
            self._flagged.read_batch(batch_id).select("delivery_id")
            if batch_id
            else None
        )
        self._counts.write(
            batch_id,
            count_errors(
                self._flagged.read(before=batch_id + 1, matching=affected_deliveries)
            ),
        )

    def result(self) -> DataFrame:
        return self._counts.read()
