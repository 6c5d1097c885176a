"""The deduplication ledger, which holds the canonical record of each sale, and the base class for jobs that use it.

Duplicates can arrive years later, so the set of seen IDs grows with the full history. It is therefore stored in a
Parquet table rather than in streaming state, which executors would have to hold.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallystar.etl import cleaning
from tallystar.etl.facts import INPUT_COLUMNS
from tallystar.operators.joins import bloom_semi_join
from tallystar.sources import files
from tallystar.sources.batches import BatchTable
from tallystar.sources.scratch import working_tables
from tallystar.streaming.deliveries import for_each_batch, read_deliveries

EXTRACT_BATCH = 0

# Deduplication key: the sale ID, or the arrival number for rows with missing keys.
_IDENTITY_COLUMNS = ["kind", "identity"]


class BatchChanges(NamedTuple):
    """The changes from one batch to apply to the tables derived from the ledger.

    ``entries`` holds the new canonical records. When deliveries arrive out of order, some of these are earlier
    copies of recorded sales, and ``retracted`` holds the entries that they supersede.
    """

    batch: int
    is_first: bool
    entries: DataFrame
    retracted: DataFrame | None
    ledger: BatchTable

    @property
    def sales(self) -> DataFrame:
        return cleaning.sales(self.entries)

    @property
    def retracted_sales(self) -> DataFrame:
        return cleaning.sales(self.retracted)

    @property
    def all_sales(self) -> DataFrame:
        """All valid sales up to and including this batch."""
        return cleaning.sales(self.ledger.read(before=self.batch + 1))

    def restated(
        self, group_columns: Mapping[str, Column]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the sales to aggregate, with ``group_columns`` added, and the groups whose aggregates are stale.

        A sale cannot be retracted from a minimum, so groups with retractions are recomputed from all remaining sales.
        """
        new_sales = self.sales.withColumns(group_columns)
        if self.retracted is None:
            return new_sales, None
        stale_groups = (
            self.retracted_sales.withColumns(group_columns)
            .select(*group_columns)
            .distinct()
        )
        remaining_sales = bloom_semi_join(
            self.all_sales.withColumns(group_columns), stale_groups
        )
        return (
            remaining_sales.unionByName(
                new_sales.join(stale_groups, list(group_columns), "left_anti")
            ),
            stale_groups,
        )


class Ledger:
    """Stores the canonical record and validation result of every sale, including cancelled and unparseable ones.

    It holds the columns needed to build facts, plus any ``extra_columns``. The other raw columns are never read.
    """

    def __init__(self, spark: SparkSession, path: str, extra_columns: Sequence[str]):
        self._table = BatchTable(spark, path, partition_by="kind", sort_by="identity")
        self._columns = ["arrival_no", "fault", *INPUT_COLUMNS, *extra_columns]

    def last_batch(self) -> int | None:
        return max(self._table.live_batches(), default=None)

    def record_extract(self, extract: DataFrame) -> None:
        """Initialize the ledger from an extract, whose rows precede every delivery."""
        if self.last_batch() is not None and not self._table.has_batch(EXTRACT_BATCH):
            raise ValueError("The extract must be recorded before the first delivery")
        null_arrival_columns = {
            "arrival_no": lit(None).cast("bigint"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
        self._table.write(
            EXTRACT_BATCH, self._entries(extract.withColumns(null_arrival_columns))
        )

    def record_deliveries(self, deliveries: DataFrame) -> None:
        """Upsert, as the next batch, the rows that are new or arrived earlier than their existing entry.

        The history scan is limited to this batch's ID range, and only rows with matching IDs are shuffled.
        """
        deduplicated_df = self._entries(
            deliveries.withColumn("line_no", col("arrival_no"))
        )
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            self._table.write(EXTRACT_BATCH + 1, deduplicated_df)
            return
        with working_tables(self._table.spark) as stage_step:
            deduplicated_df = stage_step(deduplicated_df)
            history = self._table.read(
                matching=deduplicated_df.select(_IDENTITY_COLUMNS)
            )
            existing_df = history.selectExpr(
                *_IDENTITY_COLUMNS, "arrival_no AS recorded_no", "true AS seen"
            )
            upserts = stage_step(
                deduplicated_df.join(existing_df, _IDENTITY_COLUMNS, "left").where(
                    "seen IS NULL OR arrival_no < recorded_no"
                )
            )
            superseded_keys = upserts.where("seen").select(_IDENTITY_COLUMNS)
            self._table.write(
                last_batch_id + 1,
                upserts.select(deduplicated_df.columns),
                None if superseded_keys.isEmpty() else superseded_keys,
            )

    def _entries(self, raw_df: DataFrame) -> DataFrame:
        return cleaning.validate_and_deduplicate(raw_df).selectExpr(
            "if(keyless_line_no IS NULL, 'sale', 'row') AS kind",
            "if(keyless_line_no IS NULL, sale_id, string(arrival_no)) AS identity",
            *self._columns,
        )

    def intake(self, batch_id: int) -> BatchChanges:
        superseded_keys = self._table.removed_by(batch_id)
        retracted = (
            None
            if superseded_keys is None
            else self._table.read(before=batch_id, matching=superseded_keys)
        )
        is_first = not self._table.live_batches(before=batch_id)
        return BatchChanges(
            batch_id, is_first, self._table.read_batch(batch_id), retracted, self._table
        )


class DeliveryJob(ABC):
    """Base class for jobs that maintain a ledger, and the tables that ``update`` derives from it, in one directory.

    Rows are written to the ledger first, and all other tables are derived from it. An interrupted job therefore
    completes its last batch before starting another, and replayed rows only add an empty batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = folder
        self._ledger = Ledger(spark, f"{folder}/ledger", extra_columns)

    def table(self, name: str, *key_columns: str, **layout_options: str) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/{name}", key_columns, **layout_options
        )

    @abstractmethod
    def update(self, changes: BatchChanges) -> None:
        """Write batch ``changes.batch`` of every derived table."""

    def seed(self, extract: DataFrame) -> None:
        """Load the initial history from a raw extract. Once it completes, further calls are no-ops."""
        self._ledger.record_extract(extract)
        self._finish_last_batch()

    def merge(self, deliveries: DataFrame) -> None:
        """Merge a batch of delivered rows into the ledger and the derived tables."""
        self._finish_last_batch()
        self._ledger.record_deliveries(deliveries)
        self._finish_last_batch()

    def follow(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Merge files as they arrive in ``landing_path``. Without an ``interval``, stop after the available files."""
        stream = read_deliveries(self.spark, landing_path, files_per_batch)
        return for_each_batch(
            stream, self.folder, lambda batch_df, _: self.merge(batch_df), interval
        )

    def _finish_last_batch(self) -> None:
        batch_id = self._ledger.last_batch()
        marker_path = f"{self.folder}/_finished/{batch_id}"
        if batch_id is not None and not files.exists(self.spark, marker_path):
            changes = self._ledger.intake(batch_id)
            with working_tables(self.spark) as stage_step:
                self.update(
                    changes
                    if changes.retracted is None
                    else changes._replace(retracted=stage_step(changes.retracted))
                )
            files.write_marker(self.spark, marker_path)
