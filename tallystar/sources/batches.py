"""Append-only Parquet tables with one folder per batch. Writes are idempotent, so retries never duplicate rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from tallystar.operators.joins import bloom_semi_join
from tallystar.operators.ranking import keep_first_per_key
from tallystar.operators.reshape import union_all
from tallystar.sources import files
from tallystar.sources.outputs import claim_output_path

COMPACT_AFTER = 30
"""Compaction threshold: the maximum number of folders a read has to open."""

_BATCH_COLUMN = "_batch"


class _CommittedFolder(NamedTuple):
    """A committed folder holding the compacted rows of batches ``since`` through ``batch``."""

    batch: int
    since: int
    has_removals: int


def _apply_tombstones(df: DataFrame, tombstones: list[DataFrame]) -> DataFrame:
    if not tombstones:
        return df
    removed = union_all(tombstones).alias("removed")
    join_conditions = [
        expr(f"stored.{name} <=> removed.{name}")
        for name in removed.columns
        if name != _BATCH_COLUMN
    ]
    return df.alias("stored").join(
        removed,
        [*join_conditions, expr(f"stored.{_BATCH_COLUMN} < removed.{_BATCH_COLUMN}")],
        "left_anti",
    )


class BatchTable:
    """A merge-on-read table stored in ``<path>/batch=<n>`` folders, each visible once it has a commit marker.

    A batch appends rows and may delete earlier ones with tombstones. With a ``key``, writes are upserts: the row
    from the latest batch wins. Write cost therefore scales with the changes rather than the table size, and
    committed files are immutable. ``partition_by`` (a low-cardinality column) and ``sort_by`` enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        compact_after: int | None = None,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._compact_after = compact_after or COMPACT_AFTER
        self._partitions = [partition_by] if partition_by else []
        self._order = [*self._partitions, *([sort_by] if sort_by else key)]

    def live_batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the batches whose folders make up the table. All others are compacted into these."""
        return [folder.batch for folder in self._live(before)]

    def has_batch(self, batch_id: int) -> bool:
        return bool(self._complete(batch_id))

    def write(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Write a batch, unless an earlier attempt already committed it.

        ``removed`` holds tombstones that delete matching rows from earlier batches. Its columns must be the same
        in every batch.
        """
        if self.has_batch(batch_id):
            return
        claim_output_path(self.spark, self.path)
        batch_literal = lit(batch_id).cast("bigint")
        df = df.withColumn(_BATCH_COLUMN, batch_literal)
        tombstones = (
            []
            if removed is None
            else [removed.withColumn(_BATCH_COLUMN, batch_literal)]
        )
        live_folders = self._live()
        if not live_folders:
            files.write_marker(self.spark, f"{self.path}/_SCHEMA", df.schema.json())
        if folders_to_compact := self._due_for_merging(live_folders):
            all_tombstones = tombstones + self._removals(folders_to_compact)
            df = self._latest(
                _apply_tombstones(
                    self._scan(folders_to_compact), all_tombstones
                ).unionByName(df)
            )
            tombstones = (
                tombstones if folders_to_compact == live_folders else all_tombstones
            )
        if tombstones:
            union_all(tombstones).write.mode("overwrite").parquet(
                self._removals_path(batch_id)
            )
        output_df = df.sortWithinPartitions(self._order) if self._order else df
        writer = output_df.write.option("partitionOverwriteMode", "static").partitionBy(
            self._partitions
        )
        writer.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")
        first_batch_id = folders_to_compact[0].since if folders_to_compact else batch_id
        files.write_marker(
            self.spark,
            f"{self.path}/batch={batch_id}/_COMPLETE-{batch_id}-{first_batch_id}-{len(tombstones[:1])}",
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows added by a batch."""
        return (
            self._scan(self._complete(batch_id))
            .where(col(_BATCH_COLUMN) == batch_id)
            .drop(_BATCH_COLUMN)
        )

    def removed_by(self, batch_id: int) -> DataFrame | None:
        """Return the tombstones passed as ``removed`` when the batch was written."""
        tombstones = self._removals(self._complete(batch_id))
        return (
            tombstones[0].where(col(_BATCH_COLUMN) == batch_id).drop(_BATCH_COLUMN)
            if tombstones
            else None
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot of the table, or the snapshot ``before`` a given batch.

        ``matching`` filters the rows with a semi join on its columns and should be cheap to recompute. Other rows
        are pruned by range where the layout allows, and are never shuffled.
        """
        live_folders = self._live(before)
        if not live_folders:
            raise FileNotFoundError(f"No complete batch in {self.path}")
        df = self._scan(live_folders)
        if matching is not None:
            df = bloom_semi_join(df.where(self._within_reach(matching)), matching)
        df = _apply_tombstones(df, self._removals(live_folders))
        return (self._latest(df) if len(live_folders) > 1 else df).drop(_BATCH_COLUMN)

    def _within_reach(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate: each partition in ``keys_df``, with the min/max range of its other columns."""
        partition_columns = [
            name for name in keys_df.columns if name in self._partitions
        ]
        range_dtypes = dict(keys_df.drop(*partition_columns).dtypes)
        if not range_dtypes:
            return col(partition_columns[0]).isin(
                [value for (value,) in keys_df.distinct().collect()]
            )

        def build_predicate(row: Row) -> Column:
            range_filters = [
                col(name).between(
                    *(lit(bound).cast(range_dtypes[name]) for bound in row[name])
                )
                for name in range_dtypes
            ]
            return reduce(
                and_,
                [col(name) == row[name] for name in partition_columns] + range_filters,
            )

        min_max_exprs = [
            expr(f"array(string(min({name})), string(max({name}))) AS {name}")
            for name in range_dtypes
        ]
        return reduce(
            or_,
            map(
                build_predicate,
                keys_df.groupBy(partition_columns).agg(*min_max_exprs).collect(),
            ),
            lit(False),
        )

    def _due_for_merging(
        self, live_folders: list[_CommittedFolder]
    ) -> list[_CommittedFolder]:
        """Select the folders to compact once the compaction threshold is reached.

        Compaction starts at the oldest folder that is no larger than all later ones combined, including the new
        batch (estimated at the size of the latest folder). Folder sizes therefore decrease geometrically from
        oldest to newest, and large historical folders are rarely rewritten.
        """
        if len(live_folders) < self._compact_after:
            return []
        sizes = [
            files.size(self.spark, f"{self.path}/batch={folder.batch}")
            for folder in live_folders
        ]
        return next(
            live_folders[i:]
            for i, size in enumerate(sizes)
            if size <= sum(sizes[i + 1 :]) + sizes[-1]
        )

    def _complete(self, batch_pattern: int | str) -> list[_CommittedFolder]:
        markers = files.glob(
            self.spark, f"{self.path}/batch={batch_pattern}/_COMPLETE-*"
        )
        return sorted(
            _CommittedFolder(*map(int, marker.rsplit("-", 3)[1:])) for marker in markers
        )

    def _live(self, before: int | None = None) -> list[_CommittedFolder]:
        live_folders: list[_CommittedFolder] = []
        for folder in reversed(self._complete("*")):
            if before is None or folder.batch < before:
                live_folders.insert(0, folder)
                before = folder.since
        return live_folders

    def _latest(self, df: DataFrame) -> DataFrame:
        return (
            keep_first_per_key(df, self.key, [desc(_BATCH_COLUMN)]) if self.key else df
        )

    def _removals_path(self, batch_id: int) -> str:
        return f"{self.path}/_removed/{batch_id}"

    def _removals(self, folders: list[_CommittedFolder]) -> list[DataFrame]:
        paths = [
            self._removals_path(folder.batch)
            for folder in folders
            if folder.has_removals
        ]
        return [self.spark.read.parquet(*paths)] if paths else []

    def _scan(self, folders: list[_CommittedFolder]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(files.read_marker(self.spark, f"{self.path}/_SCHEMA"))
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/batch={folder.batch}" for folder in folders]
        ).select(schema.names)
