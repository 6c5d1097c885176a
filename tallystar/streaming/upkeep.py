"""Three strategies for incrementally applying ledger changes to a table. Each writes only the rows a batch affects."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallystar.sources.batches import BatchTable
from tallystar.streaming.ledger import BatchChanges

Transform = Callable[[DataFrame], DataFrame]


def append(
    table: BatchTable, changes: BatchChanges, transform: Transform, *key_columns: str
) -> None:
    """Append new entries after applying the row-wise ``transform``, and delete rows derived from retracted entries."""
    deletes_df = (
        None
        if changes.retracted is None
        else transform(changes.retracted).select(*key_columns)
    )
    table.write(changes.batch, transform(changes.entries), deletes_df)


def upsert_running_totals(
    table: BatchTable,
    changes: BatchChanges,
    to_metrics: Transform,
    aggregate: Transform,
) -> None:
    """Upsert running totals by aggregating the metrics of new sales with the existing totals for the same keys."""
    sales_df, restated_keys_df = changes.restated(
        {name: col(name) for name in table.key}
    )
    metrics_df = to_metrics(sales_df)
    if not changes.is_first:
        existing_df = table.read(
            before=changes.batch, matching=changes.sales.select(table.key)
        )
        metrics_df = metrics_df.unionByName(
            existing_df
            if restated_keys_df is None
            else existing_df.join(restated_keys_df, table.key, "left_anti")
        )
    table.write(changes.batch, aggregate(metrics_df), restated_keys_df)


def recompute_affected_groups(
    table: BatchTable,
    changes: BatchChanges,
    partials: BatchTable,
    group_keys: Mapping[str, Column],
    aggregate: Transform,
) -> None:
    """Upsert non-additive aggregates, such as modes and distinct counts, computed from additive partial aggregates.

    ``group_keys`` maps a sale to its group in ``partials``, and its last column is the key of ``table``. Only groups
    with new or retracted sales in this batch are recomputed.
    """
    group_columns = [column.alias(name) for name, column in group_keys.items()]
    affected_keys_df = changes.sales.select(group_columns)
    deletes_df = None
    if changes.retracted is not None:
        affected_keys_df = affected_keys_df.union(
            changes.retracted_sales.select(group_columns)
        )
        deletes_df = (
            changes.retracted_sales.select(group_columns[-1])
            .toDF(*table.key)
            .distinct()
        )
    partials_df = partials.read(
        before=changes.batch + 1,
        matching=None if changes.is_first else affected_keys_df,
    )
    table.write(changes.batch, aggregate(partials_df), deletes_df)
