"""Deduplication, top-N and running totals, without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from tallystar.sources.scratch import stage

Columns = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, group_by: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this limit on the map side (``WindowGroupLimit``), so each input partition shuffles
    at most ``n`` rows per group, regardless of group size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def keep_first_per_key(
    df: DataFrame, key_cols: Columns, order_by: Columns
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_group(df, key_cols, order_by, 1, "_rank").drop("_rank")


def running_totals_by_block(
    df: DataFrame,
    block_col: str,
    order_by: Columns,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute ``running_totals`` for rows that ``block_col`` already splits into bounded, ascending blocks.

    Each block is summed independently, then offset by the total of the preceding blocks. Only the block totals,
    one row per block, are processed in a single task.
    """
    block_keys = [*within, block_col]
    group_window = Window.partitionBy(*within)
    block_totals = df.groupBy(*block_keys).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    offsets = block_totals.select(
        *block_keys,
        *[
            (F.sum(name).over(group_window.orderBy(block_col)) - col(name)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"final_{name}") for name in measures],
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(offsets, block_keys).withColumns(
        {
            name: col(name) + F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )


def running_totals(
    df: DataFrame,
    order_by: Columns,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its grand total as ``final_<name>``.

    Totals restart for every ``within`` group. Rows are range-partitioned into roughly equal blocks and materialized,
    because the range boundaries are sampled and could change on recomputation.
    """
    partitioned = stage(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return running_totals_by_block(
        partitioned, "_range", order_by, measures, within
    ).drop("_range")


def with_row_number(
    df: DataFrame, order_by: Columns, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers as the bigint column ``position``, for any number of rows."""
    return running_totals(df, order_by, {"position": lit(1)}, within).drop(
        "final_position"
    )
