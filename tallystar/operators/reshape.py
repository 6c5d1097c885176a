"""Helpers to union and unpivot results, and to fill gaps in a series."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, stack, when

from tallystar.functions.dates import explode_range


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stack_rows(
    values_by_label: Mapping[str, Sequence[Column]], output_cols: Sequence[str]
) -> Column:
    """Build a ``stack`` expression that unpivots each input row into one ``(label, *values)`` row per label."""
    stack_args = [
        arg
        for label, values in values_by_label.items()
        for arg in (lit(label), *values)
    ]
    return stack(lit(len(values_by_label)), *stack_args).alias(*output_cols)


def aggregate_to_rows(
    df: DataFrame,
    aggs_by_label: Mapping[str, Sequence[Column]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per label, even if ``df`` is empty."""
    return df.agg(stack_rows(aggs_by_label, output_cols))


def fill_gaps(
    df: DataFrame, key_cols: Sequence[str], index_col: str, start: Column, end: Column
) -> DataFrame:
    """Give each key a row for every date or integer ``index_col`` from ``start`` to ``end``; added rows hold nulls.

    ``df`` must have at most one row per key and index, so the range bounds each window partition. Each row is
    exploded to fill the gap that follows it, which avoids a second pass or a join to a date spine.
    """
    window = Window.partitionBy(*key_cols).orderBy(index_col)
    exploded = df.withColumns(
        {
            "_from": when(lag(index_col).over(window).isNull(), start).otherwise(
                col(index_col)
            ),
            "_to": coalesce(lead(index_col).over(window) - 1, end),
        }
    ).withColumn("_step", explode_range(col("_from"), col("_to")))
    value_exprs = [
        f"if(_step = {index_col}, {name}, NULL) AS {name}"
        for name in df.columns
        if name not in (*key_cols, index_col)
    ]
    return exploded.selectExpr(*key_cols, f"_step AS {index_col}", *value_exprs)
