"""Build the SCD Type 2 history of a dimension, as if it had been rebuilt after each day of sales.

Cumulative value counts never decrease, so the most frequent value on a given day is the one with the lowest
(negated count, value) sort key so far. The history is therefore a running minimum rather than a daily recomputation.
A regular member is aggregated in one task. For a hot key, such as a walk-in account, no window holds more than one
row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from tallystar.etl.dimensions import attribute_source_columns
from tallystar.operators.joins import hot_keys
from tallystar.operators.sizing import estimate_num_partitions
from tallystar.schema import UNKNOWN, Table


def _explode_attributes(table: Table) -> Column:
    return posexplode(array(*attribute_source_columns(table))).alias("place", "value")


def _attribute_value_window(table: Table) -> WindowSpec:
    return Window.partitionBy(table.key, "place", "value").orderBy("sale_date")


def _daily_votes(sales: DataFrame, table: Table, partitions: int) -> DataFrame:
    """Count sales as ``votes`` per member, day, attribute position (``place``) and ``value``."""
    group_keys = [table.key, "sale_date"]
    source_columns = attribute_source_columns(table)
    aggregated_df = (
        sales.groupBy(*group_keys, *source_columns)
        .count()
        .repartition(partitions, *group_keys)
    )
    exploded_df = aggregated_df.select(*group_keys, "count", _explode_attributes(table))
    return exploded_df.groupBy(*group_keys, "place", "value").agg(
        F.sum("count").alias("votes")
    )


def _best_daily_ranks(ranked_df: DataFrame, table: Table) -> DataFrame:
    """Return each attribute's lowest sort key per member and day, among the non-empty values seen that day."""
    return ranked_df.groupBy(table.key, "sale_date").agg(
        *[
            expr(
                f"min(struct(behind, value)) FILTER (WHERE place = {position} AND value != '') AS {name}"
            )
            for position, name in enumerate(table.attributes)
        ]
    )


def _rank_values_by_member(
    sales: DataFrame, table: Table, partitions: int
) -> DataFrame:
    """Compute ``_best_daily_ranks`` in one shuffle, partitioning by member before exploding the attributes."""
    # Each task sorts its rows twice, by value and then by day, so double the partition count to halve its input.
    partitioned_df = sales.repartition(2 * partitions, table.key)
    exploded_df = partitioned_df.select(
        table.key, "sale_date", _explode_attributes(table)
    )
    return _best_daily_ranks(
        exploded_df.withColumn(
            "behind", -count("*").over(_attribute_value_window(table))
        ),
        table,
    )


def _rank_values_skewed(sales: DataFrame, table: Table, partitions: int) -> DataFrame:
    """Compute ``_best_daily_ranks`` for skewed keys, repartitioning each member's counts by value and then by day."""
    daily_counts_df = _daily_votes(sales, table, partitions).repartition(
        partitions, table.key, "place", "value"
    )
    ranked_df = daily_counts_df.withColumn(
        "behind", -F.sum("votes").over(_attribute_value_window(table))
    )
    return _best_daily_ranks(
        ranked_df.repartition(partitions, table.key, "sale_date"), table
    )


def build_daily_versions(sales: DataFrame, table: Table) -> DataFrame:
    """Return the most frequent attribute values to date and their 1-based ``version`` per member and ``sale_date``.

    ``sales`` is counted to size the partitions and sampled for hot keys, so it should be cheap to re-read.
    The regular and skewed paths return the same rows; the sample only determines which keys get skew handling.
    """
    partitions = estimate_num_partitions(sales, copies=len(table.attributes))
    hot_key_values = hot_keys(sales, table.key)
    key = col(table.key)
    is_hot_key = when(key.isNull(), None in hot_key_values).otherwise(
        key.isin([member for member in hot_key_values if member is not None])
    )
    daily_ranks_df = _rank_values_by_member(sales.where(~is_hot_key), table, partitions)
    if hot_key_values:
        daily_ranks_df = daily_ranks_df.unionByName(
            _rank_values_skewed(sales.where(is_hot_key), table, partitions)
        )
    member_window = Window.partitionBy(table.key).orderBy("sale_date")
    resolved_df = daily_ranks_df.repartition(partitions, table.key).withColumns(
        {
            name: coalesce(F.min(name).over(member_window)["value"], lit(UNKNOWN))
            for name in table.attributes
        }
    )
    attributes = struct(*table.attributes)
    changes_df = resolved_df.withColumn(
        "version",
        (~attributes.eqNullSafe(lag(attributes).over(member_window))).cast("int"),
    )
    return changes_df.withColumn(
        "version", F.sum("version").over(member_window).cast("int")
    )


def versions(daily_versions_df: DataFrame, table: Table) -> DataFrame:
    """Collapse ``build_daily_versions`` output to one row per member and version; ``valid_to`` is null if current."""
    version_starts_df = daily_versions_df.groupBy(
        table.key, "version", *table.attributes
    ).agg(F.min("sale_date").alias("valid_from"))
    valid_to = (
        lead("valid_from").over(Window.partitionBy(table.key).orderBy("version")) - 1
    )
    return version_starts_df.select(
        table.key,
        "version",
        "valid_from",
        valid_to.alias("valid_to"),
        *table.attributes,
    )
