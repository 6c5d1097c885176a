"""Build dimension tables from clean sales.

Sales may have conflicting attribute values for a customer, product, seller or region. Each attribute resolves to
its most frequent non-null, non-empty value, with ties broken by the smallest value. Frequencies are counted per
value instead of with ``mode``, which would hold all values of one member in one task. The counts can also be
merged across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_format,
    dayofmonth,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    month,
    posexplode,
    quarter,
    struct,
    weekday,
    when,
    year,
)

from tallystar.functions.dates import date_key, explode_range, period_label
from tallystar.operators.reshape import stack_rows
from tallystar.schema import ENTITY_DIMENSIONS, UNKNOWN, Table

_SOURCE_COLUMN_BY_ATTRIBUTE = {"segment": "customer_segment"}


def dimension_label(table: Table) -> str:
    return table.name.removeprefix("dim_")


def attribute_source_columns(table: Table) -> list[str]:
    """Return the clean sales columns that a dimension's attributes are derived from."""
    return [_SOURCE_COLUMN_BY_ATTRIBUTE.get(name, name) for name in table.attributes]


def count_attribute_values(
    sales_df: DataFrame, tables: Sequence[Table] = ENTITY_DIMENSIONS
) -> DataFrame:
    """Count sales as ``votes`` per dimension, member, attribute and value. Empty values count as null."""
    columns_by_dimension = {
        dimension_label(table): [
            col(table.key),
            array(*attribute_source_columns(table)),
        ]
        for table in tables
    }
    stacked_df = sales_df.select(
        stack_rows(columns_by_dimension, ["dimension", "member_id", "values"])
    )
    # Most sales of a member have identical attribute values, so pre-aggregate before exploding.
    aggregated_df = stacked_df.groupBy(stacked_df.columns).agg(
        count("*").alias("votes")
    )
    attribute_map = map_from_arrays(
        lit(list(columns_by_dimension)), lit([table.attributes for table in tables])
    )
    exploded_df = aggregated_df.select(
        "*", posexplode(attribute_map[col("dimension")]).alias("place", "attribute")
    )
    return merge_value_counts(
        exploded_df.withColumn("value", expr("nullif(values[place], '')"))
    )


def merge_value_counts(counts: DataFrame) -> DataFrame:
    """Merge partial value counts, such as those from several batches of sales."""
    return counts.groupBy("dimension", "member_id", "attribute", "value").agg(
        F.sum("votes").alias("votes")
    )


def _most_frequent_value(condition: Column) -> Column:
    sort_key = struct((-col("votes")).alias("behind"), "value")
    return F.min(when(condition & isnotnull("value"), sort_key))["value"]


def elect(counts: DataFrame, table: Table) -> DataFrame:
    """Build dimension rows from the most frequent values, with each member's sale count in ``sales_seen``."""
    attribute = col("attribute")
    return (
        counts.where(col("dimension") == dimension_label(table))
        .groupBy(col("member_id").alias(table.key))
        .agg(
            *[
                coalesce(_most_frequent_value(attribute == name), lit(UNKNOWN)).alias(
                    name
                )
                for name in table.attributes
            ],
            F.sum(when(attribute == table.attributes[0], col("votes"))).alias(
                "sales_seen"
            ),
        )
    )


def build_entity_dimension(sales_df: DataFrame, table: Table) -> DataFrame:
    """Build the customer, product, seller or region dimension. Missing attributes default to ``Unknown``."""
    return elect(count_attribute_values(sales_df, [table]), table).drop("sales_seen")


def find_attribute_conflicts(counts: DataFrame) -> DataFrame:
    """Return attributes with conflicting values, with the selected value, its frequency and a tie flag."""
    selected_value = _most_frequent_value(lit(True))
    largest_mode = F.max(struct("votes", "value"))["value"]
    return (
        counts.where("value IS NOT NULL")
        .groupBy("dimension", "member_id", "attribute")
        .agg(
            count("*").alias("candidates"),
            F.sum("votes").alias("total_votes"),
            selected_value.alias("winner"),
            F.max("votes").alias("winner_votes"),
            (selected_value != largest_mode).alias("tied"),
        )
        .where("candidates > 1")
    )


def build_date_dimension(sales_df: DataFrame) -> DataFrame:
    """Build one row per day from the first to the last ``sale_date``, with English names and Monday as day 1."""
    date_range_df = sales_df.agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )
    day = col("date")
    return date_range_df.select(
        explode_range(col("first_day"), col("last_day")).alias("date")
    ).select(
        date_key(day).alias("date_id"),
        day,
        year(day).cast("smallint").alias("year"),
        concat(lit("Q"), quarter(day)).alias("quarter"),
        month(day).cast("smallint").alias("month_number"),
        date_format(day, "MMMM").alias("month_name"),
        period_label(day, "month").alias("year_month"),
        dayofmonth(day).cast("smallint").alias("day"),
        (weekday(day) + 1).cast("smallint").alias("weekday_number"),
        date_format(day, "EEEE").alias("weekday_name"),
        (weekday(day) >= 5).alias("is_weekend"),
    )
