"""Base measures for every combination of a set of report filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftright,
    when,
)

from tallystar.functions.ratios import money_sum, ratio
from tallystar.operators.sizing import estimate_num_partitions
from tallystar.reporting.measures import compute_measures
from tallystar.schema import FACT
from tallystar.star import Star

_MONEY_MEASURES = ("revenue", "gross_revenue", "gross_profit", "total_cost")
_SUM_EXPRESSIONS = {
    "revenue": "sum(net_revenue)",
    "gross_revenue": "sum(gross_revenue)",
    "gross_profit": "sum(gross_profit)",
    "total_cost": "sum(total_cost)",
    "units": "sum(net_quantity)",
    "transactions": "count(*)",
    "discount_sum": "sum(discount_pct)",
    "discount_count": "count(discount_pct)",
}


def _expand_grouping_sets(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replicate each row per grouping set (``subset``), setting attributes outside the set to null.

    Unlike ``CUBE``, this preserves the input partitioning.
    """
    expanded_df = df.withColumn(
        "subset", explode(sequence(lit(0), lit(2 ** len(attributes) - 1)))
    )
    return expanded_df.withColumns(
        {
            name: when(getbit("subset", lit(bit_index)) == 1, col(name))
            for bit_index, name in enumerate(attributes)
        }
    )


def cube(star: Star, attributes: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute base measures for every grouping set of the attributes. Attributes outside a row's set are null.

    The facts are scanned once and pre-aggregated at the finest grain, and only those rows are expanded per grouping
    set. Sums roll up directly. Distinct counts are not additive, so customers are tracked in mergeable bitmaps, with
    one 64-bit word per 64 consecutive ids. Rows are repartitioned by word before expansion, so each task counts its
    own customers across all grouping sets. The expanded rows are never shuffled, and a larger fact table increases
    the number of tasks rather than their size.
    """
    preaggregated_df = (
        star.facts(*attributes)
        .groupBy(*attributes, shiftright("customer_id", 6).alias("word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(customer_id & 63)))").alias("mask"),
            *[expr(agg_sql).alias(name) for name, agg_sql in _SUM_EXPRESSIONS.items()],
        )
    )
    repartitioned_df = preaggregated_df.repartition(
        estimate_num_partitions(star[FACT], copies=2 ** len(attributes)), "word"
    )
    word_totals_df = (
        _expand_grouping_sets(repartitioned_df, attributes)
        .groupBy("word", "subset", *attributes)
        .agg(
            bit_count(bit_or("mask")).alias("active_customers"),
            *[F.sum(name).alias(name) for name in _SUM_EXPRESSIONS],
        )
    )
    totals_df = word_totals_df.groupBy(*attributes, "subset").agg(
        *[money_sum(name).alias(name) for name in _MONEY_MEASURES],
        *[
            F.sum(name).alias(name)
            for name in ("units", "transactions", "active_customers")
        ],
        ratio(F.sum("discount_sum"), F.sum("discount_count")).alias("avg_discount"),
    )
    return compute_measures(totals_df, attributes, measures)
