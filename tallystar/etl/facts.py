"""Compute the sales fact measures using exact decimal arithmetic, rounding each result only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, try_multiply, when

from tallystar.functions.dates import date_key
from tallystar.functions.ratios import rounded_quotient
from tallystar.functions.status import is_return
from tallystar.schema import FACT, LINE_MARGIN_TYPE, LINE_MONEY_TYPE

DERIVED_COLUMNS = (
    "net_quantity",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "total_cost",
    "gross_profit",
    "margin_pct",
)

INPUT_COLUMNS = (
    "sale_date",
    *(name for name in FACT.columns if name not in ("date_id", *DERIVED_COLUMNS)),
)
"""The clean sales columns required to build the fact table."""


def _times_quantity(unit_column: str) -> Column:
    return try_multiply(unit_column, "net_quantity").try_cast(LINE_MONEY_TYPE)


def with_amounts(sales_df: DataFrame) -> DataFrame:
    """Compute ``DERIVED_COLUMNS`` from price, quantity, discount, cost and status; returns are negative.

    Amounts are first computed per unit, where they always fit a decimal without loss of precision. Null operands
    and overflows yield null. The margin is a fraction, and is 0 when revenue is zero.
    """
    per_unit_df = (
        sales_df.withColumn(
            "net_quantity", try_multiply("quantity", when(is_return(), -1).otherwise(1))
        )
        .withColumn("unit_discount", expr("unit_price * discount_pct"))
        .withColumn("unit_net", expr("unit_price - unit_discount"))
        .withColumn("unit_profit", expr("unit_net - unit_cost"))
    )
    is_zero_revenue = expr(
        "unit_net IS NOT NULL AND (unit_net = 0 OR net_quantity = 0)"
    )
    margin = rounded_quotient("unit_profit", "unit_net", LINE_MARGIN_TYPE)
    return per_unit_df.withColumns(
        {
            "gross_revenue": _times_quantity("unit_price"),
            "discount_amount": _times_quantity("unit_discount"),
            "net_revenue": _times_quantity("unit_net"),
            "total_cost": _times_quantity("unit_cost"),
            "gross_profit": _times_quantity("unit_profit"),
            "margin_pct": when(
                is_zero_revenue, lit(0).cast(LINE_MARGIN_TYPE)
            ).otherwise(margin),
        }
    ).drop("unit_discount", "unit_net", "unit_profit")


def build_fact_table(sales_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build fact rows from clean sales, keeping any ``extra_columns``. Quantities stay bigint until the load."""
    return (
        with_amounts(sales_df)
        .withColumn("date_id", date_key("sale_date"))
        .selectExpr(*FACT.columns, *extra_columns)
    )
