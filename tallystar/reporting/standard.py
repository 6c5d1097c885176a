"""The six standard reports. Percentages are multiplied by 100 and rounded to two places.

Products and sellers are grouped by name rather than ID, so duplicate names are combined. Ties are broken by name.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lag

from tallystar.functions.ratios import money_sum, rounded_quotient
from tallystar.reporting import views
from tallystar.schema import CALENDAR, FACT, PRODUCT, SELLER, Table
from tallystar.star import Star

NUM_TOP_PRODUCTS = 10


def _sales_aggregates() -> list[Column]:
    return [
        money_sum("net_revenue").alias("revenue"),
        money_sum("gross_profit").alias("gross_profit"),
        F.count("*").alias("transactions"),
    ]


def _aggregate_by_dimension(
    star: Star, dimension: Table, *attributes: str
) -> DataFrame:
    """Aggregate sales by dimension attributes, pre-aggregating by the join key to avoid skew."""
    totals_by_key = star[FACT].groupBy(dimension.key).agg(*_sales_aggregates())
    return (
        totals_by_key.join(star[dimension], dimension.key)
        .groupBy(*attributes)
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum("gross_profit").alias("gross_profit"),
            F.sum("transactions").alias("transactions"),
        )
    )


def _margin_pct() -> Column:
    return rounded_quotient("100 * gross_profit", "revenue").alias("margin_pct")


def executive_kpis(star: Star) -> DataFrame:
    """Return one row of headline KPIs. A ratio is null if its denominator is zero or null."""
    average_ticket = rounded_quotient("revenue", "transactions").alias("avg_ticket")
    return (
        star[FACT]
        .agg(*_sales_aggregates())
        .select(
            "revenue", "gross_profit", _margin_pct(), "transactions", average_ticket
        )
    )


def monthly_totals(star: Star) -> DataFrame:
    return views.evaluate(views.SALES_MONTHLY, star)


def top_products(star: Star, count: int = NUM_TOP_PRODUCTS) -> DataFrame:
    product_totals = _aggregate_by_dimension(
        star, PRODUCT, "product_name", "category"
    ).drop("transactions")
    return product_totals.orderBy(desc("revenue"), "product_name", "category").limit(
        count
    )


def seller_totals(star: Star) -> DataFrame:
    return _aggregate_by_dimension(star, SELLER, "seller_name", "seller_team")


def yearly_totals(star: Star) -> DataFrame:
    """Return revenue per year and its growth over the previous year with sales. Partial years are not adjusted."""
    totals_by_year = _aggregate_by_dimension(star, CALENDAR, "year").withColumn(
        "previous", lag("revenue").over(Window.orderBy("year"))
    )
    growth = rounded_quotient("100 * (revenue - previous)", "previous")
    return totals_by_year.select("year", "revenue", growth.alias("yoy_growth_pct"))


def channel_totals(star: Star) -> DataFrame:
    return (
        star[FACT]
        .groupBy("channel")
        .agg(*_sales_aggregates())
        .select("channel", "revenue", "gross_profit", _margin_pct())
    )


class Report(NamedTuple):
    """A report definition: its query, row label column and sort columns. A ``-`` prefix sorts descending."""

    rows: Callable[[Star], DataFrame]
    label: str | None
    sort_by: tuple[str, ...]

    @property
    def order(self) -> list[Column]:
        return [
            desc(name[1:]) if name.startswith("-") else asc(name)
            for name in self.sort_by
        ]

    def run(self, star: Star) -> DataFrame:
        return self.rows(star).orderBy(self.order)


REPORTS = {
    "executive_kpis": Report(executive_kpis, None, ("revenue",)),
    "monthly_trend": Report(monthly_totals, "year_month", ("year", "month_number")),
    "top_products": Report(
        top_products, "product_name", ("-revenue", "product_name", "category")
    ),
    "seller_ranking": Report(
        seller_totals, "seller_name", ("-revenue", "seller_name", "seller_team")
    ),
    "yearly_growth": Report(yearly_totals, "year", ("year",)),
    "channel_margin": Report(channel_totals, "channel", ("-revenue", "channel")),
}
