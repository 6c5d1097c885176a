"""Product analytics: sales rankings, return rates, market basket analysis and the price-volume bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    struct,
    when,
    year,
    zeroifnull,
)

from tallystar.functions.ratios import money_sum, money_sum_or_zero, ratio
from tallystar.functions.status import is_return
from tallystar.operators.baskets import Baskets
from tallystar.operators.joins import join_lookup_tables
from tallystar.operators.ranking import top_n_per_group
from tallystar.schema import FACT, PRODUCT
from tallystar.sources.scratch import stage
from tallystar.star import Star


def return_rates(star: Star) -> DataFrame:
    """Compute each product's return rate and returned revenue, along with its category's return rate."""
    product_totals = (
        star[FACT]
        .groupBy("product_id")
        .agg(
            count("*").alias("transactions"),
            count_if(is_return()).alias("return_count"),
            zeroifnull(F.sum(when(is_return(), col("quantity")))).alias(
                "returned_units"
            ),
            money_sum_or_zero(when(is_return(), -col("net_revenue"))).alias(
                "returned_revenue"
            ),
        )
    )
    products = stage(
        product_totals.join(
            star[PRODUCT].select("product_id", "category"), "product_id"
        )
    )
    category_rates = products.groupBy("category").agg(
        ratio(F.sum("return_count"), F.sum("transactions")).alias(
            "category_return_rate"
        )
    )
    return join_lookup_tables(
        products, {"category": stage(category_rates)}, spread_by="product_id"
    ).select(
        "product_id",
        "category",
        "transactions",
        "return_count",
        ratio(col("return_count"), col("transactions")).alias("return_rate"),
        "returned_units",
        "returned_revenue",
        "category_return_rate",
    )


def rank_products_by_state_month(star: Star, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per state and month, combining products with the same name and category."""
    group_keys = ["state", "year_month"]
    product_keys = ["product_name", "category"]
    totals = (
        star.facts(*group_keys, *product_keys)
        .groupBy(*group_keys, *product_keys)
        .agg(
            money_sum("net_revenue").alias("revenue"),
            money_sum("gross_profit").alias("gross_profit"),
        )
    )
    top_products = top_n_per_group(
        totals, group_keys, [desc("revenue"), *product_keys], top_n, "position"
    )
    return top_products.select(
        *group_keys, "position", *product_keys, "revenue", "gross_profit"
    )


def price_volume_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects.

    For continuing products (positive net units in both years), the volume effect is the change in units at the prior
    year's price, and the remainder is the price effect. For all other products, the entire change is assortment.
    """
    product_years = (
        star.facts("date")
        .selectExpr(
            "*", "stack(2, year(date), true, year(date) + 1, false) AS (year, now)"
        )
        .groupBy("product_id", "year")
        .agg(
            money_sum_or_zero(expr("if(now, net_revenue, 0)")).alias("revenue"),
            money_sum_or_zero(expr("if(now, 0, net_revenue)")).alias("prior_revenue"),
            expr("sum(if(now, net_quantity, 0))").alias("units"),
            expr("sum(if(now, 0, net_quantity))").alias("prior_units"),
        )
        .where(col("year").between(year(star.first_day) + 1, year(star.last_day)))
    )
    is_continuing = expr("units > 0 AND prior_units > 0")
    revenue_change = expr("revenue - prior_revenue")
    volume_effect = expr("units - prior_units") * ratio(
        col("prior_revenue"), col("prior_units")
    )
    return (
        product_years.join(star[PRODUCT], "product_id")
        .groupBy("category", col("year").cast("smallint").alias("year"))
        .agg(
            money_sum(revenue_change).alias("revenue_change"),
            F.sum(when(is_continuing, volume_effect).otherwise(0.0)).alias(
                "volume_effect"
            ),
            F.sum(
                when(is_continuing, revenue_change - volume_effect).otherwise(0.0)
            ).alias("price_effect"),
            money_sum_or_zero(when(~is_continuing, revenue_change)).alias(
                "assortment_effect"
            ),
        )
    )


def frequent_product_pairs(star: Star) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift. Returns are excluded.

    A basket is everything one customer buys from one seller on one day.
    """
    basket_id = concat_ws("/", "customer_id", "seller_id", "date_id")
    baskets = Baskets(
        star[FACT]
        .where(~is_return())
        .select(basket_id.alias("basket"), col("product_id").alias("item"))
    )
    pairs = stage(baskets.repeated_pairs().toDF("product_a", "product_b", "baskets"))
    support = stage(baskets.support())
    support_lookups = {
        f"product_{side}": support.toDF(f"product_{side}", f"baskets_{side}")
        for side in "ab"
    }
    lift = (
        col("baskets").cast("double")
        * baskets.count()
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return join_lookup_tables(
        pairs, support_lookups, spread_by=struct("product_a", "product_b")
    ).select(*pairs.columns, "baskets_a", "baskets_b", lift.alias("lift"))
