"""Match returns to purchases, since the source systems do not link them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, last, struct, when

from tallystar.functions.status import is_return
from tallystar.operators.ranking import keep_first_per_key
from tallystar.star import Star

_JOIN_KEYS = ("customer_id", "product_id")


def match_returns(star: Star) -> DataFrame:
    """Match each return to the customer's latest purchase of the product on or before the return date.

    This is a left as-of join, with ties broken by the highest sale id. Facts are deduplicated to one purchase and one
    return per customer, product and day before the shuffle, so the window that forward-fills purchases is bounded by
    the number of calendar days, regardless of customer skew.
    """
    facts = star.facts("date").withColumn("is_return", is_return())
    daily_facts = keep_first_per_key(
        facts, [*_JOIN_KEYS, "date", "is_return"], [desc("sale_id")]
    )
    purchase = when(~col("is_return"), struct("sale_id", "date", "seller_id"))
    window = (
        Window.partitionBy(*_JOIN_KEYS)
        .orderBy("date", "is_return")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = daily_facts.withColumn(
        "purchase", last(purchase, ignorenulls=True).over(window)
    )
    matches = forward_filled.where("is_return AND purchase IS NOT NULL").select(
        *_JOIN_KEYS, "date", "purchase"
    )
    return (
        facts.where("is_return")
        .join(matches, [*_JOIN_KEYS, "date"], "left")
        .selectExpr(
            "sale_id",
            *_JOIN_KEYS,
            "date AS return_date",
            "-net_revenue AS returned_revenue",
            "purchase.sale_id AS purchase_sale_id",
            "purchase.date AS purchase_date",
            "purchase.seller_id AS purchase_seller_id",
            "datediff(date, purchase.date) AS days_to_return",
        )
    )
