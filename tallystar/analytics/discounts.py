"""Seller discount effects and discount response. Free samples (a discount of 1 or more) are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tallystar.functions.ratios import ratio
from tallystar.functions.status import is_return
from tallystar.operators.joins import hot_keys, salted_join
from tallystar.schema import FACT
from tallystar.sources.scratch import stage
from tallystar.star import Star

BACKFIT_ITERATIONS = 10
ITERATIONS_PER_STAGE = 5
"""Iterations in one plan reuse the pairs' shuffles; truncating the lineage limits recomputation after executor loss."""


def estimate_seller_effects(
    star: Star, iterations: int = BACKFIT_ITERATIONS
) -> DataFrame:
    """Estimate each seller's mean discount, both unadjusted and adjusted for customer mix.

    Discount is modelled as the overall mean plus a customer effect plus a seller effect. Starting from zero, each
    backfitting iteration sets the customer effects and then the seller effects to the mean residual given the other.
    The facts are scanned once; iterations run over one row per customer-seller pair.
    """
    pairs = stage(
        star[FACT]
        .where("discount_pct < 1")
        .groupBy("customer_id", "seller_id")
        .agg(
            count("*").alias("facts"),
            F.sum("discount_pct").cast("double").alias("discounts"),
        )
    )
    hot_keys_by_column = {
        key: hot_keys(pairs, key) for key in ("customer_id", "seller_id")
    }
    raw_mean = ratio(F.sum("discounts"), F.sum("facts"))
    overall_mean = lit(pairs.agg(raw_mean).first()[0]).cast("double")

    def fit_effects(key: str, with_other_effect: DataFrame) -> DataFrame:
        mean_other_effect = ratio(F.sum(col("facts") * col("effect")), F.sum("facts"))
        return with_other_effect.groupBy(key).agg(
            (raw_mean - overall_mean - mean_other_effect).alias("effect")
        )

    def join_effects(effects: DataFrame, join_key: str, salt_key: str) -> DataFrame:
        return salted_join(
            pairs, effects, join_key, hot_keys_by_column[join_key], spread_by=salt_key
        )

    sellers = pairs.groupBy("seller_id").agg(
        F.sum("facts").alias("transactions"), raw_mean.alias("avg_discount")
    )
    seller_effects = sellers.select("seller_id", lit(0.0).alias("effect"))
    for iteration in range(1, iterations + 1):
        customer_effects = fit_effects(
            "customer_id", join_effects(seller_effects, "seller_id", "customer_id")
        )
        seller_effects = fit_effects(
            "seller_id", join_effects(customer_effects, "customer_id", "seller_id")
        )
        if iteration % ITERATIONS_PER_STAGE == 0:
            seller_effects = stage(seller_effects)
    adjusted_discount = (overall_mean + col("effect")).alias("adjusted_discount")
    return sellers.join(seller_effects, "seller_id").select(
        *sellers.columns, adjusted_discount
    )


def fit_discount_response(star: Star) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category and segment, using regular sales only."""
    sales = (
        star.facts("category", "segment")
        .where(~is_return())
        .where("quantity > 0 AND discount_pct < 1")
    )
    # Compare min and max, since the floating-point variance of identical values may not be exactly zero.
    discounts_vary = F.min("discount_pct") < F.max("discount_pct")
    quantities_vary = F.min("quantity") < F.max("quantity")
    regression_columns = (
        col("quantity").cast("double"),
        col("discount_pct").cast("double"),
    )
    return sales.groupBy("category", "segment").agg(
        count("*").alias("transactions"),
        when(discounts_vary, regr_slope(*regression_columns)).alias("slope"),
        when(discounts_vary, regr_intercept(*regression_columns)).alias("intercept"),
        when(discounts_vary & quantities_vary, regr_r2(*regression_columns)).alias(
            "r_squared"
        ),
    )
