"""Predict customer segments with naive Bayes over transaction quantities, discounts and channels.

The model consists only of counts, so subtracting a customer's own counts gives exactly the model trained without
their label. Every labelled customer therefore gets a leave-one-out prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    isnotnull,
    log,
    log1p,
    struct,
    when,
)

from tallystar.operators.joins import join_lookup_tables
from tallystar.schema import CUSTOMER, FACT, UNKNOWN
from tallystar.sources.scratch import stage
from tallystar.star import Star

_FEATURE_EXPRESSIONS = (
    "concat('quantity ', floor(4 * log2(greatest(quantity, 1))))",
    "concat('discount ', floor(40 * least(greatest(discount_pct, 0), 1)))",
    "concat_ws(' ', 'channel', lower(channel))",
)
_CONSTANT_FEATURE = "any"
"""A feature present on every fact. Its weight is the segment size, and it makes every segment a candidate."""

SMOOTHING = 0.05
TYPICAL_FEATURE_CARDINALITY = 12


def _build_customer_features(star: Star) -> DataFrame:
    """Compute the count (``facts``) and fraction (``share``) of each customer's facts with each feature (``habit``).

    The model sums shares, so even a walk-in account with a tenth of all sales has the same weight as other customers.
    """
    exploded = star[FACT].selectExpr(
        "customer_id",
        f"explode(array('{_CONSTANT_FEATURE}', {', '.join(_FEATURE_EXPRESSIONS)})) AS habit",
    )
    totals = star[FACT].groupBy("customer_id").agg(count("*").alias("all_facts"))
    return (
        exploded.groupBy("customer_id", "habit")
        .agg(count("*").alias("facts"))
        .join(
            totals.join(star[CUSTOMER].select("customer_id", "segment"), "customer_id"),
            "customer_id",
        )
        .selectExpr(
            "customer_id", "segment", "habit", "facts", "facts / all_facts AS share"
        )
    )


def predict_segments(star: Star) -> DataFrame:
    """Return the most likely known segment and its probability for each customer with facts; null if none is known."""
    features = stage(_build_customer_features(star))
    model = (
        features.where(col("segment") != UNKNOWN)
        .groupBy("habit", col("segment").alias("candidate"))
        .agg(F.sum("share").alias("weight"))
    )
    is_constant = col("habit") == _CONSTANT_FEATURE
    fact_count = col("facts")
    loo_weight = expr("greatest(weight - if(candidate = segment, share, 0), 0)")
    log_likelihood = fact_count * log1p(loo_weight / SMOOTHING)
    # Null if the customer is the segment's only member, which excludes that candidate.
    log_prior = log(loo_weight) - len(_FEATURE_EXPRESSIONS) * fact_count * log(
        loo_weight + SMOOTHING * TYPICAL_FEATURE_CARDINALITY
    )
    scores = (
        join_lookup_tables(
            features, {"habit": stage(model)}, spread_by="customer_id", how="left"
        )
        .groupBy("customer_id", "segment", "candidate")
        .agg(
            (
                F.sum(when(is_constant, log_prior))
                + F.sum(when(~is_constant, log_likelihood).otherwise(0))
            ).alias("score")
        )
    )
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("customer_id")))
    best_segment = F.min(when(isnotnull("score"), struct(-col("score"), "candidate")))[
        "candidate"
    ]
    return (
        scores.withColumn("odds", odds)
        .groupBy("customer_id", "segment")
        .agg(
            best_segment.alias("predicted_segment"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
