"""Multiplicative model of a transaction's return probability: the base rate times one factor per feature."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit, lower, xxhash64

from tallystar.functions.status import is_return
from tallystar.operators.joins import join_lookup_tables
from tallystar.schema import CALENDAR, CUSTOMER, FACT, PRODUCT, Table
from tallystar.session import run_concurrently
from tallystar.sources.scratch import stage
from tallystar.star import Star

SCORING_WINDOW_DAYS = 180

FEATURE_COLUMNS = (
    "category",
    "sales_channel",
    "discount_band",
    "segment",
    "product_id",
)
"""Ordered coarse to fine, each fitted to the residual of the earlier ones. None depends on the status or a sign."""

PRIOR_RETURNS = 4.0
"""Prior strength: the expected return count at which a factor lies halfway between 1 and the observed ratio."""


def _predict_return_rate(base_rate: float, features: Iterable[str]) -> Column:
    rate = lit(base_rate)
    for feature in features:
        rate = rate * coalesce(f"{feature}_factor", lit(1.0))
    return least(rate, lit(1.0))


def _cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*features).agg(
        F.sum("facts").alias("facts"), F.sum("returns").alias("returns")
    )
    return stage(counts.withColumn("cell", xxhash64(*features)))


def _fit(train_df: DataFrame) -> tuple[float, dict[str, DataFrame]]:
    """Fit each factor as observed over expected returns, shrunk toward 1 to avoid overfitting rare products.

    The facts are aggregated in one scan. All features except the product are fitted on a smaller aggregate without it.
    """
    fine_counts = _cells(
        train_df.withColumns(
            {"facts": lit(1), "returns": col("is_return").cast("int")}
        ),
        FEATURE_COLUMNS,
    )
    coarse_counts = _cells(fine_counts, FEATURE_COLUMNS[:-1])
    base_rate = coarse_counts.selectExpr(
        "zeroifnull(sum(returns) / sum(facts))"
    ).first()[0]
    factor = (F.sum("returns") + PRIOR_RETURNS) / (
        F.sum(col("facts") * col("rate")) + PRIOR_RETURNS
    )
    factors: dict[str, DataFrame] = {}
    for feature in FEATURE_COLUMNS:
        counts = join_lookup_tables(
            coarse_counts if feature in coarse_counts.columns else fine_counts,
            factors,
            spread_by="cell",
            how="left",
        )
        predictions = counts.withColumn(
            "rate", _predict_return_rate(base_rate, factors)
        )
        factors[feature] = stage(
            predictions.groupBy(feature).agg(factor.alias(f"{feature}_factor"))
        )
    return base_rate, factors


def _with_features(facts: DataFrame) -> DataFrame:
    features = {
        "sales_channel": lower("channel"),
        "discount_band": floor(col("discount_pct") * 20),
    }
    return facts.withColumns({"is_return": is_return(), **features})


def score_return_risk(star: Star, window_days: int = SCORING_WINDOW_DAYS) -> DataFrame:
    """Score the facts in the calendar's last ``window_days`` with a model trained on all earlier facts.

    Training and scoring each read only their own date range. Factors are joined to dimensions before the fact join.
    """
    train_end = star.last_day - window_days
    train_df = star.between(star.first_day, train_end).facts(
        "date", "category", "segment"
    )
    base_rate, factors = _fit(_with_features(train_df))

    def with_factors(table: Table, *features: str) -> DataFrame:
        dim_df = star[table].select(
            *dict.fromkeys([table.key, *features]),
            lit(True).alias(f"{table.key}_found"),
        )
        return join_lookup_tables(
            dim_df,
            {feature: factors[feature] for feature in features},
            spread_by=table.key,
            how="left",
        )

    dimensions = {
        "date_id": with_factors(CALENDAR),
        "product_id": with_factors(PRODUCT, "category", "product_id"),
        "customer_id": with_factors(CUSTOMER, "segment"),
    }
    dimensions = dict(
        zip(
            dimensions,
            run_concurrently(
                train_df.sparkSession,
                [partial(stage, df) for df in dimensions.values()],
            ),
        )
    )
    fact_factors = {
        feature: factors[feature] for feature in ("sales_channel", "discount_band")
    }
    scoring_df = _with_features(star.between(train_end + 1, star.last_day)[FACT])
    joined = join_lookup_tables(
        scoring_df, dimensions | fact_factors, spread_by="sale_id", how="left"
    )
    matched = joined.where(" AND ".join(f"{key}_found" for key in dimensions))
    return matched.select(
        "sale_id",
        "is_return",
        _predict_return_rate(base_rate, factors).alias("return_probability"),
    )
