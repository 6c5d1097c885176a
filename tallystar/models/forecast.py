"""Forecast monthly revenue per category as a linear trend times a seasonal index shared by all categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    regr_slope,
    when,
    zeroifnull,
)

from tallystar.functions.dates import month_index
from tallystar.functions.ratios import money_sum
from tallystar.operators.reshape import fill_gaps
from tallystar.sources.scratch import stage
from tallystar.star import Star

HORIZON_MONTHS = 6
SEASONAL_INDEX_BOUNDS = (0.2, 5.0)
"""Prevents seasonal adjustment from scaling up a month with near-zero revenue by an unbounded factor."""


def _linear_trend(value: Column, window: Window) -> Column:
    """Return each month's fitted value from a least-squares line over the non-null values; flat if only one exists."""
    month = col("month").cast("double")
    slope = zeroifnull(regr_slope(value, month).over(window))
    return avg(value).over(window) + slope * (
        month - avg(when(value.isNotNull(), month)).over(window)
    )


def _compute_seasonal_indices(training_df: DataFrame) -> DataFrame:
    """Compute the revenue-to-trend ratio per month of the year, pooling categories to stabilise the small ones."""
    totals = training_df.groupBy("month").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    with_trend = totals.withColumn(
        "trend", _linear_trend(col("revenue"), Window.partitionBy())
    ).where("trend > 0")
    lower_bound, upper_bound = map(lit, SEASONAL_INDEX_BOUNDS)
    seasonal_index = least(
        greatest(F.sum("revenue") / F.sum("trend"), lower_bound), upper_bound
    )
    return with_trend.groupBy((col("month") % 12).alias("month_of_year")).agg(
        seasonal_index.alias("season")
    )


def forecast_revenue(
    star: Star, horizon: int = HORIZON_MONTHS, held_out: int = HORIZON_MONTHS
) -> DataFrame:
    """Return forecast and actual revenue for the ``horizon`` months after the training period.

    Training uses the calendar's complete months, excluding the last ``held_out``. The defaults therefore backtest on
    the latest months; ``held_out=0`` forecasts future months, for which actual revenue is null.
    """
    month = col("month")
    first_full_month = month_index(star.first_day - 1) + 1
    last_full_month = month_index(star.last_day + 1) - 1
    last_training_month = last_full_month - held_out
    monthly = (
        star.facts("date", "category")
        .groupBy("category", month_index("date").alias("month"))
        .agg(money_sum("net_revenue").alias("revenue"))
        .where(
            month.between(
                first_full_month, least(last_full_month, last_training_month + horizon)
            )
        )
        .withColumn("first_month", F.min("month").over(Window.partitionBy("category")))
        .where(col("first_month") <= last_training_month)
        .drop("first_month")
    )
    gap_filled = fill_gaps(
        monthly, ["category"], "month", first_full_month, last_training_month + horizon
    )
    series = stage(
        gap_filled.withColumn(
            "revenue", when(month <= last_full_month, zeroifnull("revenue"))
        )
    )

    seasonal_indices = broadcast(
        _compute_seasonal_indices(series.where(month <= last_training_month))
    )
    seasonal_index = coalesce("season", lit(1.0))
    deseasonalised = when(
        month <= last_training_month, col("revenue").cast("double") / seasonal_index
    )
    return (
        series.join(seasonal_indices, month % 12 == col("month_of_year"), "left")
        .withColumn(
            "forecast_revenue",
            _linear_trend(deseasonalised, Window.partitionBy("category"))
            * seasonal_index,
        )
        .where(month > last_training_month)
        .selectExpr(
            "category",
            "format_string('%04d-%02d', month DIV 12, month % 12 + 1) AS year_month",
            "revenue AS actual_revenue",
            "forecast_revenue",
        )
    )
