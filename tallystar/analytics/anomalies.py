"""Anomaly detection for daily regional revenue against a same-weekday baseline."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    size,
    sort_array,
    transform,
    weekday,
    zeroifnull,
)

from tallystar.functions.ratios import money_sum
from tallystar.operators.reshape import fill_gaps
from tallystar.star import Star

HISTORY_WEEKS = 8
MAD_THRESHOLD = 5


def _median(values: Column, count: int) -> Column:
    sorted_values = sort_array(values)
    middle_sum = get(sorted_values, (count - 1) // 2) + get(sorted_values, count // 2)
    return (middle_sum * Decimal("0.5")).cast("decimal(26,4)")


def daily_anomalies(
    star: Star, weeks: int = HISTORY_WEEKS, mad_threshold: int = MAD_THRESHOLD
) -> DataFrame:
    """Compare each day's revenue with the same-weekday median of prior weeks, in median absolute deviations (MAD).

    Days without facts count as zero revenue, so missing data is flagged as well as spikes. Using medians prevents
    an outlier in one week from masking one in the next.
    """
    totals = (
        star.facts("date", "region")
        .groupBy("region", "date")
        .agg(money_sum("net_revenue").alias("revenue"))
    )
    history_window = (
        Window.partitionBy("region", weekday("date"))
        .orderBy("date")
        .rowsBetween(-weeks, -1)
    )
    baseline, mad = col("baseline"), col("spread")
    return (
        fill_gaps(totals, ["region"], "date", star.first_day, star.last_day)
        .withColumn("revenue", zeroifnull("revenue"))
        .withColumn("history", collect_list("revenue").over(history_window))
        .where(size("history") == weeks)
        .withColumn("baseline", _median(col("history"), weeks))
        .withColumn(
            "spread",
            _median(
                transform("history", lambda revenue: F.abs(revenue - baseline)), weeks
            ),
        )
        .withColumn(
            "is_anomaly",
            (mad > 0) & (F.abs(col("revenue") - baseline) > mad_threshold * mad),
        )
        .drop("history")
    )
