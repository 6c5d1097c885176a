"""Analytics based on fixed-size sketches, which keep shuffle size independent of the number of facts."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from tallystar.functions.dates import period_label
from tallystar.operators.reshape import stack_rows
from tallystar.schema import ENTITY_DIMENSIONS, FACT
from tallystar.star import Star

CUSTOMER_SKETCH_BITS = 13
"""A HyperLogLog sketch of 2^13 registers has a standard error of about 1.2%."""

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2000
"""The relative rank error of an estimated quantile is at most ``1 / QUANTILE_ACCURACY``."""

HEAVY_HITTER_MIN_SHARE = 0.002


def build_customer_sketches(star: Star) -> DataFrame:
    """Return the transaction count and a mergeable HyperLogLog sketch of customer ids per state and month."""
    sketch = hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS)
    return (
        star.facts("date", "state")
        .groupBy("state", trunc("date", "month").alias("month"))
        .agg(count("*").alias("transactions"), sketch.alias("customers"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per state at month, quarter, year and all-time grains.

    Uses only the output of ``build_customer_sketches``.
    """
    periods = {
        grain: [period_label(col("month"), grain)]
        for grain in ("month", "quarter", "year")
    }
    return (
        sketches.select(
            "*", stack_rows(periods | {"all": [lit("all")]}, ["grain", "period"])
        )
        .groupBy("state", "grain", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )


def ticket_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per category and year. Returns count as negative."""
    estimates = percentile_approx(
        "net_revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    groups = star.facts("category", "year").groupBy("category", "year")
    return groups.agg(count("*").alias("transactions"), *quantiles)


def heavy_hitters(
    star: Star,
    columns: Sequence[str] = tuple(table.key for table in ENTITY_DIMENSIONS),
    min_share: float = HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Return the ids that account for at least ``min_share`` of all facts, with exact counts.

    The first pass uses a fixed-size sketch to find at most ``2 / min_share`` candidates per column. The second counts
    only those candidates, so the long tail of rare ids is never shuffled.
    """
    facts = star[FACT]
    join_keys = ["column_name", "key_value"]
    freq_items = facts.stat.freqItems(list(columns), min_share / 2).toDF(*columns)
    candidates = freq_items.unpivot([], list(columns), *join_keys).withColumn(
        "key_value", explode("key_value")
    )
    return (
        facts.unpivot([], list(columns), *join_keys)
        .join(broadcast(candidates), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(count("*").alias("transactions"))
        .where(
            col("transactions")
            >= facts.agg(count("*")).scalar() * Decimal(str(min_share))
        )
    )
