"""The 26 measures of the semantic model: aggregates over the facts, and measures derived from them.

Measures are unrounded and ratios are expressed as fractions. Aggregates over no facts are null, including counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullifzero

from tallystar.functions.ratios import difference, money_sum, ratio, relative_change
from tallystar.reporting.captions import change_caption, margin_caption
from tallystar.reporting.periods import CURRENT, PRIOR_MONTH, PRIOR_YEAR, YEAR_TO_DATE

FACT_COUNT = "fact_count"
"""Name of the column holding the number of facts that a row represents."""


class AggregateMeasure(NamedTuple):
    """An aggregate of one fact column over one date range."""

    aggregate: Callable[[Column], Column]
    column: str
    span: str = CURRENT

    @property
    def is_additive(self) -> bool:
        return self.aggregate in (money_sum, F.sum)


class DerivedMeasure(NamedTuple):
    """A measure computed from other measures, whose names are passed to ``compute``."""

    compute: Callable[..., Column]
    inputs: tuple[str, ...]


def _count_distinct(values: Column) -> Column:
    return nullifzero(count_distinct(values))


def _mean(values: Column) -> Column:
    return ratio(F.sum(values), count(values))


def _derive_measure(function: Callable[..., Column], *inputs: str) -> DerivedMeasure:
    return DerivedMeasure(lambda *names: function(*map(value, names)), inputs)


MEASURES: dict[str, AggregateMeasure | DerivedMeasure] = {
    "revenue": AggregateMeasure(money_sum, "net_revenue"),
    "gross_revenue": AggregateMeasure(money_sum, "gross_revenue"),
    "gross_profit": AggregateMeasure(money_sum, "gross_profit"),
    "total_cost": AggregateMeasure(money_sum, "total_cost"),
    "units": AggregateMeasure(F.sum, "net_quantity"),
    "transactions": AggregateMeasure(F.sum, FACT_COUNT),
    "active_customers": AggregateMeasure(_count_distinct, "customer_id"),
    "avg_ticket": _derive_measure(ratio, "revenue", "transactions"),
    "margin": _derive_measure(ratio, "gross_profit", "revenue"),
    "avg_discount": AggregateMeasure(_mean, "discount_pct"),
    "revenue_per_customer": _derive_measure(ratio, "revenue", "active_customers"),
    "revenue_ytd": AggregateMeasure(money_sum, "net_revenue", YEAR_TO_DATE),
    "revenue_prior_year": AggregateMeasure(money_sum, "net_revenue", PRIOR_YEAR),
    "revenue_yoy": _derive_measure(relative_change, "revenue", "revenue_prior_year"),
    "revenue_prior_month": AggregateMeasure(money_sum, "net_revenue", PRIOR_MONTH),
    "revenue_mom": _derive_measure(relative_change, "revenue", "revenue_prior_month"),
    "profit_prior_year": AggregateMeasure(money_sum, "gross_profit", PRIOR_YEAR),
    "profit_yoy": _derive_measure(relative_change, "gross_profit", "profit_prior_year"),
    "margin_prior_year": _derive_measure(
        ratio, "profit_prior_year", "revenue_prior_year"
    ),
    "margin_yoy": _derive_measure(difference, "margin", "margin_prior_year"),
    "transactions_prior_year": AggregateMeasure(F.sum, FACT_COUNT, PRIOR_YEAR),
    "transactions_yoy": _derive_measure(
        relative_change, "transactions", "transactions_prior_year"
    ),
    "revenue_label": DerivedMeasure(change_caption, ("revenue", "revenue_prior_year")),
    "profit_label": DerivedMeasure(
        change_caption, ("gross_profit", "profit_prior_year")
    ),
    "margin_label": DerivedMeasure(
        margin_caption,
        ("gross_profit", "revenue", "profit_prior_year", "revenue_prior_year"),
    ),
    "transactions_label": DerivedMeasure(
        change_caption, ("transactions", "transactions_prior_year")
    ),
}


def get_required_aggregates(
    measure_names: Sequence[str],
) -> dict[str, AggregateMeasure]:
    """Return the aggregates needed to compute the given measures."""
    if unknown_measures := [name for name in measure_names if name not in MEASURES]:
        raise ValueError(
            f"Unknown measures {unknown_measures}; choose from {list(MEASURES)}"
        )
    aggregates: dict[str, AggregateMeasure] = {}
    for name in measure_names:
        measure = MEASURES[name]
        aggregates |= (
            {name: measure}
            if isinstance(measure, AggregateMeasure)
            else get_required_aggregates(measure.inputs)
        )
    return aggregates


BASE_MEASURES = tuple(
    name
    for name in MEASURES
    if all(
        measure.span == CURRENT for measure in get_required_aggregates([name]).values()
    )
)
"""Measures that depend only on the current period."""


def value(name: str) -> Column:
    """Return a measure's column expression. Its required aggregates must already exist as columns."""
    measure = MEASURES[name]
    return (
        col(name)
        if isinstance(measure, AggregateMeasure)
        else measure.compute(*measure.inputs)
    )


def compute_measures(
    totals_df: DataFrame, keys: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    return totals_df.select(*keys, *[value(name).alias(name) for name in measure_names])


def summarize(
    facts_df: DataFrame, group_by: Sequence[str], measure_names: Sequence[str]
) -> DataFrame:
    """Compute base measures per group, from fact rows or pre-aggregated rows with a ``FACT_COUNT`` column."""
    aggregates = get_required_aggregates(measure_names)
    if calendar_measures := [
        name for name in measure_names if name not in BASE_MEASURES
    ]:
        raise ValueError(
            f"{calendar_measures} need a calendar; use tallystar.reporting.slices.evaluate"
        )
    agg_exprs = [
        measure.aggregate(col(measure.column)).alias(name)
        for name, measure in aggregates.items()
    ]
    with_count_df = (
        facts_df
        if FACT_COUNT in facts_df.columns
        else facts_df.withColumn(FACT_COUNT, lit(1))
    )
    return compute_measures(
        with_count_df.groupBy(*group_by).agg(*agg_exprs), group_by, measure_names
    )
