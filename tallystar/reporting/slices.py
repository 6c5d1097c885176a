"""Evaluate any measures by any attributes and time grains, under any filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallystar.reporting.measures import (
    FACT_COUNT,
    compute_measures,
    summarize,
    get_required_aggregates,
)
from tallystar.reporting.periods import CURRENT, YEAR_TO_DATE, Periods
from tallystar.schema import CALENDAR
from tallystar.star import Filters, Star


def _is_calendar_attribute(attribute: str) -> bool:
    return attribute in CALENDAR.columns


def _group_key_name(attribute: str) -> str:
    """Return the grouping column name for an attribute.

    Non-calendar attributes are copied, since the original may be aggregated or share its name with a measure.
    """
    return attribute if _is_calendar_attribute(attribute) else f"by_{attribute}"


def _with_group_keys(facts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return facts.withColumns({_group_key_name(name): col(name) for name in attributes})


def _evaluate_by_period(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str],
    grains: Sequence[str],
    where: Filters,
    every_period: bool,
) -> DataFrame:
    aggregates = get_required_aggregates(measures)
    spans = {agg.span for agg in aggregates.values()}
    calendar_filters = {
        name: condition
        for name, condition in where.items()
        if _is_calendar_attribute(name)
    }
    member_filters = {
        name: condition
        for name, condition in where.items()
        if not _is_calendar_attribute(name)
    }
    periods = Periods(
        star[CALENDAR],
        [name for name in by if _is_calendar_attribute(name)],
        grains,
        calendar_filters,
    )

    attributes = [name for name in by if not _is_calendar_attribute(name)]
    group_keys = list(map(_group_key_name, attributes))
    pruned_star = star.around(
        calendar_filters, months_back=0 if spans == {CURRENT} else 12
    )
    facts = _with_group_keys(
        pruned_star.facts("date", *attributes, where=member_filters), attributes
    )
    facts = facts.withColumnRenamed("date", "sale_day").withColumn(FACT_COUNT, lit(1))
    if (len(grains) > 1 or not periods.is_small) and all(
        agg.is_additive for agg in aggregates.values()
    ):
        # Pre-aggregate by day to reduce the rows duplicated per grain and avoid date skew in a shuffle join.
        columns = sorted({agg.column for agg in aggregates.values()})
        facts = facts.groupBy(*group_keys, "sale_day").agg(
            *[F.sum(name).alias(name) for name in columns]
        )
    agg_exprs = [
        agg.aggregate(when(col(agg.span), col(agg.column))).alias(name)
        for name, agg in aggregates.items()
    ]
    totals = (
        facts.join(periods.bridge(spans), "sale_day")
        .groupBy(*group_keys, "cell")
        .agg(*agg_exprs)
    )

    ytd_columns = [name for name, agg in aggregates.items() if agg.span == YEAR_TO_DATE]
    if ytd_columns or every_period:
        totals = periods.carry_forward(totals, group_keys, ytd_columns, every_period)
    return compute_measures(
        periods.label(totals),
        [*map(_group_key_name, by), *(["grain", "period"] if grains else [])],
        measures,
    )


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    grains: Sequence[str] = (),
    where: Filters | None = None,
    every_period: bool = False,
) -> DataFrame:
    """Evaluate a query against the semantic model in a single pass over the facts.

    :param measures: names from ``measures.MEASURES``.
    :param by: names from ``star.ATTRIBUTES``. An attribute also requested as a measure is returned as ``by_<name>``.
    :param grains: any of day, month, quarter and year. They add the columns ``grain`` and ``period``.
    :param where: filters on any attributes. Calendar filters select the dates to report, and never
        exclude earlier dates needed by prior-period or year-to-date measures.
    :param every_period: also return rows for empty periods, for each dimension member that has facts.

    A partial period is compared with the same dates of the prior period. A row is returned wherever a member has
    facts in the period itself or in a span used by one of the measures.
    """
    where, by = where or {}, list(dict.fromkeys(by))
    if (
        grains
        or every_period
        or any(
            agg.span != CURRENT for agg in get_required_aggregates(measures).values()
        )
    ):
        result = _evaluate_by_period(star, measures, by, grains, where, every_period)
    else:
        result = summarize(
            _with_group_keys(star.facts(*by, where=where), by),
            list(map(_group_key_name, by)),
            measures,
        )
    return result.withColumnsRenamed(
        {_group_key_name(name): name for name in by if name not in measures}
    )
