"""Map calendar dates to reporting periods.

A *cell* is a set of selected dates grouped into one report row, such as a month or the Mondays of a year. The
*bridge* table maps each cell to the dates it needs, flagged by span (current, prior year, prior month, year to
date). A single join of the facts to the bridge feeds the current and all comparison aggregates, and keeps
dimension members with sales in only one span.

All tables here scale with the calendar, not with the fact table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    col,
    date_add,
    dense_rank,
    greatest,
    lag,
    last_day,
    lit,
    trunc,
    when,
    year,
)

from tallystar.functions.dates import explode_range, period_label
from tallystar.operators.joins import fits_broadcast
from tallystar.operators.reshape import fill_gaps, stack_rows
from tallystar.schema import TOTAL_MONEY_TYPE
from tallystar.star import Filters, apply_filters

CURRENT = "in_current"
PRIOR_YEAR = "in_prior_year"
PRIOR_MONTH = "in_prior_month"
YEAR_TO_DATE = "in_year_to_date"

MAX_BROADCAST_ROWS = 500_000
"""Row limit for broadcasting the bridge table: about 85 years of dates at all four grains."""

_MONTH_OFFSETS = {PRIOR_YEAR: 12, PRIOR_MONTH: 1}
_CELLS_PER_GRAIN = 4_000_000  # Exceeds the number of dates with a four-digit year.


class Periods:
    """A calendar grouped into cells by calendar filters, calendar attributes and time grains.

    Facts are shuffled with only the integer ``cell`` ID, which increases chronologically within each grain.
    """

    def __init__(
        self,
        calendar: DataFrame,
        attributes: Sequence[str],
        grains: Sequence[str],
        where: Filters,
    ):
        self._labels = [*attributes, "grain", "period"]
        # Per grain, a date has one bridge row for its own cell, about one per comparison, and one for year to date.
        rows_per_day = max(len(grains), 1) * (len(_MONTH_OFFSETS) + 2)
        self.is_small = (
            fits_broadcast(calendar)
            and calendar.count() * rows_per_day <= MAX_BROADCAST_ROWS
        )
        period_labels = {
            grain: period_label(col("date"), grain) for grain in grains
        } or {"all": lit("all")}
        grain_exprs = {
            grain: [period_labels[grain], lit(i * _CELLS_PER_GRAIN)]
            for i, grain in enumerate(period_labels)
        }
        selected_days = apply_filters(calendar, where).select(
            col("date").alias("shown_day"),
            *attributes,
            stack_rows(grain_exprs, ["grain", "period", "first_cell"]),
        )
        grain_window = Window.partitionBy("grain").orderBy("last_day")
        cell_window = Window.partitionBy(*self._labels)
        self._days = (
            selected_days.repartition("grain")
            .withColumn("first_day", F.min("shown_day").over(cell_window))
            .withColumn("last_day", F.max("shown_day").over(cell_window))
            .withColumn("cell", col("first_cell") + dense_rank().over(grain_window) - 1)
        )
        self._cells = self._days.where("shown_day = last_day").withColumns(
            {
                "day_before": lag("last_day").over(grain_window),
                "year_end_cell": F.max("cell").over(
                    Window.partitionBy("grain", year("last_day"))
                ),
                "final_cell": F.max("cell").over(Window.partitionBy("grain")),
            }
        )

    def _beside_facts(self, df: DataFrame) -> DataFrame:
        """Add a join hint to a DataFrame no larger than the bridge.

        Broadcast it if the bridge is small. Otherwise force a sort-merge join, as Spark would still try to broadcast.
        """
        return broadcast(df) if self.is_small else df.hint("merge")

    def _days_in(self, span: str) -> list[Column]:
        """Return the start and end of the date range that a selected date maps to in ``span``.

        Unless the cell is a single date, a month-end extends to the end of the prior period's month, so that full
        months are compared with full months.
        """
        day = col("shown_day")
        if span == CURRENT:
            return [day, day]
        prior_day = add_months(day, -_MONTH_OFFSETS[span])
        extends_to_month_end = (col("first_day") < col("last_day")) & (
            day == last_day(day)
        )
        return [
            prior_day,
            when(extends_to_month_end, last_day(prior_day)).otherwise(prior_day),
        ]

    def bridge(self, spans: Collection[str]) -> DataFrame:
        """Build the bridge table: one row per ``cell`` and ``sale_day``, with a flag for each span.

        For year to date, a cell lists only the dates in its year since the previous cell. ``carry_forward``
        computes the cumulative sum, which avoids duplicating each fact for all later cells.
        """
        span_bounds = {
            span: self._days_in(span)
            for span in sorted({CURRENT, *spans} - {YEAR_TO_DATE})
        }
        ranges = self._days.select(
            "grain", "cell", stack_rows(span_bounds, ["span", "from_day", "to_day"])
        )
        if YEAR_TO_DATE in spans:
            start_day = greatest(date_add("day_before", 1), trunc("last_day", "year"))
            ranges = ranges.union(
                self._cells.select(
                    "grain", "cell", lit(YEAR_TO_DATE), start_day, "last_day"
                )
            )
        days = ranges.withColumn(
            "sale_day", explode_range(col("from_day"), col("to_day"))
        )
        flags = [bool_or(col("span") == span).alias(span) for span in sorted(spans)]
        return self._beside_facts(days.groupBy("grain", "cell", "sale_day").agg(*flags))

    def carry_forward(
        self,
        totals: DataFrame,
        group_keys: Sequence[str],
        ytd_columns: Collection[str],
        every_period: bool,
    ) -> DataFrame:
        """Compute cumulative sums of ``ytd_columns`` within each year, filling in each group's missing cells.

        Gaps are filled to the end of the year, or across all cells with ``every_period``. Each window partition
        holds the cells of one group, so its size is bounded by the calendar.
        """
        value_columns = [
            name for name in totals.columns if name not in (*group_keys, "cell")
        ]
        start_column, end_column = (
            ("first_cell", "final_cell") if every_period else ("cell", "year_end_cell")
        )
        bounds = self._beside_facts(
            self._cells.selectExpr("cell", "first_cell", f"{end_column} AS last_cell")
        )
        series_keys = [*group_keys, "first_cell", "last_cell"]
        filled = fill_gaps(
            totals.join(bounds, "cell"),
            series_keys,
            "cell",
            col(start_column),
            col("last_cell"),
        )

        year_ends = self._beside_facts(self._cells.select("cell", "year_end_cell"))
        ytd_window = Window.partitionBy(*series_keys, "year_end_cell").orderBy("cell")
        cumulative_totals = filled.join(year_ends, "cell").withColumns(
            {
                name: F.sum(name).over(ytd_window).cast(TOTAL_MONEY_TYPE)
                for name in ytd_columns
            }
        )
        return (
            cumulative_totals
            if every_period
            else cumulative_totals.dropna(how="all", subset=value_columns)
        )

    def label(self, totals: DataFrame) -> DataFrame:
        """Add the calendar attributes, ``grain`` and ``period`` of each row's cell."""
        return totals.join(
            self._beside_facts(self._cells.select("cell", *self._labels)), "cell"
        )
