"""The star schema: the sales fact table and its five dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, floor, lit

from tallystar.functions.dates import date_key
from tallystar.operators.joins import filter_matched_rows, join_lookup_tables
from tallystar.schema import CALENDAR, CUSTOMER, DIMENSIONS, FACT, MONTH_COLUMN, Table

Filters = Mapping[str, Any]
"""Maps each attribute name to a value, a list of values or a function that builds a predicate from the column."""


def _attribute_name(table: Table, column: str) -> str:
    """Return a column's attribute name. The customer's state is aliased because ``state`` is the sale's location."""
    return "customer_state" if (table, column) == (CUSTOMER, "state") else column


ATTRIBUTES = {name: FACT for name in FACT.columns} | {
    _attribute_name(table, column): table
    for table in DIMENSIONS
    for column in table.attributes
}
"""Maps each attribute that facts can be grouped or filtered by to its source table."""


def _as_list(value: Any) -> list:
    return list(value) if isinstance(value, (list, tuple, set)) else [value]


def _month(date_id: Column) -> Column:
    return floor(date_id / 100).cast("int")


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows that match every filter."""
    for name, condition in filters.items():
        df = df.where(
            condition(col(name))
            if callable(condition)
            else col(name).isin(_as_list(condition))
        )
    return df


def get_date_bounds(calendar: DataFrame) -> list[Column]:
    """Return the calendar's min and max dates as literals for predicate pushdown, or nulls if it is empty."""
    # Collect as strings because PySpark cannot convert a Python date before the year 1000 back into a literal.
    return [
        lit(date_str).cast("date")
        for date_str in calendar.selectExpr(
            "string(min(date))", "string(max(date))"
        ).first()
    ]


class Star:
    """A star schema of six tables, each loaded lazily through ``read_table`` on first access."""

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self._open_table = cache(read_table)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open_table(table)

    def replace(self, table: Table, df: DataFrame) -> Star:
        """Return a new ``Star`` with ``table`` replaced by ``df``."""
        return Star(
            lambda requested_table: (
                df if requested_table == table else self[requested_table]
            )
        )

    def facts(
        self,
        *attributes: str,
        where: Filters | None = None,
        matching: Sequence[Table] = (),
    ) -> DataFrame:
        """Return the facts that match the filters, enriched with the requested dimension attributes.

        Only dimensions that are requested, filtered on or listed in ``matching`` are joined. Facts with no match
        in one of those are dropped. Calendar filters are also pushed down to the fact scan as date bounds.
        """
        where = where or {}
        required_attributes = {*attributes, *where}
        if unknown := sorted(required_attributes - set(ATTRIBUTES)):
            raise ValueError(
                f"Unknown attributes {unknown}; choose from {sorted(ATTRIBUTES)}"
            )

        def filter_table(table: Table, df: DataFrame) -> DataFrame:
            return apply_filters(
                df, {name: where[name] for name in where if ATTRIBUTES[name] == table}
            )

        dimensions = {}
        for table in DIMENSIONS:
            aliases = {
                column: _attribute_name(table, column) for column in table.attributes
            }
            if select_exprs := [
                f"{column} AS {name}"
                for column, name in aliases.items()
                if name in required_attributes
            ]:
                dimensions[table.key] = filter_table(
                    table, self[table].selectExpr(table.key, *select_exprs)
                )
        facts = filter_table(
            FACT,
            self.around(
                {name: where[name] for name in where if ATTRIBUTES[name] == CALENDAR}
            )[FACT],
        )
        if (
            MONTH_COLUMN in facts.columns
            and "date_id" in where
            and not callable(where["date_id"])
        ):
            months = [
                _month(lit(date_id).cast("bigint"))
                for date_id in _as_list(where["date_id"])
            ]
            facts = facts.where(col(MONTH_COLUMN).isin(months))
        if matching:
            facts = filter_matched_rows(
                facts,
                {table.key: self[table] for table in matching},
                spread_by="sale_id",
            )
        return join_lookup_tables(facts, dimensions, spread_by="sale_id")

    def between(self, start_date: Column, end_date: Column) -> Star:
        """Return a new ``Star`` with facts filtered to an inclusive date range. Constant bounds allow pushdown."""
        facts = self[FACT].where(
            col("date_id").between(date_key(start_date), date_key(end_date))
        )
        if MONTH_COLUMN in facts.columns:
            facts = facts.where(
                col(MONTH_COLUMN).between(
                    _month(date_key(start_date)), _month(date_key(end_date))
                )
            )
        return self.replace(FACT, facts)

    def around(self, calendar_filters: Filters, months_back: int = 0) -> Star:
        """Limit facts to the date range spanned by the calendar filters, plus a lookback of ``months_back`` months."""
        if not calendar_filters:
            return self
        start_date, end_date = get_date_bounds(
            apply_filters(self[CALENDAR], calendar_filters)
        )
        return self.between(add_months(start_date, -months_back), end_date)

    @cached_property
    def _span(self) -> list[Column]:
        return get_date_bounds(self[CALENDAR])

    @property
    def first_day(self) -> Column:
        return self._span[0]

    @property
    def last_day(self) -> Column:
        return self._span[1]
