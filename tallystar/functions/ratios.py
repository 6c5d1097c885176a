"""Ratios and period-over-period changes, with the zero and null handling used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from tallystar.schema import TOTAL_MONEY_TYPE


def rounded_quotient_sql(
    numerator: str, denominator: str, result_type: str = TOTAL_MONEY_TYPE
) -> str:
    """Build SQL for the exact quotient of two decimals, rounded half away from zero to two places.

    Spark rounds a high-precision decimal quotient to as few as six places, so double rounding can be off by a cent.
    Subtracting the remainder first makes the division exact to three places, which is enough to round correctly
    to two. The result is null if the denominator is zero or the quotient overflows ``result_type``.
    """
    scaled_sql = f"(({numerator}) * 1000)"
    thousandths_sql = f"try_divide({scaled_sql} - try_mod({scaled_sql}, {denominator}), {denominator})"
    return f"try_cast({thousandths_sql} * 0.001 AS {result_type})"


def rounded_quotient(
    numerator: str, denominator: str, result_type: str = TOTAL_MONEY_TYPE
) -> Column:
    """Return ``rounded_quotient_sql`` as a column expression."""
    return expr(rounded_quotient_sql(numerator, denominator, result_type))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def difference(current: Column, prior: Column) -> Column:
    """Return ``current - prior``, treating a single null operand as zero. The result is null only if both are null."""
    return coalesce(current - prior, current, 0 - prior)


def relative_change(current: Column, prior: Column) -> Column:
    """Return the change as a fraction of the signed prior value, so a drop to zero or null yields -1."""
    return ratio(difference(current, prior), prior)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts or subtotals and cast to ``TOTAL_MONEY_TYPE``, the type used for all reported totals."""
    return F.sum(amount).cast(TOTAL_MONEY_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts like ``money_sum``, but return zero when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_MONEY_TYPE)
