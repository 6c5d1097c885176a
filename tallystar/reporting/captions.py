"""Year-over-year captions for the headline KPI cards, such as ``▲ 12,50% vs. ano anterior``.

Captions are computed from the decimal totals, because floating-point error can make a ratio round the wrong way
at a midpoint. A null change produces a null caption.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, translate, try_divide, when

from tallystar.functions.ratios import difference, rounded_quotient
from tallystar.schema import TOTAL_MONEY_TYPE

# Caption text. The report is in Portuguese and uses a decimal comma.
UP_ARROW = "▲ "
DOWN_ARROW = "▼ "
PERCENT = "%"
PERCENTAGE_POINTS = " p.p."
VERSUS_PRIOR_YEAR = " vs. ano anterior"


def _format_caption(is_non_negative: Column, change: Column, unit: str) -> Column:
    formatted_change = translate(F.abs(change).cast("string"), ".", ",")
    return concat(
        when(is_non_negative, UP_ARROW).otherwise(DOWN_ARROW),
        formatted_change,
        lit(unit + VERSUS_PRIOR_YEAR),
    )


def change_caption(current: str, prior: str) -> Column:
    """Format the percentage change between two aggregate columns as a caption."""
    change_sql = f"(zeroifnull({current}) - {prior})"
    percent_change = rounded_quotient(
        f"100 * CAST({change_sql} AS decimal(25,2))", prior
    )
    return _format_caption(
        expr(f"sign({change_sql}) * sign({prior}) >= 0"), percent_change, PERCENT
    )


def margin_caption(
    profit: str, revenue: str, prior_profit: str, prior_revenue: str
) -> Column:
    """Format the difference between two margins as a caption, in percentage points."""

    def compute_margin(numerator: str, denominator: str) -> Column:
        # Limiting operand precision gives the quotient 18 decimal places; the final cast leaves headroom to subtract.
        quotient = try_divide(
            *(col(name).try_cast("decimal(20,2)") for name in (numerator, denominator))
        )
        return quotient.try_cast("decimal(33,18)")

    change = difference(
        compute_margin(profit, revenue), compute_margin(prior_profit, prior_revenue)
    )
    return _format_caption(
        change >= 0, (change * 100).cast(TOTAL_MONEY_TYPE), PERCENTAGE_POINTS
    )
