"""The four analytical views.

They are defined in Spark SQL because only SQL-defined views re-read their tables on every query. Facts are
pre-aggregated by join key before joining any dimension other than the calendar, so a customer or product with most
of the sales cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.ratios import rounded_quotient_sql
from tallystar.operators.joins import broadcast_if_small
from tallystar.schema import (
    CALENDAR,
    FACT,
    MONTH_COLUMN,
    TABLES,
    TOTAL_MONEY_TYPE,
    Table,
)
from tallystar.star import Star

MONTHLY_MARGIN = (
    f"if(revenue = 0, 0, {rounded_quotient_sql('100 * gross_profit', 'revenue')})"
)
"""Margin in percent. Unlike in the standard reports, a month with zero revenue returns 0 rather than null."""

_DATED_FACTS = "{fact_sales} JOIN {dim_date} USING (date_id)"

# Equivalent join for facts partitioned by month. The extra join keys are derived from the partition column, so
# filters on these calendar columns enable partition pruning.
_DATED_STORED_FACTS = f"""(
        SELECT *, smallint({MONTH_COLUMN} DIV 100) AS year, smallint({MONTH_COLUMN} % 100) AS month_number,
               overlay(lpad({MONTH_COLUMN}, 6, '0') PLACING '-' FROM 5 FOR 0) AS year_month
        FROM {{fact_sales}}
    ) JOIN {{dim_date}} USING (date_id, year, month_number, year_month)"""

SALES_MONTHLY = f"""
SELECT year, month_number, month_name, year_month, revenue, gross_profit, {MONTHLY_MARGIN} AS margin_pct,
       units, transactions, active_customers
FROM (
    SELECT year, month_number, month_name, year_month, sum(net_revenue) AS revenue,
           sum(gross_profit) AS gross_profit, sum(net_quantity) AS units, count(*) AS transactions,
           count(DISTINCT customer_id) AS active_customers
    FROM {_DATED_FACTS}
    GROUP BY ALL
)
"""

SALES_BY_REGION = f"""
SELECT region, state, CAST(sum(revenue) AS {TOTAL_MONEY_TYPE}) AS revenue,
       CAST(sum(profit) AS {TOTAL_MONEY_TYPE}) AS gross_profit, sum(units) AS units, sum(facts) AS transactions
FROM (
    SELECT region_id, sum(net_revenue) AS revenue, sum(gross_profit) AS profit, sum(net_quantity) AS units,
           count(*) AS facts
    FROM {{fact_sales}}
    GROUP BY ALL
)
JOIN {{dim_region}} USING (region_id)
GROUP BY ALL
"""

SALES_BY_CATEGORY = f"""
SELECT category, subcategory, CAST(sum(revenue) AS {TOTAL_MONEY_TYPE}) AS revenue,
       CAST(sum(profit) AS {TOTAL_MONEY_TYPE}) AS gross_profit, sum(units) AS units,
       {rounded_quotient_sql("100 * sum(discounts)", "sum(facts)")} AS avg_discount_pct
FROM (
    SELECT product_id, sum(net_revenue) AS revenue, sum(gross_profit) AS profit, sum(net_quantity) AS units,
           sum(discount_pct) AS discounts, count(*) AS facts
    FROM {{fact_sales}}
    GROUP BY ALL
)
JOIN {{dim_product}} USING (product_id)
GROUP BY category, subcategory
"""

CUSTOMER_METRICS = """
SELECT customer_id, customer_name, segment, city, state, lifetime_revenue, lifetime_profit, transactions,
       first_purchase, last_purchase
FROM (
    SELECT customer_id, sum(net_revenue) AS lifetime_revenue, sum(gross_profit) AS lifetime_profit,
           count(*) AS transactions, min(date) AS first_purchase, max(date) AS last_purchase
    FROM {fact_sales} JOIN {dim_date} USING (date_id)
    GROUP BY ALL
)
JOIN {dim_customer} USING (customer_id)
"""

VIEWS = {
    "vw_sales_monthly": SALES_MONTHLY,
    "vw_sales_by_region": SALES_BY_REGION,
    "vw_sales_by_category": SALES_BY_CATEGORY,
    "vw_customer_metrics": CUSTOMER_METRICS,
}


def evaluate(definition: str, star: Star) -> DataFrame:
    """Run a view definition against any star schema without publishing the view."""
    tables = {
        table.name: star[table] for table in TABLES if f"{{{table.name}}}" in definition
    }
    if CALENDAR.name in tables:
        tables[CALENDAR.name] = broadcast_if_small(star[CALENDAR])
    return star[FACT].sparkSession.sql(definition, **tables)


def publish(
    spark: SparkSession, tables: Mapping[Table, str], database: str | None = None
) -> None:
    """Create or replace the views, using the SQL identifiers in ``tables`` as their sources.

    The views are persisted in ``database`` if given. Otherwise they are session-scoped temporary views.
    """
    identifiers = {table.name: identifier for table, identifier in tables.items()}
    definitions = dict(VIEWS)
    if MONTH_COLUMN in spark.table(tables[FACT]).columns:
        definitions["vw_sales_monthly"] = SALES_MONTHLY.replace(
            _DATED_FACTS, _DATED_STORED_FACTS
        )
    for view, definition in definitions.items():
        target = f"VIEW {database}.{view}" if database else f"TEMPORARY VIEW {view}"
        spark.sql(f"CREATE OR REPLACE {target} AS {definition.format(**identifiers)}")


def reconcile(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Return the row count, revenue and profit of each published view. Totals match if no facts are orphaned."""

    def build_totals_query(view: str) -> str:
        is_customer_view = VIEWS[view] == CUSTOMER_METRICS
        revenue, profit = (
            ("lifetime_revenue", "lifetime_profit")
            if is_customer_view
            else ("revenue", "gross_profit")
        )
        return f"""
            SELECT '{view}' AS view_name, count(*) AS row_count, CAST(sum({revenue}) AS {TOTAL_MONEY_TYPE}) AS revenue,
                   CAST(sum({profit}) AS {TOTAL_MONEY_TYPE}) AS gross_profit
            FROM {f"{database}.{view}" if database else view}
        """

    return spark.sql("UNION ALL".join(build_totals_query(view) for view in VIEWS))
