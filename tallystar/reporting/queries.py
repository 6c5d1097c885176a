"""Queries that compute each view, report, measure table and page table from a dataset folder's warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from tallystar.reporting import pages, views
from tallystar.reporting.cube import cube
from tallystar.reporting.measures import BASE_MEASURES, MEASURES
from tallystar.reporting.slices import evaluate
from tallystar.reporting.standard import REPORTS
from tallystar.sources.dataset import WAREHOUSE_FILES, table_path, warehouse


def vw_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit, margin, units, transactions and active customers for each month with sales."""
    return views.evaluate(views.SALES_MONTHLY, warehouse(spark, folder))


def vw_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit, units and transactions by the macro-region and state of the sale."""
    return views.evaluate(views.SALES_BY_REGION, warehouse(spark, folder))


def vw_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit, units and unweighted mean discount by category and subcategory."""
    return views.evaluate(views.SALES_BY_CATEGORY, warehouse(spark, folder))


def vw_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime revenue, profit, transactions, and first and last purchase dates per customer with sales."""
    return views.evaluate(views.CUSTOMER_METRICS, warehouse(spark, folder))


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the four views as temporary views for ad-hoc SQL and return their reconciliation totals."""
    views.publish(
        spark,
        {
            table: f"parquet.`{table_path(folder, name)}`"
            for table, name in WAREHOUSE_FILES.items()
        },
    )
    return views.reconcile(spark)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs: revenue, profit, margin, transactions and average ticket."""
    return REPORTS["executive_kpis"].run(warehouse(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly summary in chronological order."""
    return REPORTS["monthly_trend"].run(warehouse(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue, combining products with the same name and category."""
    return REPORTS["top_products"].run(warehouse(spark, folder))


def seller_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sellers by descending revenue, with profit and transactions, combining those with the same name and team."""
    return REPORTS["seller_ranking"].run(warehouse(spark, folder))


def yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by year and its percentage growth over the previous year with sales."""
    return REPORTS["yearly_growth"].run(warehouse(spark, folder))


def channel_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales channels by descending revenue, with profit and margin."""
    return REPORTS["channel_margin"].run(warehouse(spark, folder))


def slice_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return all base measures by year, category and team.

    Only weekday sales to known segments in the south and south-east are included.
    """
    filters = {
        "region": ["Sudeste", "Sul"],
        "segment": lambda segment: segment != "Unknown",
        "is_weekend": False,
    }
    return evaluate(
        warehouse(spark, folder),
        BASE_MEASURES,
        ["year", "category", "seller_team"],
        where=filters,
    )


def measures_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of additive and non-additive measures over year, region, category and channel."""
    totals = ["revenue", "gross_profit", "units", "transactions", "active_customers"]
    ratios = ["margin", "avg_discount", "revenue_per_customer"]
    return cube(
        warehouse(spark, folder),
        ["year", "region", "category", "channel"],
        totals + ratios,
    )


def adhoc_measure_request(spark: SparkSession, folder: str, **request) -> DataFrame:
    """Run any ``slices.evaluate`` request. Defaults to all 26 measures by segment, category and quarter."""
    request = request or {"by": ["segment", "category"], "grains": ["quarter"]}
    return evaluate(warehouse(spark, folder), **{"measures": list(MEASURES), **request})


def revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's year-to-date revenue at every month-end, carried forward through months without sales."""
    return evaluate(
        warehouse(spark, folder),
        ["revenue", "revenue_ytd"],
        ["product_id", "year_month"],
    )


def revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's monthly revenue with the same dates a year earlier; churned customers show -1."""
    measures = ["revenue", "revenue_prior_year", "revenue_yoy"]
    return evaluate(warehouse(spark, folder), measures, ["customer_id", "year_month"])


def revenue_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each seller's monthly revenue with the same dates a month earlier."""
    measures = ["revenue", "revenue_prior_month", "revenue_mom"]
    return evaluate(warehouse(spark, folder), measures, ["seller_id", "year_month"])


def daily_revenue_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's revenue for every day, with month-over-month, year-over-year and year-to-date measures."""
    measures = [
        "revenue",
        "revenue_ytd",
        "revenue_prior_month",
        "revenue_prior_year",
        "revenue_mom",
        "revenue_yoy",
    ]
    return evaluate(
        warehouse(spark, folder), measures, ["state", "date"], every_period=True
    )


def profit_margin_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's quarterly profit and margin with the same dates a year earlier."""
    measures = [
        "gross_profit",
        "profit_prior_year",
        "profit_yoy",
        "margin",
        "margin_prior_year",
        "margin_yoy",
    ]
    return evaluate(
        warehouse(spark, folder), measures, ["product_id", "year", "quarter"]
    )


def transactions_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest year's monthly transactions per region and channel with the same dates a year earlier."""
    star = warehouse(spark, folder)
    measures = ["transactions", "transactions_prior_year", "transactions_yoy"]
    return evaluate(
        star,
        measures,
        ["region", "channel", "year_month"],
        where={"year": year(star.last_day)},
    )


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four KPI cards and their year-over-year changes per channel, month, quarter and year."""
    return pages.cards(
        warehouse(spark, folder),
        ["channel"],
        pages.HEADLINE_MEASURES + pages.YOY_MEASURES,
    )


def kpi_card_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the formatted year-over-year captions for the KPI cards."""
    return pages.cards(warehouse(spark, folder), ["channel"], pages.CAPTION_MEASURES)


def overview_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline measures by month, product, category, region and seller."""
    return pages.overview_breakdowns(warehouse(spark, folder))


def sales_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit and margin by region, state, category, channel and month."""
    return pages.sales_breakdowns(warehouse(spark, folder))


def discount_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transactions at each discount level."""
    return pages.discount_vs_revenue(warehouse(spark, folder))


def customer_product_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales measures by customer, segment, product and segment per month."""
    return pages.customer_product_breakdowns(warehouse(spark, folder))


def price_vs_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's mean unit price, profit and units."""
    return pages.price_vs_profit(warehouse(spark, folder))


def drill_through_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per sale with attributes from all five dimensions."""
    return pages.drill_through(warehouse(spark, folder))
