"""Query entry points that run each analysis on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.analytics import (
    anomalies,
    customers,
    discounts,
    products,
    returns,
    sketches,
)
from tallystar.etl import cleaning
from tallystar.sources.dataset import raw_extract, warehouse
from tallystar.sources.outputs import write_table
from tallystar.sources.scratch import new_scratch_path


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer retention and revenue by first-purchase cohort."""
    return customers.cohort_retention(warehouse(spark, folder))


def customer_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by lifetime revenue and assign ABC classes by cumulative share."""
    return customers.revenue_pareto(warehouse(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue, relative to all customers."""
    return customers.rfm_scores(warehouse(spark, folder))


def running_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, trailing 30-day and year-to-date distinct customers per segment."""
    return customers.rolling_active_customers(warehouse(spark, folder))


def customer_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate customer ids in the raw extract, across address and name changes."""
    return customers.find_duplicate_customers(
        cleaning.clean(raw_extract(spark, folder))
    )


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's return rate and returned revenue, along with its category's return rate."""
    return products.return_rates(warehouse(spark, folder))


def return_sale_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product, with the seller and days to return."""
    return returns.match_returns(warehouse(spark, folder))


def top_products_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue per state and month."""
    return products.rank_products_by_state_month(warehouse(spark, folder))


def price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and assortment effects."""
    return products.price_volume_bridge(warehouse(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that repeatedly occur in the same basket, with their lift."""
    return products.frequent_product_pairs(warehouse(spark, folder))


def seller_discount_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each seller's mean discount, adjusted for customer mix."""
    return discounts.estimate_seller_effects(warehouse(spark, folder))


def discount_response_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress sale quantity on discount per category and customer segment."""
    return discounts.fit_discount_response(warehouse(spark, folder))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each region's daily revenue with its same-weekday baseline and flag outliers."""
    return anomalies.daily_anomalies(warehouse(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a customer sketch per state and month, then merge them to estimate active customers at every grain."""
    monthly = sketches.build_customer_sketches(warehouse(spark, folder))
    return sketches.active_customers(
        write_table(monthly, new_scratch_path(spark), "customer_sketches")
    )


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale value per category and year."""
    return sketches.ticket_quantiles(warehouse(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers, products, sellers and regions that account for at least 0.2% of all transactions."""
    return sketches.heavy_hitters(warehouse(spark, folder))
