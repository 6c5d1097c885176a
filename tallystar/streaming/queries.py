"""Queries that run each incremental job over all deliveries in a dataset, storing its tables in a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallystar.functions.dates import key_to_date
from tallystar.functions.ratios import money_sum
from tallystar.schema import CUSTOMER, FACT
from tallystar.sources import dataset
from tallystar.sources.scratch import new_scratch_path
from tallystar.streaming.ledger import DeliveryJob
from tallystar.streaming.quality import DeliveryQuality
from tallystar.streaming.star import CustomerDimension, FactIngest, StarMerge
from tallystar.streaming.totals import CustomerMetrics, DailyClose, MonthlyKpis


def _run_to_completion(job: DeliveryJob | DeliveryQuality, folder: str) -> DataFrame:
    job.follow(dataset.table_path(folder, "raw_deliveries")).awaitTermination()
    return job.result()


def stream_fact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts for all delivered sales, deduplicated by earliest arrival."""
    return _run_to_completion(FactIngest(spark, new_scratch_path(spark)), folder)


def stream_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, profit, margin and counts for delivered sales. Late arrivals count in their sale month."""
    return _run_to_completion(MonthlyKpis(spark, new_scratch_path(spark)), folder)


def stream_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension built from the most frequent values in delivered sales, with sale counts."""
    return _run_to_completion(CustomerDimension(spark, new_scratch_path(spark)), folder)


def stream_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's lifetime value and purchase dates across the historical extract and delivered sales."""
    job = CustomerMetrics(spark, new_scratch_path(spark))
    job.seed(dataset.raw_extract(spark, folder))
    return _run_to_completion(job, folder)


def stream_delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each delivery with null keys or invalid dates, integers or numbers."""
    return _run_to_completion(DeliveryQuality(spark, new_scratch_path(spark)), folder)


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales, split into those received within three days and late arrivals that restated a closed day."""
    return _run_to_completion(DailyClose(spark, new_scratch_path(spark)), folder)


def star_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the extract, merge in the deliveries, and return customers with their totals."""
    job = StarMerge(spark, new_scratch_path(spark))
    job.seed(dataset.raw_extract(spark, folder))
    job.merge(dataset.raw_deliveries(spark, folder))
    star = job.star()
    customer_totals = (
        star[FACT]
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            count("arrival_no").alias("new_transactions"),
            money_sum("net_revenue").alias("revenue"),
            key_to_date(F.max("date_id")).alias("last_purchase"),
        )
    )
    return star[CUSTOMER].drop("sales_seen").join(customer_totals, "customer_id")
