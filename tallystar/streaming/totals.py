"""Running totals by month, customer and day. Each batch writes only the affected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr

from tallystar.etl import cleaning
from tallystar.etl.facts import build_fact_table
from tallystar.functions.dates import period_label
from tallystar.functions.ratios import money_sum, money_sum_or_zero
from tallystar.reporting.views import MONTHLY_MARGIN
from tallystar.streaming.ledger import DeliveryJob, BatchChanges
from tallystar.streaming.upkeep import (
    upsert_running_totals,
    append,
    recompute_affected_groups,
)

DAYS_UNTIL_CLOSE = 3


class MonthlyKpis(DeliveryJob):
    """Maintains monthly revenue, profit, margin and counts. A late-arriving sale updates the month of its sale date.

    Partial aggregates are stored per month and customer so that the distinct count of active customers is exact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._parts = self.table("customer_months", partition_by="year_month")
        self._months = self.table("monthly_kpis", "year_month")

    def update(self, changes: BatchChanges) -> None:
        month_key = {"year_month": period_label(col("sale_date"), "month")}
        sales_df, restated_keys_df = changes.restated(
            month_key | {"customer_id": col("customer_id")}
        )
        partials_df = (
            build_fact_table(sales_df, "year_month")
            .groupBy("year_month", "customer_id")
            .agg(
                F.sum("net_revenue").alias("revenue"),
                F.sum("gross_profit").alias("gross_profit"),
                F.sum("net_quantity").alias("units"),
                count("*").alias("transactions"),
            )
        )
        self._parts.write(
            changes.batch, partials_df.hint("rebalance", "year_month"), restated_keys_df
        )
        recompute_affected_groups(
            self._months, changes, self._parts, month_key, self._summarize
        )

    @staticmethod
    def _summarize(partials_df: DataFrame) -> DataFrame:
        totals_df = partials_df.groupBy("year_month").agg(
            money_sum("revenue").alias("revenue"),
            money_sum("gross_profit").alias("gross_profit"),
            F.sum("units").alias("units"),
            F.sum("transactions").alias("transactions"),
            count_distinct("customer_id").alias("active_customers"),
        )
        margin = expr(MONTHLY_MARGIN).alias("margin_pct")
        count_columns = ["units", "transactions", "active_customers"]
        return totals_df.select(
            "year_month", "revenue", "gross_profit", margin, *count_columns
        )

    def result(self) -> DataFrame:
        return self._months.read()


class CustomerMetrics(DeliveryJob):
    """Maintains each customer's lifetime value and first and last purchase dates. Use ``seed`` to backfill history."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._customers = self.table("customer_metrics", "customer_id")

    def update(self, changes: BatchChanges) -> None:
        upsert_running_totals(
            self._customers, changes, self._of_one_sale, self._combine
        )

    @staticmethod
    def _of_one_sale(sales_df: DataFrame) -> DataFrame:
        return build_fact_table(sales_df, "sale_date").selectExpr(
            "customer_id",
            "net_revenue AS lifetime_revenue",
            "gross_profit AS lifetime_profit",
            "1 AS transactions",
            "sale_date AS first_purchase",
            "sale_date AS last_purchase",
        )

    @staticmethod
    def _combine(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("customer_id").agg(
            money_sum("lifetime_revenue").alias("lifetime_revenue"),
            money_sum("lifetime_profit").alias("lifetime_profit"),
            F.sum("transactions").alias("transactions"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )

    def result(self) -> DataFrame:
        return self._customers.read()


class DailyClose(DeliveryJob):
    """Maintains daily totals, separating on-time sales from those received after the day closed.

    Lateness is the number of days from ``sale_date`` to ``received_at`` and never depends on processing time.
    Late-arriving facts are also written to the ``late_facts`` table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days_until_close: int = DAYS_UNTIL_CLOSE
    ):
        super().__init__(spark, folder, ["received_at"])
        self.late_facts = self.table("late_facts")
        self._days = self.table("daily_close", "sale_date")
        self._is_late = f"delay_days > {days_until_close:d}"

    def update(self, changes: BatchChanges) -> None:
        def build_late_facts(entries_df: DataFrame) -> DataFrame:
            return self._delayed_facts(cleaning.sales(entries_df)).where(self._is_late)

        append(self.late_facts, changes, build_late_facts, "sale_id")
        upsert_running_totals(self._days, changes, self._of_one_sale, self._combine)

    @staticmethod
    def _delayed_facts(sales_df: DataFrame) -> DataFrame:
        delay_days = datediff(col("received_at").cast("date"), "sale_date")
        return build_fact_table(sales_df, "sale_date", "received_at").withColumn(
            "delay_days", delay_days
        )

    def _of_one_sale(self, sales_df: DataFrame) -> DataFrame:
        facts_df = self._delayed_facts(sales_df).withColumn("late", expr(self._is_late))
        return facts_df.selectExpr(
            "sale_date",
            "if(late, 0, 1) AS on_time_transactions",
            "if(late, 1, 0) AS late_transactions",
            "if(late, NULL, net_revenue) AS on_time_revenue",
            "if(late, net_revenue, NULL) AS late_revenue",
            "delay_days AS max_delay_days",
        )

    @staticmethod
    def _combine(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("sale_date").agg(
            F.sum("on_time_transactions").alias("on_time_transactions"),
            F.sum("late_transactions").alias("late_transactions"),
            money_sum_or_zero("on_time_revenue").alias("on_time_revenue"),
            money_sum_or_zero("late_revenue").alias("late_revenue"),
            F.max("max_delay_days").alias("max_delay_days"),
        )

    def result(self) -> DataFrame:
        return self._days.read()
