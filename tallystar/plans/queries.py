"""Run each batch job on a dataset folder, writing its output to a scratch folder on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, year, zeroifnull

from tallystar.etl import cleaning
from tallystar.functions.ratios import money_sum
from tallystar.operators.reshape import union_all
from tallystar.plans import branch_files, history, load, rebuild, reports, upsert
from tallystar.schema import (
    CALENDAR,
    CUSTOMER,
    ENTITY_DIMENSIONS,
    FACT,
    MONTH_COLUMN,
    TABLES,
    TOTAL_MONEY_TYPE,
    Table,
)
from tallystar.session import run_concurrently
from tallystar.sources import dataset, fact_store, star_csv
from tallystar.sources.outputs import write_quarantine
from tallystar.sources.scratch import new_scratch_path, stage
from tallystar.sources.warehouse import Warehouse


def _read_dataset_extract(spark: SparkSession, folder: str) -> DataFrame:
    return rebuild.read_extract(spark, dataset.table_path(folder, "raw_extract"))


@contextmanager
def _temporary_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a warehouse in its own database, dropped on exit because the catalog may outlive the scratch files."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark), database=f"sales_{uuid.uuid4().hex}"
    )
    try:
        yield warehouse
    finally:
        load.unpublish(warehouse)
        spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database}")


def _copy_warehouse(spark: SparkSession, folder: str, *tables: Table) -> Warehouse:
    """Copy the given tables to a scratch warehouse for merging, since dataset folders are read-only."""
    target = Warehouse(spark, new_scratch_path(spark))
    source = dataset.warehouse(spark, folder)
    run_concurrently(
        spark, [partial(target.replace, table, source[table]) for table in tables]
    )
    return target


def scan_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw CSV files, parsing each with its own header and numbering rows within each file."""
    return branch_files.scan_files(
        dataset.raw_csv_lines(spark, folder), new_scratch_path(spark)
    )


def csv_strict_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each raw CSV file and write its facts, or reject the file on its first failed check."""
    return branch_files.ingest_files_strict(
        dataset.raw_csv_lines(spark, folder), new_scratch_path(spark)
    )


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw rows that would fail a strict run, and return each with its reason and invalid value."""
    rejected_df = cleaning.rejects(
        cleaning.validate_and_deduplicate(dataset.raw_extract(spark, folder))
    )
    quarantined_df = write_quarantine(rejected_df, new_scratch_path(spark), "raw")
    return quarantined_df.select(
        "line_no", "sale_id", "reason", "column_name", "raw_value"
    )


def star_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and export the star schema from the raw extract, and return row counts for each stage."""
    return rebuild.rebuild_star(
        _read_dataset_extract(spark, folder), new_scratch_path(spark)
    )


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged export into six new typed tables, and return the accepted facts."""
    with _temporary_warehouse(spark) as warehouse:
        load.load_warehouse(dataset.export(spark, folder), warehouse)
    return warehouse.read(FACT).drop(MONTH_COLUMN)


def extract_to_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from raw extract through export, load and views, and return the monthly trend."""
    with _temporary_warehouse(spark) as warehouse:
        trend_df = stage(
            load.extract_to_warehouse(
                _read_dataset_extract(spark, folder), new_scratch_path(spark), warehouse
            )
        )
    return trend_df.orderBy("year", "month_number")


def sql_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six standard reports, and return the position, label and revenue of each row."""
    return reports.write_report_pack(
        dataset.warehouse(spark, folder), new_scratch_path(spark)
    )


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report page tables from the raw extract, and return the headline KPIs for each calendar year."""
    return reports.refresh_report(
        _read_dataset_extract(spark, folder), new_scratch_path(spark)
    )


def star_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the warehouse as CSV, read it back, and return row, character and revenue totals for reconciliation."""
    output_path = new_scratch_path(spark)
    star_csv.write_star(dataset.warehouse(spark, folder), output_path)
    exported = star_csv.read_star(spark, output_path)

    def compute_control_totals(table: Table) -> DataFrame:
        text_length_sql = " + ".join(
            f"length({field.name})" for field in table.fields if field.type == "string"
        )
        return exported[table].agg(
            lit(dataset.WAREHOUSE_FILES[table]).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(expr(text_length_sql))).alias("text_chars"),
            (
                money_sum("net_revenue")
                if table == FACT
                else lit(None).cast(TOTAL_MONEY_TYPE)
            ).alias("revenue"),
        )

    return union_all(compute_control_totals(table) for table in TABLES)


def partitioned_fact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the facts partitioned by year, and query the stored copy for the prior year's fourth quarter."""
    star = dataset.warehouse(spark, folder)
    path = new_scratch_path(spark)
    fact_store.store_facts(star, path)
    prior_q4_df = fact_store.find_facts(
        path, star[CALENDAR], {"year": year(star.last_day) - 1, "quarter": "Q4"}
    )
    return prior_q4_df.select(
        "sale_id",
        "year",
        "date",
        *[table.key for table in ENTITY_DIMENSIONS],
        "net_revenue",
    )


def warehouse_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged facts into the warehouse, and return every fact with its merge action."""
    return upsert.merge_facts(
        _copy_warehouse(spark, folder, FACT), dataset.export(spark, folder)
    )


def warehouse_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged customers into the warehouse, and return every customer with its merge action."""
    staged_df = dataset.export(spark, folder)[CUSTOMER]
    return upsert.merge_dimension(
        _copy_warehouse(spark, folder, CUSTOMER), CUSTOMER, staged_df
    )


def monthly_view_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly summary, upsert the staged facts, refresh affected months and report the revenue change."""
    warehouse = _copy_warehouse(spark, folder, FACT, CALENDAR)
    summary = upsert.MonthlySummary(warehouse)
    summary.refresh()
    before_df = stage(
        summary.read().selectExpr("year_month", "revenue AS revenue_before")
    )
    upsert.merge_facts(warehouse, dataset.export(spark, folder))
    summary.refresh()

    after_df = summary.read()
    revenue_change = (col("revenue") - zeroifnull("revenue_before")).cast(
        TOTAL_MONEY_TYPE
    )
    return after_df.join(before_df, "year_month", "left").select(
        *after_df.columns, revenue_change.alias("revenue_change")
    )


def warehouse_key_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged export, then look up facts by each key and by the month of the last pre-merge sale."""
    warehouse = _copy_warehouse(spark, folder, *TABLES)
    export = dataset.export(spark, folder)
    last_sale_df = warehouse.read(FACT).orderBy(desc(FACT.key)).limit(1)
    lookup_row = last_sale_df.join(warehouse.read(CALENDAR), "date_id", "left").first()
    merge_tasks = [
        partial(upsert.merge_dimension, warehouse, CUSTOMER, export[CUSTOMER])
    ]
    run_concurrently(
        spark, [*merge_tasks, partial(upsert.merge_facts, warehouse, export)]
    )

    star = warehouse.star()
    keys = [table.key for table in (FACT, CALENDAR, *ENTITY_DIMENSIONS)]
    output_columns = [*keys, "order_status", "net_quantity", "net_revenue"]
    return union_all(
        star.facts(where={name: lookup_row[name] if lookup_row else []}).select(
            lit(name).alias("lookup"), *output_columns
        )
        for name in (*keys, "year_month")
    )


def customer_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of each customer's attributes, and return sales totals per version."""
    return history.write_customer_history(
        _read_dataset_extract(spark, folder), new_scratch_path(spark)
    )
