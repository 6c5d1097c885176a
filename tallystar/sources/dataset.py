"""Readers for a dataset directory, which holds the input tables of the built-in queries as ``<name>.parquet``.

- ``raw_extract``, ``raw_deliveries`` and ``raw_csv_lines`` contain raw sales from the source systems.
- ``wh_*`` are the tables of a loaded warehouse.
- ``staged_fact`` and ``staged_customer`` are an export staged for loading into the warehouse.

Schemas are explicit, so reading a table never triggers a job to infer the schema from file footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.schema import (
    CALENDAR,
    CUSTOMER,
    FACT,
    PRODUCT,
    RAW_COLUMNS,
    REGION,
    SELLER,
    Table,
)
from tallystar.star import Star

_RAW_FIELDS = ", ".join(f"{name} string" for name in RAW_COLUMNS)

EXTRACT_SCHEMA = f"line_no bigint, {_RAW_FIELDS}"
DELIVERY_SCHEMA = (
    f"arrival_no bigint, delivery_id bigint, received_at timestamp_ntz, {_RAW_FIELDS}"
)
CSV_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

WAREHOUSE_FILES = {
    FACT: "wh_fact",
    CUSTOMER: "wh_customer",
    PRODUCT: "wh_product",
    SELLER: "wh_seller",
    REGION: "wh_region",
    CALENDAR: "wh_date",
}
_STAGED_FILES = {FACT: "staged_fact", CUSTOMER: "staged_customer"}
EXPORT_FILES = WAREHOUSE_FILES | _STAGED_FILES


def staged_schema(table: Table) -> str:
    """Return the DDL of an exported table: ``line_no``, then integer columns as bigint and the rest as string."""
    dtypes = [
        "bigint" if field.type in ("int", "bigint") else "string"
        for field in table.fields
    ]
    return ", ".join(
        [
            "line_no bigint",
            *(f"{name} {dtype}" for name, dtype in zip(table.columns, dtypes)),
        ]
    )


def table_path(dataset_dir: str, name: str) -> str:
    return f"{dataset_dir}/{name}.parquet"


def _read(spark: SparkSession, dataset_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(dataset_dir, name))


def raw_extract(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return _read(spark, dataset_dir, "raw_extract", EXTRACT_SCHEMA)


def raw_deliveries(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return _read(spark, dataset_dir, "raw_deliveries", DELIVERY_SCHEMA)


def raw_csv_lines(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return _read(spark, dataset_dir, "raw_csv_lines", CSV_LINE_SCHEMA)


def warehouse(spark: SparkSession, dataset_dir: str) -> Star:
    return Star(
        lambda table: _read(spark, dataset_dir, WAREHOUSE_FILES[table], table.ddl)
    )


def export(spark: SparkSession, dataset_dir: str) -> Star:
    """Return a star schema of the staged fact and customer tables and the other four warehouse dimensions."""

    def read_table(table: Table) -> DataFrame:
        schema = staged_schema(table) if table in _STAGED_FILES else table.ddl
        return _read(spark, dataset_dir, EXPORT_FILES[table], schema)

    return Star(read_table)
