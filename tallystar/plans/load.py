"""Run a full load of an export into a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallystar.errors import require_empty
from tallystar.etl import loading
from tallystar.plans.rebuild import export_star
from tallystar.reporting import views
from tallystar.reporting.standard import REPORTS
from tallystar.schema import DIMENSIONS, FACT, TABLES, Table
from tallystar.session import run_concurrently
from tallystar.sources import star_csv
from tallystar.sources.outputs import write_quarantine
from tallystar.sources.warehouse import Warehouse
from tallystar.star import Star


def _validate_tables(
    export: Star, folder: str
) -> dict[Table, loading.ValidationResult]:
    """Validate all tables and quarantine rejected rows. Fact validation waits only for the dimension column checks."""
    spark = export[FACT].sparkSession

    def validate_dimension_columns(table: Table) -> DataFrame:
        return loading.materialize_validated(
            loading.validate_columns(export[table], table)
        )

    validated_dims = dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                spark,
                [partial(validate_dimension_columns, table) for table in DIMENSIONS],
            ),
        )
    )

    def validate_and_quarantine(table: Table) -> loading.ValidationResult:
        df = (
            loading.materialize_validated(
                loading.validate_facts(export[FACT], Star(validated_dims.get))
            )
            if table == FACT
            else validated_dims[table]
        )
        result = loading.enforce_primary_key(df, table)
        return result._replace(
            refused=write_quarantine(result.refused, folder, table.name)
        )

    return dict(
        zip(
            TABLES,
            run_concurrently(
                spark, [partial(validate_and_quarantine, table) for table in TABLES]
            ),
        )
    )


def unpublish(warehouse: Warehouse) -> None:
    """Drop the warehouse's tables and views from the catalog without deleting the data files."""
    warehouse.unregister()
    for view in views.VIEWS:
        warehouse.spark.sql(f"DROP VIEW IF EXISTS {warehouse.database}.{view}")


def publish(warehouse: Warehouse) -> None:
    """Register the six tables and four views in the warehouse's database."""
    warehouse.register()
    views.publish(
        warehouse.spark,
        {table: warehouse.sql_name(table) for table in TABLES},
        warehouse.database,
    )


def load_warehouse(export: Star, warehouse: Warehouse, strict: bool = False) -> None:
    """Recreate the warehouse from an export, quarantining each table's rejected rows.

    All six tables are validated before any is overwritten, so with ``strict`` a rejected row fails the run and leaves
    the existing tables unchanged. Dimensions are written before facts, and the tables are re-registered in the
    catalog only after all writes complete.
    """
    spark = warehouse.spark
    results = _validate_tables(export, warehouse.folder)
    if strict:
        for table, result in results.items():
            rejected_df = result.refused.select("line_no", "reason", "column_name")
            require_empty(rejected_df, f"Rows of {table.name} were refused")

    if warehouse.database:
        unpublish(warehouse)
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, table, results[table].accepted)
            for table in DIMENSIONS
        ],
    )
    warehouse.replace(FACT, results[FACT].accepted)
    if warehouse.database:
        publish(warehouse)


def extract_to_warehouse(
    raw_df: DataFrame, export_folder: str, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Run the full pipeline: export an extract as star schema CSVs, load them, and return the monthly trend."""
    export_star(raw_df, export_folder, strict)
    load_warehouse(
        star_csv.read_unvalidated_star(warehouse.spark, export_folder),
        warehouse,
        strict,
    )
    trend_report = REPORTS["monthly_trend"]
    if warehouse.database:
        return warehouse.spark.table(f"{warehouse.database}.vw_sales_monthly").orderBy(
            trend_report.order
        )
    return trend_report.run(warehouse.star())
