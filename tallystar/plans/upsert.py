"""Upsert an export into an existing warehouse, and incrementally refresh its monthly summary.

Each batch row replaces the existing row with the same key, or is inserted. Nothing is deleted and no history is
kept, so merging a batch is idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tallystar.etl import loading
from tallystar.operators.joins import bloom_semi_join
from tallystar.operators.reshape import union_all
from tallystar.reporting.standard import monthly_totals
from tallystar.schema import DIMENSIONS, FACT, MONTH_COLUMN, TOTAL_MONEY_TYPE, Table
from tallystar.session import run_concurrently
from tallystar.sources import files
from tallystar.sources.outputs import write_quarantine
from tallystar.sources.scratch import stage, working_tables
from tallystar.sources.warehouse import (
    Months,
    Warehouse,
    filter_by_months,
    month_from_date_id,
    write_months,
)
from tallystar.star import Star


def upsert(target_df: DataFrame, batch_df: DataFrame, table: Table) -> DataFrame:
    """Return all rows after the merge, each with its ``action``: inserted, updated, unchanged or untouched."""

    def pack_attributes(df: DataFrame, struct_name: str) -> DataFrame:
        return df.selectExpr(
            table.key, f"struct({', '.join(table.attributes)}) AS {struct_name}"
        )

    action = (
        when(isnull("new"), "untouched")
        .when(isnull("old"), "inserted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    joined_df = pack_attributes(target_df, "old").join(
        pack_attributes(batch_df, "new"), table.key, "full"
    )
    return joined_df.withColumn("row", coalesce("new", "old")).select(
        table.key, "row.*", action.alias("action")
    )


def _accept_valid_rows(
    warehouse: Warehouse, validated_df: DataFrame, table: Table
) -> DataFrame:
    warehouse.recover(table)
    result = loading.enforce_primary_key(
        loading.materialize_validated(validated_df), table
    )
    write_quarantine(result.refused, warehouse.folder, table.name)
    return result.accepted


def merge_dimension(
    warehouse: Warehouse, table: Table, exported: DataFrame
) -> DataFrame:
    """Upsert the valid rows of an exported dimension, and return the merged dimension with each row's ``action``."""
    batch_df = _accept_valid_rows(
        warehouse, loading.validate_columns(exported, table), table
    )
    return warehouse.rewrite(
        table, upsert(warehouse.read(table), batch_df, table), None
    )


def _collect_distinct_months(*dfs: DataFrame) -> list[int]:
    return [
        month
        for (month,) in union_all(df.select(MONTH_COLUMN) for df in dfs)
        .distinct()
        .collect()
    ]


def _find_existing_facts(target_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the existing fact rows for the given sale ids.

    Their month partitions are located by scanning only the ids, skipping row groups outside the id range.
    """
    in_range_df = target_df.where(
        col(FACT.key).between(*ids_df.agg(F.min(FACT.key), F.max(FACT.key)).first())
    )
    return bloom_semi_join(
        filter_by_months(
            in_range_df, _collect_distinct_months(bloom_semi_join(in_range_df, ids_df))
        ),
        ids_df,
    )


def merge_facts(warehouse: Warehouse, export: Star) -> DataFrame:
    """Upsert the valid facts of an export, and return the full merged table with each row's ``action``.

    The batch is classified first, so only the old and new month partitions of inserted or updated rows are rewritten.
    """
    with working_tables(warehouse.spark) as materialize:
        batch_df = materialize(
            _accept_valid_rows(warehouse, loading.validate_export(export)[FACT], FACT)
        )
        target_df = warehouse.read(FACT)
        matched_df = materialize(
            _find_existing_facts(target_df, batch_df.select(FACT.key))
        )
        classified_df = stage(
            upsert(matched_df, batch_df, FACT).withColumn(
                MONTH_COLUMN, month_from_date_id()
            )
        )
        changes_df = classified_df.where("action != 'unchanged'").drop("action")
        if affected_months := _collect_distinct_months(
            changes_df, matched_df.join(changes_df, FACT.key, "left_semi")
        ):
            retained_df = filter_by_months(target_df, affected_months).join(
                changes_df, FACT.key, "left_anti"
            )
            warehouse.rewrite(
                FACT, retained_df.unionByName(changes_df), affected_months
            )

    merged_df = warehouse.read(FACT)
    is_batch_month = col(MONTH_COLUMN).isin(_collect_distinct_months(classified_df))
    unmatched_df = merged_df.where(is_batch_month).join(
        classified_df, FACT.key, "left_anti"
    )
    untouched_df = (
        merged_df.where(~is_batch_month)
        .unionByName(unmatched_df)
        .withColumn("action", lit("untouched"))
    )
    return untouched_df.unionByName(classified_df).drop(MONTH_COLUMN)


class MonthlySummary:
    """Materialized view of a warehouse's monthly sales, partitioned by month."""

    _SCHEMA = (
        f"year smallint, month_number smallint, month_name string, year_month string, revenue {TOTAL_MONEY_TYPE}, "
        f"gross_profit {TOTAL_MONEY_TYPE}, margin_pct {TOTAL_MONEY_TYPE}, units bigint, transactions bigint, "
        "active_customers bigint"
    )

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._path = f"{warehouse.folder}/sales_monthly"
        self._progress = f"{warehouse.folder}/_changes/sales_monthly"

    def _rows(self, months: Months) -> DataFrame:
        star = self._warehouse.star()
        totals_df = monthly_totals(
            star.replace(FACT, filter_by_months(star[FACT], months))
        )
        return totals_df.withColumn(
            MONTH_COLUMN, col("year") * 100 + col("month_number")
        )

    def refresh(self) -> None:
        """Recompute months whose facts were written since the last successful refresh, or all on the first run."""
        warehouse = self._warehouse
        spark = self._warehouse.spark
        warehouse.recover(FACT)
        processed_version = max(
            (
                int(path.rsplit("/", 1)[1])
                for path in files.glob(spark, f"{self._progress}/*")
            ),
            default=0,
        )
        latest_version = warehouse.change_count(FACT)
        months = (
            warehouse.changed_months(FACT, since=processed_version)
            if processed_version
            else None
        )
        if months is None or months:
            write_months(self._rows(months), self._path, months)
        files.write_marker(spark, f"{self._progress}/{latest_version}")

    def read(self) -> DataFrame:
        return (
            self._warehouse.spark.read.schema(self._SCHEMA)
            .parquet(self._path)
            .drop(MONTH_COLUMN)
        )


def merge_export(warehouse: Warehouse, export: Star) -> None:
    """Upsert all six tables of an export, dimensions first, then refresh the monthly summary."""
    run_concurrently(
        warehouse.spark,
        [
            partial(merge_dimension, warehouse, table, export[table])
            for table in DIMENSIONS
        ],
    )
    merge_facts(warehouse, warehouse.star().replace(FACT, export[FACT]))
    MonthlySummary(warehouse).refresh()
