"""Run each data quality check as a query over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.quality import model
from tallystar.schema import FACT
from tallystar.sources import dataset


def check_dimension_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Check primary key uniqueness for each exported dimension."""
    return model.validate_dimension_keys(
        dataset.export(spark, folder), dataset.EXPORT_FILES, strict
    )


def check_foreign_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find exported facts whose customer, product, seller, region or date has no matching dimension row."""
    return model.validate_foreign_keys(dataset.export(spark, folder), strict)


def check_column_constraints(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count the nulls, over-length strings and invalid numbers that a load would reject, per exported column."""
    return model.validate_column_constraints(
        dataset.export(spark, folder), dataset.EXPORT_FILES, strict
    )


def check_unique_constraints(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find duplicate sale ids and calendar dates in the export."""
    return model.validate_unique_constraints(
        dataset.export(spark, folder), dataset.EXPORT_FILES, strict
    )


def check_fact_arithmetic(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find exported amounts that are inconsistent with price, quantity, discount, cost and status."""
    return model.validate_fact_arithmetic(dataset.export(spark, folder)[FACT], strict)
