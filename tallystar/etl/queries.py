"""Expose each cleaning and modelling step as a query over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.etl import cleaning, dimensions, facts, fields, loading
from tallystar.functions.dates import date_key
from tallystar.operators.ranking import keep_first_per_key
from tallystar.schema import (
    CUSTOMER,
    DECIMAL_COLUMNS,
    FACT,
    INTEGER_COLUMNS,
    PRODUCT,
    REGION,
    SELLER,
    TEXT_COLUMNS,
)
from tallystar.sources import dataset


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first raw row per ``sale_id``, unmodified. IDs are matched exactly and null IDs are excluded."""
    return keep_first_per_key(
        dataset.raw_extract(spark, folder).where("sale_id IS NOT NULL"),
        ["sale_id"],
        ["line_no"],
    )


def parse_typed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the date, integer and money fields of each raw row, and flag whether all of them are valid."""
    return fields.with_types(dataset.raw_extract(spark, folder)).select(
        "line_no",
        "sale_date",
        date_key("sale_date").alias("date_id"),
        *INTEGER_COLUMNS,
        *DECIMAL_COLUMNS,
        (~fields.has_error("bad_date", "bad_integer", "bad_number")).alias("is_valid"),
    )


def normalize_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Trim the text fields of each raw row, normalize state and region casing, and fill missing segments."""
    return fields.with_clean_text(dataset.raw_extract(spark, folder)).select(
        "line_no", *TEXT_COLUMNS
    )


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed, normalized row per valid sale, excluding duplicates and cancellations."""
    return cleaning.clean(dataset.raw_extract(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by cleaning outcome: rejected, duplicate, dropped, returned or sold."""
    return cleaning.count_funnel_outcomes(dataset.raw_extract(spark, folder))


def duplicate_sale_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicated sales and their conflicts, showing what keep-first deduplication discards."""
    return cleaning.find_duplicate_conflicts(dataset.raw_extract(spark, folder))


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table with signed quantity, revenue, discount, cost, profit and margin for each clean sale."""
    return facts.build_fact_table(clean_sales(spark, folder))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from each customer's most frequent name, segment, city and state."""
    return dimensions.build_entity_dimension(clean_sales(spark, folder), CUSTOMER)


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from each product's most frequent name, category and subcategory."""
    return dimensions.build_entity_dimension(clean_sales(spark, folder), PRODUCT)


def build_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension from each seller's most frequent name and team."""
    return dimensions.build_entity_dimension(clean_sales(spark, folder), SELLER)


def build_dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Build the region dimension from each region key's most frequent macro-region and state."""
    return dimensions.build_entity_dimension(clean_sales(spark, folder), REGION)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension, covering every day from the first clean sale to the last."""
    return dimensions.build_date_dimension(clean_sales(spark, folder))


def dimension_vote_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report dimension attributes with conflicting values, along with the selected value and its frequency."""
    return dimensions.find_attribute_conflicts(
        dimensions.count_attribute_values(clean_sales(spark, folder))
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and revenue of exported facts that a load accepts or rejects, by reason."""
    return loading.reconcile(dataset.export(spark, folder))


def load_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported fact that a load would reject, with the reason, so the export can be corrected."""
    validated_df = loading.validate_export(dataset.export(spark, folder))[FACT]
    return loading.enforce_primary_key(
        loading.materialize_validated(validated_df), FACT
    ).refused.select("line_no", "sale_id", "reason")
