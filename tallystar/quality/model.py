"""Data quality checks for star schema tables, either newly built or exported and staged for loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallystar.errors import require_empty
from tallystar.etl import loading
from tallystar.etl.facts import DERIVED_COLUMNS, with_amounts
from tallystar.operators.reshape import aggregate_to_rows, stack_rows, union_all
from tallystar.schema import (
    CALENDAR,
    DIMENSIONS,
    FACT,
    LINE_MONEY_TYPE,
    TABLES,
    Field,
    Table,
)
from tallystar.star import Star

TableNames = Mapping[Table, str]
"""Display name for each table in the check results."""

TABLE_NAMES = {table: table.name for table in TABLES}
UNIQUE_COLUMNS = {FACT: "sale_id", CALENDAR: "date"}
ROUNDING_TOLERANCE = "0.01"


def _count_by_key(star: Star, table: Table, column: str) -> DataFrame:
    return (
        star[table]
        .groupBy(col(column).alias("key_value"))
        .agg(count("*").alias("copies"))
    )


def validate_dimension_keys(
    star: Star, table_names: TableNames = TABLE_NAMES, strict: bool = False
) -> DataFrame:
    """Count the duplicated key values and the resulting surplus rows in each dimension."""
    is_duplicate = expr("key_value IS NOT NULL AND copies > 1")
    summary_df = union_all(
        _count_by_key(star, table, table.key).agg(
            lit(table_names[table]).alias("table_name"),
            lit(table.key).alias("column_name"),
            zeroifnull(F.sum("copies")).alias("row_count"),
            count_if(is_duplicate).alias("violations"),
            zeroifnull(F.sum(when(is_duplicate, col("copies") - 1))).alias(
                "surplus_rows"
            ),
        )
        for table in DIMENSIONS
    )
    if strict:
        require_empty(summary_df.where("violations > 0"), "Dimension keys are repeated")
    return summary_df


def validate_unique_constraints(
    star: Star, table_names: TableNames = TABLE_NAMES, strict: bool = False
) -> DataFrame:
    """Return the sale ids and calendar dates that appear in more than one row."""
    violations_df = union_all(
        _count_by_key(star, table, column)
        .where("key_value IS NOT NULL AND copies > 1")
        .select(
            lit(table_names[table]).alias("table_name"),
            lit(column).alias("column_name"),
            col("key_value").cast("string"),
            "copies",
        )
        for table, column in UNIQUE_COLUMNS.items()
    )
    if strict:
        require_empty(violations_df, "Values that must be unique are repeated")
    return violations_df


def validate_foreign_keys(star: Star, strict: bool = False) -> DataFrame:
    """Return one row per exported fact and foreign key that is null or has no matching dimension row."""
    keys = [table.key for table in DIMENSIONS]
    key_checks = {key: [col(key), col(f"{key}_found")] for key in keys}
    violations_df = (
        loading.with_foreign_key_flags(star[FACT], star)
        .where(" OR ".join(f"NOT {key}_found" for key in keys))
        .select(
            "line_no",
            "sale_id",
            stack_rows(key_checks, ["column_name", "key_value", "found"]),
        )
        .where("NOT found")
        .select("line_no", "column_name", "sale_id", "key_value")
    )
    if strict:
        require_empty(violations_df, "Facts refer to missing dimension rows")
    return violations_df


def _violation_counts(field: Field) -> list[Column]:
    conditions = [
        f"source.{field.name} IS NULL",
        f"length({field.name}) > {field.limit}" if field.limit else "false",
        f"{field.name} IS NULL AND source.{field.name} IS NOT NULL",
    ]
    return [expr(f"count_if({condition})") for condition in conditions]


def validate_column_constraints(
    star: Star, table_names: TableNames = TABLE_NAMES, strict: bool = False
) -> DataFrame:
    """Count the nulls, over-length strings and invalid numbers that a load would reject, per table and column."""
    columns = ["column_name", "null_count", "too_long", "bad_number"]

    def count_violations(table: Table) -> DataFrame:
        counts = {field.name: _violation_counts(field) for field in table.fields}
        column_counts_df = aggregate_to_rows(
            loading.with_types(star[table], table), counts, columns
        )
        return column_counts_df.select(lit(table_names[table]).alias("table_name"), "*")

    summary_df = union_all(count_violations(table) for table in TABLES)
    if strict:
        require_empty(
            summary_df.where("null_count + too_long + bad_number > 0"),
            "Columns break their constraints",
        )
    return summary_df


def validate_fact_arithmetic(facts_df: DataFrame, strict: bool = False) -> DataFrame:
    """Recompute the derived columns of well-formed exported facts, and return values off by more than a cent."""
    recomputed_df = with_amounts(
        loading.validate_columns(facts_df, FACT).withColumns(
            {
                "stored": struct(*DERIVED_COLUMNS),
                "quantity": col("quantity").cast("bigint"),
            }
        )
    )
    comparisons = {
        name: [
            col(f"stored.{name}").cast(LINE_MONEY_TYPE),
            col(name).cast(LINE_MONEY_TYPE),
            isnull("refusal"),
        ]
        for name in DERIVED_COLUMNS
    }
    # Filtering on the generator's output keeps Catalyst from copying every conversion into a pushed-down filter.
    stacked_comparisons = stack_rows(
        comparisons, ["column_name", "stored_value", "expected_value", "well_formed"]
    )
    violations_df = (
        recomputed_df.select("line_no", "sale_id", stacked_comparisons)
        .where(
            f"well_formed AND abs(stored_value - expected_value) > {ROUNDING_TOLERANCE}"
        )
        .select("line_no", "column_name", "sale_id", "stored_value", "expected_value")
    )
    if strict:
        require_empty(
            violations_df,
            "Amounts do not follow from price, quantity, discount and cost",
        )
    return violations_df


def require_integrity(star: Star) -> None:
    """Raise unless every dimension key is unique and every fact foreign key has a matching dimension row.

    Both constraints require exactly one dimension row per key, so one pre-aggregated count checks them together.
    """
    keys = [table.key for table in DIMENSIONS]
    fact_keys_df = (
        star[FACT]
        .unpivot([], keys, "column_name", "key_value")
        .withColumn("dimension_rows", lit(0))
    )
    dimension_key_dfs = [
        star[table].selectExpr(
            f"'{table.key}' AS column_name",
            f"{table.key} AS key_value",
            "1 AS dimension_rows",
        )
        for table in DIMENSIONS
    ]
    grouped_by_key = union_all([fact_keys_df, *dimension_key_dfs]).groupBy(
        "column_name", "key_value"
    )
    violations_df = grouped_by_key.agg(
        F.sum("dimension_rows").alias("dimension_rows")
    ).where("dimension_rows != 1")
    require_empty(violations_df, "Keys do not have exactly one dimension row")
