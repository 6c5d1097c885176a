"""Enforce warehouse constraints on exported rows, since Parquet tables do not enforce any.

A row is rejected for the first of these reasons that applies:

- ``bad_line``: it was read from CSV and has the wrong number of fields;
- ``bad_column``: a column is null, exceeds its length limit, or cannot be cast to its type;
- ``orphan``: one of a fact's foreign keys has no valid dimension row;
- ``duplicate``: a valid row with the same primary key has a lower ``line_no``.

Numbers are rounded directly from their input digits. Nothing is trimmed, case-converted or recomputed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tallystar.functions.parsing import parse_date, parse_decimal
from tallystar.functions.ratios import money_sum_or_zero
from tallystar.operators.joins import flag_matches, join_lookup_tables
from tallystar.operators.reshape import aggregate_to_rows
from tallystar.schema import BAD_LINE, DIMENSIONS, FACT, Field, Table
from tallystar.sources.scratch import stage
from tallystar.star import Star

BAD_COLUMN = "bad_column"
ORPHAN = "orphan"
DUPLICATE = "duplicate"


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Every exported row appears in exactly one of the two DataFrames."""

    accepted: DataFrame
    refused: DataFrame


def _cast_field(field: Field, source_type: str) -> Column:
    value = col(field.name)
    if source_type != "string" or field.type == "boolean":
        return value.try_cast(field.type)
    if field.type == "date":
        return parse_date(value)
    if field.type.startswith("decimal"):
        return parse_decimal(value, field.type)
    return parse_decimal(value, "decimal(19,0)").try_cast(field.type)


def with_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast each column to its declared type (null on failure), preserving the original row in ``source``."""
    source_types = dict(df.dtypes)
    cast_columns = {
        f.name: _cast_field(f, source_types[f.name])
        for f in table.fields
        if source_types[f.name] != f.type
    }
    return df.withColumns(
        {"source": expr(f"struct({', '.join(table.columns)})"), **cast_columns}
    )


def _rejection_sql(reason: str, column: str) -> str:
    return f"named_struct('reason', '{reason}', 'column_name', '{column}')"


def validate_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns and add a ``refusal`` struct naming the first invalid one, or null if the row is valid."""

    def build_when_clause(field: Field) -> str:
        length_check = (
            f" OR length({field.name}) > {field.limit}" if field.limit else ""
        )
        return f"WHEN {field.name} IS NULL{length_check} THEN {_rejection_sql(BAD_COLUMN, field.name)}"

    when_clauses = [build_when_clause(field) for field in table.fields]
    if BAD_LINE in df.columns:
        when_clauses.insert(
            0, f"WHEN {BAD_LINE} IS NOT NULL THEN {_rejection_sql(BAD_LINE, '')}"
        )
    return with_types(df, table).withColumn(
        "refusal", expr(f"CASE {' '.join(when_clauses)} END")
    )


def with_foreign_key_flags(facts_df: DataFrame, dimensions: Star) -> DataFrame:
    """Add an ``<id>_found`` flag for each of the five foreign keys, true if the key exists in its dimension."""
    return flag_matches(
        facts_df,
        {table.key: dimensions[table] for table in DIMENSIONS},
        spread_by="line_no",
    )


def validate_facts(facts_df: DataFrame, validated_dimensions: Star) -> DataFrame:
    """Apply ``validate_columns`` to facts and check referential integrity against the valid dimension rows."""
    valid_dimensions = Star(
        lambda table: validated_dimensions[table].where("refusal IS NULL")
    )
    orphan_clauses = [
        f"WHEN NOT {table.key}_found THEN {_rejection_sql(ORPHAN, table.key)}"
        for table in DIMENSIONS
    ]
    return with_foreign_key_flags(
        validate_columns(facts_df, FACT), valid_dimensions
    ).selectExpr(
        "line_no",
        *FACT.columns,
        "source",
        f"coalesce(refusal, CASE {' '.join(orphan_clauses)} END) AS refusal",
    )


def validate_export(export: Star) -> Star:
    """Validate every table in an export, adding a ``refusal`` column to each."""
    dimensions = Star(lambda table: validate_columns(export[table], table))
    return Star(
        lambda table: (
            validate_facts(export[FACT], dimensions)
            if table == FACT
            else dimensions[table]
        )
    )


def materialize_validated(validated_df: DataFrame) -> DataFrame:
    """Materialize validated rows to avoid recomputation. If ``line_no`` is absent, assign it in storage order."""
    if "line_no" not in validated_df.columns:
        validated_df = validated_df.withColumn("line_no", monotonically_increasing_id())
    return stage(
        validated_df.withColumn("source", when(isnotnull("refusal"), col("source")))
    )


def _reject_duplicates(
    valid_df: DataFrame, duplicate_keys_df: DataFrame, table: Table
) -> ValidationResult:
    """Deduplicate valid rows, accepting the first row for each duplicate key and rejecting the rest."""
    matched_df = stage(
        join_lookup_tables(
            valid_df,
            {table.key: duplicate_keys_df},
            spread_by="line_no",
            how="left_semi",
        )
    )
    first_line_lookup = {
        table.key: stage(
            matched_df.groupBy(table.key).agg(F.min("line_no").alias("first_line_no"))
        )
    }
    is_duplicate = expr("(line_no > first_line_no) IS TRUE")
    accepted_df = join_lookup_tables(
        valid_df, first_line_lookup, spread_by="line_no", how="left"
    ).where(~is_duplicate)
    duplicates_df = join_lookup_tables(
        matched_df, first_line_lookup, spread_by="line_no"
    ).where(is_duplicate)
    string_columns = [f"string({name}) AS {name}" for name in table.columns]
    return ValidationResult(
        accepted=accepted_df.selectExpr(*table.columns),
        refused=duplicates_df.selectExpr(
            "line_no",
            f"'{DUPLICATE}' AS reason",
            f"'{table.key}' AS column_name",
            *string_columns,
        ),
    )


def enforce_primary_key(staged_df: DataFrame, table: Table) -> ValidationResult:
    """Enforce the primary key on ``materialize_validated`` output, splitting it into accepted and rejected rows.

    A single pass stages the already rejected rows and the duplicate keys, shuffling only the key for all other rows.
    The join against the duplicate keys is skipped if there are none.
    """
    source_columns = [
        expr(f"string(source.{name}) AS {name}") for name in table.columns
    ]
    rejected_row = when(
        isnotnull("refusal"),
        struct("line_no", "refusal.reason", "refusal.column_name", *source_columns),
    )
    grouped_df = staged_df.groupBy(table.key, rejected_row.alias("refused_row")).agg(
        count("*").alias("copies")
    )
    observation = Observation()
    violations_df = grouped_df.where("refused_row IS NOT NULL OR copies > 1")
    violations_df = stage(
        violations_df.observe(
            observation, count_if(isnull("refused_row")).alias("repeated_keys")
        )
    )

    valid_df = staged_df.where("refusal IS NULL").select("line_no", *table.columns)
    # Rejected rows share a group only if they are identical, including their line number.
    rejected_df = violations_df.where("refused_row IS NOT NULL").selectExpr(
        "inline(array_repeat(refused_row, int(copies)))"
    )
    if not observation.get["repeated_keys"]:
        return ValidationResult(valid_df.drop("line_no"), rejected_df)
    duplicate_keys_df = stage(
        violations_df.where("refused_row IS NULL").select(table.key)
    )
    accepted_df, duplicates_df = _reject_duplicates(valid_df, duplicate_keys_df, table)
    return ValidationResult(accepted_df, rejected_df.unionByName(duplicates_df))


def reconcile(export: Star) -> DataFrame:
    """Return the row count and revenue of exported facts by outcome: bad_column, orphan, duplicate or loaded."""
    reason = col("refusal.reason")
    grouped_df = (
        validate_export(export)[FACT]
        .groupBy(reason.alias("reason"), when(reason.isNull(), col("sale_id")))
        .agg(
            count("*").alias("row_count"),
            F.sum("net_revenue").alias("revenue"),
            min_by("net_revenue", "line_no").alias("first_revenue"),
        )
    )

    def build_totals(
        condition_sql: str, row_count_sql: str, revenue_sql: str
    ) -> list[Column]:
        condition = expr(condition_sql)
        return [
            zeroifnull(F.sum(when(condition, expr(row_count_sql)))),
            money_sum_or_zero(when(condition, expr(revenue_sql))),
        ]

    outcomes = {
        BAD_COLUMN: build_totals(
            f"reason IN ('{BAD_LINE}', '{BAD_COLUMN}')", "row_count", "revenue"
        ),
        ORPHAN: build_totals(f"reason = '{ORPHAN}'", "row_count", "revenue"),
        DUPLICATE: build_totals(
            "reason IS NULL", "row_count - 1", "revenue - first_revenue"
        ),
        "loaded": build_totals("reason IS NULL", "1", "first_revenue"),
    }
    return aggregate_to_rows(grouped_df, outcomes, ["outcome", "row_count", "revenue"])
