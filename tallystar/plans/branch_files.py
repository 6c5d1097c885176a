"""Ingest raw CSV files from multiple branches, each with its own header."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from tallystar.errors import require_empty
from tallystar.etl import cleaning, facts, fields
from tallystar.functions.ratios import money_sum
from tallystar.operators.joins import join_lookup_tables
from tallystar.quality.raw import required_columns
from tallystar.schema import FACT, PARSE_ERROR
from tallystar.session import run_concurrently
from tallystar.sources.outputs import write_quarantine, write_table
from tallystar.sources.raw_csv import SURPLUS_FIELDS, UNCLOSED_QUOTE, RawFiles
from tallystar.sources.scratch import stage, working_tables

MISSING_COLUMN = "missing_column"


def scan_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Return the numbered rows of all files with columns resolved by name, and quarantine malformed records."""
    raw_files = RawFiles(lines)
    quarantine_malformed = partial(
        write_quarantine, raw_files.flawed_records(), output_dir, "flawed_records"
    )
    parsed_df, _ = run_concurrently(
        lines.sparkSession, [raw_files.rows, quarantine_malformed]
    )
    return parsed_df


def _summarize_file_results(raw_files: RawFiles, validated: DataFrame) -> DataFrame:
    """Return each file's first failed check, or its fact row count and revenue if all checks pass."""
    file_stats = (
        facts.with_amounts(validated)
        .groupBy("file_name")
        .agg(
            bool_or(isnotnull(PARSE_ERROR)).alias("has_flaw"),
            bool_or(col(f"{PARSE_ERROR}.reason") == SURPLUS_FIELDS).alias(
                "has_surplus"
            ),
            F.min("fault").alias("fault"),
            count_if(cleaning.is_sale()).alias("fact_rows"),
            money_sum(when(cleaning.is_sale(), col("net_revenue"))).alias("revenue"),
        )
    )
    has_missing_columns = ~col("passed")
    has_parse_error = col("has_flaw")
    parse_error = when(col("has_surplus"), SURPLUS_FIELDS).otherwise(UNCLOSED_QUOTE)
    failed_check = (
        when(has_missing_columns, MISSING_COLUMN)
        .when(has_parse_error, parse_error)
        .otherwise(fields.error_reason())
    )
    first_missing = substring_index("missing_columns", ",", 1)
    failed_column = (
        when(has_missing_columns, first_missing)
        .when(has_parse_error, None)
        .otherwise(fields.error_column())
    )
    return (
        required_columns(raw_files.headers)
        .join(file_stats, "file_name", "left")
        .select(
            "file_name",
            failed_check.alias("failed_check"),
            failed_column.alias("failed_column"),
            when(failed_check.isNull(), zeroifnull("fact_rows")).alias("fact_rows"),
            when(failed_check.isNull(), col("revenue")).alias("revenue"),
        )
    )


def ingest_files_strict(lines: DataFrame, output_dir: str) -> DataFrame:
    """Accept or reject each file independently as a whole, and return the validation result per file.

    All files are processed in the same few Spark jobs. ``<output_dir>/fact_sales`` is overwritten with the facts from
    accepted files, tagged with their ``file_name``, and ``<output_dir>/verdicts`` with the validation results.
    """
    raw_files = RawFiles(lines)
    validated = stage(
        cleaning.validate_and_deduplicate(raw_files.records(), within=["file_name"])
    )
    file_results = write_table(
        _summarize_file_results(raw_files, validated), output_dir, "verdicts"
    )

    accepted_files = file_results.where("failed_check IS NULL").select("file_name")
    sales = join_lookup_tables(
        cleaning.sales(validated),
        {"file_name": accepted_files},
        spread_by="line_no",
        how="left_semi",
    )
    write_table(facts.build_fact_table(sales, "file_name"), output_dir, FACT.name)
    return file_results


def _build_record_outcomes(
    records: DataFrame, validated: DataFrame, rejected_files: DataFrame
) -> DataFrame:
    key_cols = ["file_name", "record_no"]
    outcome = coalesce(
        f"{PARSE_ERROR}.reason",
        lit(list(cleaning.FUNNEL_OUTCOMES))[cleaning.funnel_outcome_index()],
    )
    detail_cols = ["sale_id", "customer_name", "category", "seller_team", "net_revenue"]
    classified = facts.with_amounts(validated).select(
        *key_cols,
        outcome.alias("outcome"),
        *[when(cleaning.is_sale(), col(name)).alias(name) for name in detail_cols],
    )
    record_outcomes = (
        records.select(key_cols)
        .join(classified, key_cols, "left")
        .fillna({"outcome": "duplicate"})
    )
    file_outcomes = rejected_files.selectExpr(
        "file_name", "0 AS record_no", "reason AS outcome"
    )
    return record_outcomes.unionByName(file_outcomes, allowMissingColumns=True)


def ingest_records(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest the files as one extract, ordered by file name, and return the outcome of every record.

    A file missing its header or a required column is rejected entirely and reported as record 0. Facts and outcomes
    are written to ``output_dir``, and rejected files and records to its quarantine. With ``strict``, anything that
    would be quarantined fails the run before any table is overwritten.
    """
    spark = lines.sparkSession
    raw_files = RawFiles(lines)
    invalid_headers = required_columns(raw_files.headers, strict).where("NOT passed")
    rejected_files = invalid_headers.select(
        "file_name", lit(MISSING_COLUMN).alias("reason"), "missing_columns"
    )
    with working_tables(spark) as materialize:
        records = materialize(raw_files.records(numbered=True))
        records = join_lookup_tables(
            records,
            {"file_name": rejected_files.select("file_name")},
            spread_by="record_no",
            how="left_anti",
        )
        validated = materialize(
            cleaning.validate_and_deduplicate(
                records.withColumn("line_no", struct("file_name", "record_no"))
            )
        )
        rejected_records = (
            cleaning.rejects(validated).select("line_no.*", "*").drop("line_no")
        )
        if strict:
            require_empty(
                rejected_records.select(
                    "file_name", "record_no", "reason", "raw_value"
                ),
                "Records were rejected",
            )
        writes = [
            partial(
                write_table,
                _build_record_outcomes(records, validated, rejected_files),
                output_dir,
                "outcomes",
            ),
            partial(
                write_table,
                facts.build_fact_table(cleaning.sales(validated), "file_name"),
                output_dir,
                FACT.name,
            ),
            partial(write_quarantine, rejected_records, output_dir, "records"),
            partial(write_quarantine, rejected_files, output_dir, "files"),
        ]
        return run_concurrently(spark, writes)[0]
