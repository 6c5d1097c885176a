"""Rebuild the full star schema from a raw extract."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    try_to_date,
    when,
)

from tallystar.errors import DataQualityError, require_empty
from tallystar.etl import cleaning, dimensions, facts
from tallystar.functions.ratios import money_sum
from tallystar.functions.text import strip
from tallystar.operators.counting import observe_row_count
from tallystar.operators.reshape import stack_rows, union_all
from tallystar.quality.model import require_integrity
from tallystar.quality.raw import require_columns, required_columns
from tallystar.schema import (
    CALENDAR,
    DIMENSIONS,
    FACT,
    PARSE_ERROR,
    RAW_COLUMNS,
    TABLES,
    TOTAL_MONEY_TYPE,
    Table,
)
from tallystar.session import run_concurrently
from tallystar.sources import files, raw_csv, star_csv
from tallystar.sources.outputs import write_quarantine
from tallystar.sources.scratch import stage, stage_partitioned
from tallystar.star import Star

EXTRACT_FORMATS = ("parquet", "csv", "multiline-csv")
"""``multiline-csv`` is an alias for ``csv``, which already handles line breaks in quoted fields."""


def read_extract(
    spark: SparkSession,
    path: str,
    extract_format: str = "parquet",
    date_format: str | None = None,
) -> DataFrame:
    """Read a raw extract, raising if the input or a required column is missing.

    Parquet input must provide its row order in ``line_no``. CSV files are read in filename order; a record with
    extra fields or an unclosed quote is flagged in ``flaw`` and rejected during cleaning.
    Dates in ``date_format``, a Spark pattern such as ``dd/MM/yyyy``, are accepted in addition to ISO dates.
    """
    files.require_input(spark, path)
    if extract_format == "parquet":
        raw_df = spark.read.parquet(path)
    elif extract_format in EXTRACT_FORMATS:
        csv_files = raw_csv.RawFiles(raw_csv.read_lines(spark, path, across_files=True))
        if required_columns(csv_files.headers, strict=True).isEmpty():
            raise DataQualityError(f"The extract has no header: {path}")
        raw_df = csv_files.records()
    else:
        raise ValueError(
            f"Unknown format {extract_format!r}; choose from {EXTRACT_FORMATS}"
        )
    require_columns(raw_df)
    if date_format:
        iso_date = try_to_date(strip("sale_date"), date_format).cast("string")
        raw_df = raw_df.withColumn("sale_date", coalesce(iso_date, "sale_date"))
    string_casts = [f"string({name}) AS {name}" for name in RAW_COLUMNS]
    return raw_df.selectExpr(
        "line_no",
        *string_casts,
        *([] if extract_format == "parquet" else [PARSE_ERROR]),
    )


def _clean_and_stage(raw_df: DataFrame, observation: Observation) -> DataFrame:
    """Stage the clean sales and rejected rows, recording both counts and the sales date range in ``observation``."""
    validated_df = cleaning.validate_and_deduplicate(raw_df).where(
        cleaning.is_sale() | isnotnull("fault")
    )
    valid_sale_date = when(isnull("fault"), col("sale_date"))
    # Cast to string because PySpark cannot convert a Python date before the year 1000 back into a literal.
    date_bounds = [
        F.min(valid_sale_date).cast("string").alias("first_day"),
        F.max(valid_sale_date).cast("string").alias("last_day"),
    ]
    counts = [
        F.count("fault").alias("rejected"),
        count_if(isnull("fault")).alias("clean"),
    ]
    return stage(validated_df.observe(observation, *date_bounds, *counts))


def _build_star_tables(
    sales_df: DataFrame, start_date: str | None, end_date: str | None
) -> Star:
    """Build the fact and dimension tables.

    Attribute values for all four entity dimensions are counted in one pass, and each reads only its own partition.
    """
    value_counts_df = stage_partitioned(
        dimensions.count_attribute_values(sales_df), "dimension"
    )
    date_bounds = lit([start_date, end_date]).cast("array<date>")
    date_bounds_df = sales_df.sparkSession.range(1, numPartitions=1).select(
        explode(date_bounds).alias("sale_date")
    )

    def build_dimension(table: Table) -> DataFrame:
        df = (
            dimensions.build_date_dimension(date_bounds_df)
            if table == CALENDAR
            else dimensions.elect(value_counts_df, table)
        )
        return stage(df.select(table.columns))

    dimension_dfs = run_concurrently(
        sales_df.sparkSession, [partial(build_dimension, table) for table in DIMENSIONS]
    )
    return Star(
        {
            FACT: facts.build_fact_table(sales_df),
            **dict(zip(DIMENSIONS, dimension_dfs)),
        }.get
    )


def build_star(
    raw_df: DataFrame, strict: bool = False, observation: Observation | None = None
) -> tuple[Star, DataFrame]:
    """Clean an extract, build and validate its star schema, and return the star and the rejected rows.

    The extract is read and shuffled once. Each table then selects its columns from the staged result.
    With ``strict``, any rejected row fails the run. ``observation`` records the ``rejected`` and ``clean`` row counts.
    """
    observation = observation or Observation()
    staged_df = _clean_and_stage(raw_df, observation)
    rejected_df = cleaning.rejects(staged_df)
    if strict:
        require_empty(
            rejected_df.select("line_no", "reason", "column_name", "raw_value"),
            "Rows were rejected",
        )
    star = _build_star_tables(
        cleaning.sales(staged_df),
        observation.get["first_day"],
        observation.get["last_day"],
    )
    require_integrity(star)
    return star, rejected_df


def export_star(
    raw_df: DataFrame,
    output_path: str,
    strict: bool = False,
    observation: Observation | None = None,
) -> tuple[Star, DataFrame]:
    """Run ``build_star`` and, only if it succeeds, write the six CSV tables and the quarantine to ``output_path``."""
    star, rejected_df = build_star(raw_df, strict, observation)
    write_tasks = [
        partial(star_csv.write_star, star, output_path),
        partial(write_quarantine, rejected_df, output_path, "raw"),
    ]
    run_concurrently(raw_df.sparkSession, write_tasks)
    return star, rejected_df


def rebuild_star(
    raw_df: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Run ``export_star`` and return row counts for each stage.

    Raw, rejected and clean rows are counted during cleaning. The six tables are counted from the exported files.
    """
    spark = raw_df.sparkSession
    observation = Observation()
    observed_df, get_raw_count = observe_row_count(raw_df)
    export_star(observed_df, output_path, strict, observation)
    exported = star_csv.read_star(spark, output_path)
    counts = {
        "raw": get_raw_count(),
        "rejected": observation.get["rejected"],
        "clean": observation.get["clean"],
    }
    null_revenue = lit(None).cast(TOTAL_MONEY_TYPE)
    cleaning_stats = {
        name: [lit(count).cast("bigint"), null_revenue]
        for name, count in counts.items()
    }
    cleaning_stats_df = spark.range(1, numPartitions=1).select(
        stack_rows(cleaning_stats, ["table_name", "row_count", "revenue"])
    )

    def compute_table_stats(name: str, df: DataFrame) -> DataFrame:
        revenue = money_sum("net_revenue") if name == FACT.name else null_revenue
        return df.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue"),
        )

    return union_all(
        [
            cleaning_stats_df,
            *(compute_table_stats(table.name, exported[table]) for table in TABLES),
        ]
    )
