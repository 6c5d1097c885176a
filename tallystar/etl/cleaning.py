"""Validate, deduplicate and filter raw rows into clean sales.

Rows missing any of the four keys are always rejected. The rest are deduplicated on ``sale_id``, keeping the first
row. That row is rejected if it cannot be parsed, and dropped if it is cancelled or has no status; in both cases
the sale is excluded regardless of any later duplicates. "First" means the lowest ``line_no``, which may be of any
type that sorts in file order.

A malformed record that could not be split into fields has a ``flaw`` and null values, so it is also rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from tallystar.etl import fields
from tallystar.functions.status import is_cancelled, is_return
from tallystar.functions.text import strip
from tallystar.operators.ranking import keep_first_per_key
from tallystar.operators.reshape import aggregate_to_rows
from tallystar.schema import PARSE_ERROR, PARSE_ERROR_TYPE, RAW_COLUMNS

FUNNEL_OUTCOMES = (
    "null_key",
    "duplicate",
    "bad_value",
    "no_status",
    "cancelled",
    "returned",
    "sold",
)

_DEDUP_KEYS = ("sale_id", "keyless_line_no")


def _parse_and_validate(raw_df: DataFrame) -> DataFrame:
    """Parse and validate each row before the shuffle, to reduce the amount of data shuffled."""
    if PARSE_ERROR not in raw_df.columns:
        raw_df = raw_df.withColumn(PARSE_ERROR, lit(None).cast(PARSE_ERROR_TYPE))
    validated_df = fields.with_types(raw_df).withColumns(
        {
            "fault": fields.first_error_index(),
            # Add the line number to the dedup key of rows with a null key, so they never count as duplicates.
            "keyless_line_no": when(fields.has_error(fields.NULL_KEY), col("line_no")),
        }
    )
    return validated_df.withColumn(
        "source", when(isnotnull("fault"), col("source"))
    ).drop(*fields.MISSING_VALUE_FLAGS)


def validate_and_deduplicate(
    raw_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each sale plus all rows with a null key, using one scan and one shuffle.

    Rows are parsed and normalized. Invalid rows have an error index in ``fault`` and their raw values in ``source``.
    The ``within`` columns are added to the deduplication key. Extra columns pass through.
    """
    return fields.with_clean_text(
        keep_first_per_key(
            _parse_and_validate(raw_df), [*within, *_DEDUP_KEYS], ["line_no"]
        )
    )


def is_sale() -> Column:
    """Return whether a validated row is a sale or return. A valid row without a status yields null."""
    return isnull("fault") & ~is_cancelled()


def sales(screened: DataFrame) -> DataFrame:
    return screened.where(is_sale())


def rejects(screened: DataFrame) -> DataFrame:
    """Return rejected rows with ``reason``, ``column_name`` and ``raw_value``, followed by the raw columns."""
    return screened.where("fault IS NOT NULL").select(
        "line_no",
        coalesce(f"{PARSE_ERROR}.reason", fields.error_reason()).alias("reason"),
        when(isnull(PARSE_ERROR), fields.error_column()).alias("column_name"),
        coalesce(f"{PARSE_ERROR}.text", fields.error_value()).alias("raw_value"),
        "source.*",
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Return one typed, normalized row per valid sale, excluding duplicates and cancellations."""
    return sales(validate_and_deduplicate(raw_df)).selectExpr(*RAW_COLUMNS)


def funnel_outcome_index() -> Column:
    """Return the index in ``FUNNEL_OUTCOMES`` of a validated row's outcome."""
    return (
        when(isnotnull("keyless_line_no"), FUNNEL_OUTCOMES.index("null_key"))
        .when(isnotnull("fault"), FUNNEL_OUTCOMES.index("bad_value"))
        .when(isnull("order_status"), FUNNEL_OUTCOMES.index("no_status"))
        .when(is_cancelled(), FUNNEL_OUTCOMES.index("cancelled"))
        .when(is_return(), FUNNEL_OUTCOMES.index("returned"))
        .otherwise(FUNNEL_OUTCOMES.index("sold"))
    )


def count_funnel_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count raw rows for each of ``FUNNEL_OUTCOMES``. The counts sum to the input row count."""
    per_sale_df = (
        fields.with_clean_text(_parse_and_validate(raw_df))
        .groupBy(*_DEDUP_KEYS)
        .agg(
            min_by(funnel_outcome_index(), "line_no").alias("outcome"),
            count("*").alias("copies"),
        )
    )
    count_exprs = {
        name: [count_if(col("outcome") == index)]
        for index, name in enumerate(FUNNEL_OUTCOMES)
    }
    count_exprs["duplicate"] = [zeroifnull(F.sum(col("copies") - 1))]
    return aggregate_to_rows(per_sale_df, count_exprs, ["outcome", "row_count"])


def find_duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the row count, distinct version count, and first and last status of each duplicated sale.

    Rows are compared by a 128-bit content hash, which is much cheaper to shuffle than the full row.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_input_sql = ", ".join(f"{name}, {name} IS NULL" for name in RAW_COLUMNS)
    hash_columns = [
        expr(f"xxhash64({seed}, {hash_input_sql})").alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    versions_df = (
        raw_df.where("sale_id IS NOT NULL")
        .groupBy("sale_id", "order_status", *hash_columns)
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .withColumn("status", lower(strip("order_status")))
    )
    per_sale_df = versions_df.groupBy("sale_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
        min_by("status", "first_line_no").alias("first_status"),
        max_by("status", "last_line_no").alias("last_status"),
    )
    return per_sale_df.where("copies > 1")
