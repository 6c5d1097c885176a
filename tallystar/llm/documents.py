"""Column helpers for document tables, which have an integer ``doc_id`` and a ``text``, both nullable.

Ids may not be unique, so results are joined back to their rows on both id and content hash. Each row is nested in a
struct during that join, so its other columns cannot collide with the operator's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null join key that is equal for rows with the same id, text and ``extra_columns``."""
    return struct(doc_id(), xxhash64("text", *extra_columns).alias("content")).alias(
        "row_key"
    )


def to_keyed_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each row as a ``row_key`` and a ``document`` struct."""
    return docs.select(row_key(*extra_columns), struct("*").alias("document"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
