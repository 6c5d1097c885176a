"""Lossless export and import of the star schema as six directories of UTF-8 CSV files with headers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tallystar.schema import BAD_LINE, FACT, TABLES, Table
from tallystar.session import run_concurrently
from tallystar.sources import files
from tallystar.sources.outputs import overwrite_writer
from tallystar.star import Star

RECORDS_PER_FILE = 2_000_000
"""Multiline CSV files are not splittable, so each file is capped at a size that one task can read."""

_CSV_OPTIONS = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and the empty string as "". The reader only distinguishes them if nullValue
# is something else, so use a sentinel of two Unicode noncharacters, which never occur in interchanged text.
_UNUSED_NULL_MARKER = chr(0xFDD0) + chr(0xFDD1)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header. Fail if a value equals the null sentinel, since it would be read back as null."""
    sentinel_error = raise_error(lit("The text U+FDD0 U+FDD1 cannot be exported"))
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    rows = rows.withColumns(
        {
            name: when(col(name) == _UNUSED_NULL_MARKER, sentinel_error).otherwise(
                col(name)
            )
            for name in string_columns
        }
    )
    overwrite_writer(rows, path).save(
        format="csv",
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_CSV_OPTIONS,
        **_WRITE_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with a header, matching columns to ``schema`` by position."""
    files.require_input(spark, path)
    reader = spark.read.options(
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        columnNameOfCorruptRecord=BAD_LINE,
    )
    return reader.csv(path, schema, **_CSV_OPTIONS)


def write_star(star: Star, folder: str) -> None:
    """Write each table to ``<folder>/<table name>``, overwriting only that table's previous export."""
    write_tasks = [
        partial(write_csv, star[table].select(table.columns), f"{folder}/{table.name}")
        for table in TABLES
    ]
    run_concurrently(star[FACT].sparkSession, write_tasks)


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read an export using the declared warehouse schemas."""
    return Star(lambda table: read_csv(spark, f"{folder}/{table.name}", table.ddl))


def read_unvalidated_star(spark: SparkSession, folder: str) -> Star:
    """Read an export as strings for validation on load. Each table may be a directory or a single ``<name>.csv``.

    ``line_no`` is a struct that sorts by file name, then by position in the file. ``bad_line`` holds the raw text of
    a corrupt record with too few or too many fields.
    """

    def read_table(table: Table) -> DataFrame:
        path = f"{folder}/{table.name}"
        string_schema = ", ".join(
            f"{name} string" for name in [*table.columns, BAD_LINE]
        )
        df = read_csv(
            spark, path if files.exists(spark, path) else f"{path}.csv", string_schema
        )
        line_no = struct(
            "_metadata.file_name", monotonically_increasing_id().alias("place")
        )
        return df.select(line_no.alias("line_no"), "*")

    return Star(read_table)
