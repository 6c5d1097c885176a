"""Warehouse storage: six plain Parquet tables, with the fact table partitioned by month and sorted by date."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallystar.schema import ENTITY_DIMENSIONS, FACT, MONTH_COLUMN, TABLES, Table
from tallystar.sources import files
from tallystar.sources.outputs import overwrite_writer
from tallystar.star import Star

BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    **{
        f"parquet.bloom.filter.enabled#{table.key}": "true"
        for table in (FACT, *ENTITY_DIMENSIONS)
    },
}
"""Write options that enable Bloom filters, so lookups by sale or entity key can skip non-matching row groups."""

Months = Collection[int] | None
"""Months in yyyymm format; ``None`` means the whole table."""

_WHOLE_TABLE = "all"


def month_from_date_id(date_id: str = "date_id") -> Column:
    return expr(f"int({date_id} DIV 100)")


def filter_by_months(rows: DataFrame, months: Months) -> DataFrame:
    return rows if months is None else rows.where(col(MONTH_COLUMN).isin(list(months)))


def write_months(rows: DataFrame, path: str, months: Months) -> None:
    """Overwrite the given month partitions with ``rows``, leaving all other partitions untouched."""
    mode = "static" if months is None else "dynamic"
    overwrite_writer(rows, path).partitionBy(MONTH_COLUMN).save(
        partitionOverwriteMode=mode, **BLOOM_FILTER_OPTIONS
    )
    if months:
        # Dynamic partition overwrite skips months that no longer have any rows, so clear those explicitly.
        written_months = {
            row[MONTH_COLUMN] for row in rows.select(MONTH_COLUMN).distinct().collect()
        }
        for month in set(months) - written_months:
            rows.drop(MONTH_COLUMN).limit(0).write.mode("overwrite").parquet(
                f"{path}/{MONTH_COLUMN}={month}"
            )


def _rebalance_by_month(facts: DataFrame) -> DataFrame:
    """Rebalance and sort facts for writing. Rebalancing splits skewed months across tasks and coalesces small ones."""
    return (
        facts.withColumn(MONTH_COLUMN, month_from_date_id())
        .hint("rebalance", MONTH_COLUMN)
        .sortWithinPartitions(MONTH_COLUMN, "date_id")
    )


class Warehouse:
    """Manages the tables under ``folder``. With a ``database``, they can also be registered in the SQL catalog.

    Every table change is logged under ``_changes``. The log is used to recover interrupted writes on restart and to
    find stale months in stored summaries. Only one job may write to a table at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = folder
        self.database = database

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def sql_name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    @staticmethod
    def _ddl(table: Table) -> str:
        return f"{table.ddl}, {MONTH_COLUMN} int" if table == FACT else table.ddl

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(self._ddl(table)).parquet(self.path(table))

    def star(self) -> Star:
        return Star(self.read)

    def _location(self, name: str) -> str:
        return (
            "LOCATION '"
            + files.qualify_path(self.spark, f"{self.folder}/{name}").replace(
                "'", r"\'"
            )
            + "'"
        )

    def register(self) -> None:
        """Register the six tables in the database as typed external tables over the existing files."""
        self.unregister()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {self._location('_database')}"
        )
        for table in TABLES:
            storage_clause = (
                f"USING parquet PARTITIONED BY ({MONTH_COLUMN})"
                if table == FACT
                else "USING parquet"
            )
            name = self.sql_name(table)
            columns = self._ddl(table)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) {storage_clause} {self._location(table.name)}"
            )
        self._refresh(FACT)

    def unregister(self) -> None:
        """Drop the six tables from the database. They are external, so no files are deleted."""
        for name in filter(self.spark.catalog.tableExists, map(self.sql_name, TABLES)):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{name} was not created by tallystar and will not be dropped"
                )
            self.spark.sql(f"DROP TABLE {name}")

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a whole table. ``rows`` must not be derived from that table."""
        self._note_change(table, None)
        self._write(table, _rebalance_by_month(rows) if table == FACT else rows, None)

    def rewrite(self, table: Table, rows: DataFrame, months: Months) -> DataFrame:
        """Overwrite the given month partitions, or the whole table, with rows derived from that table.

        Overwriting files is not atomic, so all rows are staged first. If the job fails after staging,
        ``recover`` completes the change. Return the staged rows, including any extra columns.
        """
        change_dir = self._note_change(table, months)
        output_df = _rebalance_by_month(rows) if table == FACT else rows
        output_df.write.parquet(f"{change_dir}/rows")
        files.write_marker(self.spark, f"{change_dir}/prepared")
        written_df = self._apply(table, change_dir)
        files.delete_on_exit(self.spark, f"{change_dir}/rows")
        return written_df

    def recover(self, table: Table) -> None:
        """Complete the table's last ``rewrite`` if it was interrupted."""
        for change_dir in self._changes(table)[-1:]:
            if files.exists(self.spark, f"{change_dir}/prepared") and not files.exists(
                self.spark, f"{change_dir}/applied"
            ):
                self._apply(table, change_dir)

    def change_count(self, table: Table) -> int:
        return len(self._changes(table))

    def changed_months(self, table: Table, since: int) -> Months:
        """Return the months written after the first ``since`` changes, or ``None`` after a full overwrite."""
        months_per_change = [
            self._months(change_dir) for change_dir in self._changes(table)[since:]
        ]
        return (
            None
            if None in months_per_change
            else {month for months in months_per_change for month in months}
        )

    def _changes(self, table: Table) -> list[str]:
        marker_paths = files.glob(
            self.spark, f"{self.folder}/_changes/{table.name}/*/months"
        )
        return [marker_path.removesuffix("/months") for marker_path in marker_paths]

    def _note_change(self, table: Table, months: Months) -> str:
        change_dir = (
            f"{self.folder}/_changes/{table.name}/{self.change_count(table) + 1:08d}"
        )
        text = _WHOLE_TABLE if months is None else " ".join(map(str, sorted(months)))
        files.write_marker(self.spark, f"{change_dir}/months", text)
        return change_dir

    def _months(self, change_dir: str) -> Months:
        text = files.read_marker(self.spark, f"{change_dir}/months")
        return None if text == _WHOLE_TABLE else [int(month) for month in text.split()]

    def _apply(self, table: Table, change_dir: str) -> DataFrame:
        staged_df = self.spark.read.parquet(f"{change_dir}/rows")
        self._write(table, staged_df, self._months(change_dir))
        files.write_marker(self.spark, f"{change_dir}/applied")
        return staged_df

    def _write(self, table: Table, rows: DataFrame, months: Months) -> None:
        if table == FACT:
            write_months(
                rows.selectExpr(*table.columns, MONTH_COLUMN), self.path(table), months
            )
        else:
            overwrite_writer(rows.selectExpr(*table.columns), self.path(table)).save()
        self._refresh(table)

    def _refresh(self, table: Table) -> None:
        if self.database and self.spark.catalog.tableExists(self.sql_name(table)):
            if table == FACT:
                self.spark.sql(f"REPAIR TABLE {self.sql_name(table)} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(self.sql_name(table))
