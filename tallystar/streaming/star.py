"""Incrementally maintain the star schema, or a subset of its tables, so that it matches a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallystar.etl import cleaning, dimensions
from tallystar.etl.facts import build_fact_table
from tallystar.schema import (
    CALENDAR,
    CUSTOMER,
    ENTITY_DIMENSIONS,
    FACT,
    PARSE_ERROR,
    TABLES,
    Table,
)
from tallystar.session import run_concurrently
from tallystar.star import Star
from tallystar.streaming.ledger import DeliveryJob, BatchChanges
from tallystar.streaming.upkeep import append, recompute_affected_groups


class StarMerge(DeliveryJob):
    """Appends new sales to the fact table, upserts the affected dimension rows and extends the date dimension.

    Facts include the ``arrival_no`` of their source row (null for rows from the extract), and entity dimensions include
    ``sales_seen``. Rejected rows go to the ``quarantine`` table. ``tables`` limits the job to a subset of the schema.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[Table] = TABLES
    ):
        self._entities = [table for table in tables if table in ENTITY_DIMENSIONS]
        attribute_columns = {
            name
            for table in self._entities
            for name in dimensions.attribute_source_columns(table)
        }
        super().__init__(
            spark,
            folder,
            ["line_no", "source", PARSE_ERROR, *sorted(attribute_columns)],
        )
        self.quarantine = self.table("quarantine")
        self._votes = self.table("votes", partition_by="dimension", sort_by="member_id")
        self._stored = {
            t: (
                self.table(t.name, t.key)
                if t in ENTITY_DIMENSIONS
                else self.table(t.name)
            )
            for t in tables
        }

    def star(self) -> Star:
        return Star(lambda table: self._stored[table].read())

    def update(self, changes: BatchChanges) -> None:
        steps = [self._update_quarantine]
        if FACT in self._stored:
            steps.append(self._update_facts)
        if self._entities:
            steps.append(self._update_entities)
        if CALENDAR in self._stored:
            steps.append(self._update_calendar)
        run_concurrently(self.spark, [partial(step, changes) for step in steps])

    def _update_quarantine(self, changes: BatchChanges) -> None:
        append(
            self.quarantine, changes, cleaning.rejects, "sale_id", "line_no", "reason"
        )

    def _update_facts(self, changes: BatchChanges) -> None:
        append(
            self._stored[FACT],
            changes,
            lambda df: build_fact_table(cleaning.sales(df), "arrival_no"),
            "sale_id",
        )

    def _update_entities(self, changes: BatchChanges) -> None:
        def upsert_dimension(table: Table) -> None:
            def select_most_frequent_values(counts_df: DataFrame) -> DataFrame:
                return dimensions.elect(
                    dimensions.merge_value_counts(counts_df).where("votes > 0"), table
                )

            group_keys = {
                "dimension": lit(dimensions.dimension_label(table)),
                "member_id": col(table.key),
            }
            recompute_affected_groups(
                self._stored[table],
                changes,
                self._votes,
                group_keys,
                select_most_frequent_values,
            )

        count_deltas_df = dimensions.count_attribute_values(
            changes.sales, self._entities
        )
        if changes.retracted is not None:
            retracted_counts_df = dimensions.count_attribute_values(
                changes.retracted_sales, self._entities
            )
            count_deltas_df = count_deltas_df.union(
                retracted_counts_df.withColumn("votes", -col("votes"))
            )
        self._votes.write(changes.batch, count_deltas_df)
        run_concurrently(
            self.spark, [partial(upsert_dimension, table) for table in self._entities]
        )

    def _update_calendar(self, changes: BatchChanges) -> None:
        date_table = self._stored[CALENDAR]
        if changes.is_first:
            date_table.write(
                changes.batch, dimensions.build_date_dimension(changes.sales)
            )
            return
        existing_df = date_table.read(before=changes.batch)
        if changes.retracted is None:
            dates_df = dimensions.build_date_dimension(
                changes.sales.select("sale_date").union(existing_df.select("date"))
            )
            deletes_df = None
        else:
            dates_df = dimensions.build_date_dimension(changes.all_sales)
            deletes_df = existing_df.select("date_id").join(
                dates_df, "date_id", "left_anti"
            )
        date_table.write(
            changes.batch,
            dates_df.join(existing_df, "date_id", "left_anti"),
            deletes_df,
        )


class FactIngest(StarMerge):
    """Loads incoming sales into the fact table exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, [FACT])

    def result(self) -> DataFrame:
        return self.star()[FACT].drop("arrival_no")


class CustomerDimension(StarMerge):
    """Maintains the customer dimension, updating each attribute to its most frequent value."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, [CUSTOMER])

    def result(self) -> DataFrame:
        return self.star()[CUSTOMER]
