"""Build the SCD Type 2 history of the customer dimension, preserving values that a rebuild overwrites."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallystar.etl import cleaning, facts, history
from tallystar.etl.dimensions import attribute_source_columns
from tallystar.functions.ratios import money_sum
from tallystar.schema import CUSTOMER, FACT
from tallystar.session import run_concurrently
from tallystar.sources.outputs import write_table
from tallystar.sources.scratch import working_tables


def write_customer_history(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write all customer versions, and each fact with the ``customer_version`` in effect on its sale date.

    Returns the versions with their transaction counts and revenue.
    """
    spark = raw_df.sparkSession
    with working_tables(spark) as materialize:
        sales = materialize(
            cleaning.clean(raw_df).select(
                *facts.INPUT_COLUMNS, *attribute_source_columns(CUSTOMER)
            )
        )
        daily_versions = materialize(history.build_daily_versions(sales, CUSTOMER))
        # Force sort-merge joins: both version tables compress so well in Parquet that Spark would broadcast millions of rows.
        version_lookup = daily_versions.selectExpr(
            "customer_id", "sale_date", "version AS customer_version"
        ).hint("merge")
        tables = {
            "dim_customer_history": history.versions(daily_versions, CUSTOMER),
            FACT.name: facts.build_fact_table(
                sales.join(version_lookup, ["customer_id", "sale_date"]),
                "customer_version",
            ),
        }
        versions, fact_df = run_concurrently(
            spark,
            [partial(write_table, tables[name], output_dir, name) for name in tables],
        )
    totals = fact_df.groupBy(
        "customer_id", col("customer_version").alias("version")
    ).agg(count("*").alias("transactions"), money_sum("net_revenue").alias("revenue"))
    return versions.hint("merge").join(totals, ["customer_id", "version"])
