"""A copy of the fact table optimized for selective reads, using data skipping in place of database indexes.

The table is partitioned by year, each file covers a narrow date range, and every file has a Bloom filter for each
entity key. A lookup therefore prunes other years' partitions and skips the row groups of other dates and keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystar.operators.joins import join_lookup_tables
from tallystar.schema import CALENDAR, FACT
from tallystar.sources.outputs import overwrite_writer
from tallystar.sources.warehouse import BLOOM_FILTER_OPTIONS
from tallystar.star import ATTRIBUTES, Filters, Star, apply_filters


def store_facts(star: Star, path: str) -> None:
    """Overwrite the table at ``path`` with all facts, partitioned by year (null if no calendar row matches)."""
    years = star[CALENDAR].select("date_id", "year")
    # sale_id is the last sort key so that a skewed date is still split into evenly sized range partitions.
    sort_columns = ["year", "date_id", "sale_id"]
    facts = join_lookup_tables(
        star[FACT].selectExpr(*FACT.columns),
        {"date_id": years},
        spread_by="sale_id",
        how="left",
    )
    sorted_df = (
        facts.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(*FACT.columns, "year")
    )
    overwrite_writer(sorted_df, path).partitionBy("year").save(**BLOOM_FILTER_OPTIONS)


def find_facts(path: str, calendar: DataFrame, filters: Filters) -> DataFrame:
    """Return the stored facts, with year and date, that match filters on calendar attributes and fact columns.

    Calendar filters are resolved first so that literal year and date bounds can be pushed down to the scan.
    """
    calendar_filters = {
        name: condition
        for name, condition in filters.items()
        if ATTRIBUTES[name] == CALENDAR
    }
    fact_filters = {
        name: condition
        for name, condition in filters.items()
        if name not in calendar_filters
    }
    dates = apply_filters(calendar, calendar_filters)
    bounds = dates.selectExpr(
        "min(year)", "max(year)", "min(date_id)", "max(date_id)"
    ).first()
    facts = calendar.sparkSession.read.schema(f"{FACT.ddl}, year smallint").parquet(
        path
    )
    pruned_df = facts.where(
        col("year").between(*bounds[:2]) & col("date_id").between(*bounds[2:])
    )
    return join_lookup_tables(
        apply_filters(pruned_df, fact_filters),
        {"date_id": dates.select("date_id", "date")},
        spread_by="sale_id",
    )
