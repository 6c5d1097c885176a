"""Write the standard reports and the report page tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallystar.operators.ranking import with_row_number
from tallystar.operators.reshape import union_all
from tallystar.plans.rebuild import build_star
from tallystar.reporting.pages import YOY_MEASURES, HEADLINE_MEASURES, PAGE_TABLES
from tallystar.reporting.standard import REPORTS
from tallystar.schema import CALENDAR, FACT
from tallystar.session import run_concurrently
from tallystar.sources.outputs import write_quarantine, write_table
from tallystar.sources.scratch import stage
from tallystar.star import Star


def write_report_pack(star: Star, output_path: str) -> DataFrame:
    """Write each standard report to ``<output_path>/<report>``, and return an index of all their rows.

    Files are written in report order. Read order is not guaranteed, so every row also includes its ``position``.
    """

    def write_report(name: str) -> DataFrame:
        report = REPORTS[name]
        report_df = write_table(
            with_row_number(report.rows(star), report.order).orderBy("position"),
            output_path,
            name,
        )
        label = col(report.label) if report.label else lit(None)
        return report_df.select(
            lit(name).alias("report"),
            "position",
            label.cast("string").alias("label"),
            "revenue",
        )

    return union_all(
        run_concurrently(
            star[FACT].sparkSession, [partial(write_report, name) for name in REPORTS]
        )
    )


def write_pages(star: Star, output_path: str) -> dict[str, DataFrame]:
    """Write each page table to ``<output_path>/<table>``, and return the written tables by name."""

    def write_page_table(name: str) -> DataFrame:
        return write_table(PAGE_TABLES[name](star), output_path, name)

    return dict(
        zip(
            PAGE_TABLES,
            run_concurrently(
                star[FACT].sparkSession,
                [partial(write_page_table, name) for name in PAGE_TABLES],
            ),
        )
    )


def refresh_report(
    raw_df: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Build and validate the star schema from an extract, write the page tables, and return yearly headline KPIs."""
    star, rejected_df = build_star(raw_df, strict)
    tasks = [
        partial(stage, star[FACT]),
        partial(write_quarantine, rejected_df, output_path, "raw"),
    ]
    facts_df, _ = run_concurrently(raw_df.sparkSession, tasks)
    cards_df = write_pages(star.replace(FACT, facts_df), output_path)[
        "overview_cards"
    ].where("grain = 'year'")
    yearly_df = cards_df.select(
        col("period").try_cast("smallint").alias("year"),
        *HEADLINE_MEASURES,
        *YOY_MEASURES,
    )
    return star[CALENDAR].select("year").distinct().join(yearly_df, "year", "left")
