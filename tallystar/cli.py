"""Run the sales jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar.catalog import QUERIES
from tallystar.errors import DataQualityError
from tallystar.functions.dates import GRAINS
from tallystar.plans import branch_files, history, load, rebuild, reports, upsert
from tallystar.reporting.measures import MEASURES
from tallystar.reporting.slices import evaluate
from tallystar.session import build_session
from tallystar.sources import raw_csv, star_csv
from tallystar.sources.warehouse import Warehouse
from tallystar.star import ATTRIBUTES
from tallystar.streaming.quality import DeliveryQuality
from tallystar.streaming.star import CustomerDimension, FactIngest, StarMerge
from tallystar.streaming.totals import CustomerMetrics, DailyClose, MonthlyKpis

MAX_DISPLAY_ROWS = 50

INCREMENTAL_JOBS = {
    "star": StarMerge,
    "facts": FactIngest,
    "customers": CustomerDimension,
    "monthly-kpis": MonthlyKpis,
    "customer-metrics": CustomerMetrics,
    "daily-close": DailyClose,
}


def _read_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    return rebuild.read_extract(spark, args.extract, args.format, args.date_format)


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a raw extract, build the star schema and export it as six CSV tables."""
    return rebuild.rebuild_star(_read_extract(spark, args), args.export, args.strict)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Accept or reject each raw CSV file in a folder as a whole, and write facts from the accepted files."""
    return branch_files.ingest_files_strict(
        raw_csv.read_lines(spark, args.files), args.output
    )


def _ingest_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a folder of raw CSV files as facts, and report record counts by outcome."""
    outcomes = branch_files.ingest_records(
        raw_csv.read_lines(spark, args.files), args.output, args.strict
    )
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def _write_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the customer history (SCD Type 2), and the facts with the version effective on their date."""
    return history.write_customer_history(_read_extract(spark, args), args.output)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Recreate the warehouse from a CSV export."""
    export = star_csv.read_unvalidated_star(spark, args.export)
    load.load_warehouse(
        export, Warehouse(spark, args.warehouse, args.database), args.strict
    )


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline on a raw extract: export, load, create views and report the monthly trend."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    return load.extract_to_warehouse(
        _read_extract(spark, args), args.export, warehouse, args.strict
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a CSV export into the warehouse, and refresh the materialized monthly summary."""
    upsert.merge_export(
        Warehouse(spark, args.warehouse, args.database),
        star_csv.read_unvalidated_star(spark, args.export),
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse as six CSV tables."""
    star_csv.write_star(Warehouse(spark, args.warehouse).star(), args.export)


def _write_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the six standard reports."""
    report_pack = reports.write_report_pack(
        Warehouse(spark, args.warehouse).star(), args.output
    )
    return report_pack.orderBy("report", "position")


def _write_report_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the tables for the three report pages directly from a raw extract."""
    return reports.refresh_report(
        _read_extract(spark, args), args.output, args.strict
    ).orderBy("year")


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement against the warehouse's tables and views."""
    load.publish(Warehouse(spark, args.warehouse, args.database))
    spark.catalog.setCurrentDatabase(args.database)
    return spark.sql(args.statement)


def _evaluate_measures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate measures grouped by the given attributes and time grains."""
    filters = {attribute: values for attribute, *values in args.where}
    return evaluate(
        Warehouse(spark, args.warehouse).star(),
        args.measures,
        args.by,
        args.grains,
        filters,
    )


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the warehouse's facts by sale, day, month, entity key or any other attribute."""
    return (
        Warehouse(spark, args.warehouse)
        .star()
        .facts(where={args.attribute: args.values})
    )


def _run_incremental_jobs(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update stored tables from Parquet deliveries in a landing folder."""
    job = INCREMENTAL_JOBS[args.job](spark, args.output)
    if args.extract:
        job.seed(_read_extract(spark, args))
    job.follow(args.landing, args.interval).awaitTermination()


def _monitor_quality(spark: SparkSession, args: Namespace) -> None:
    """Count invalid rows per delivery in a landing folder."""
    DeliveryQuality(spark, args.output).follow(
        args.landing, args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a dataset folder."""
    return QUERIES[args.name](spark, args.dataset)


_ARGUMENTS = {
    "extract": {"help": "file or folder of the raw extract"},
    "files": {"help": "folder of raw CSV files"},
    "export": {"help": "folder of the six CSV tables"},
    "warehouse": {"help": "folder of the warehouse"},
    "output": {"help": "folder for the job's tables"},
    "landing": {"help": "folder in which deliveries arrive"},
    "dataset": {"help": "folder of <table>.parquet inputs"},
    "statement": {"help": "Spark SQL text"},
    "job": {"choices": list(INCREMENTAL_JOBS)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the list command",
    },
    "measures": {
        "nargs": "+",
        "choices": list(MEASURES),
        "metavar": "measure",
        "help": "%(choices)s",
    },
    "attribute": {
        "choices": list(ATTRIBUTES),
        "metavar": "attribute",
        "help": "%(choices)s",
    },
    "values": {"nargs": "+", "metavar": "value"},
    "--by": {
        "nargs": "+",
        "default": [],
        "choices": list(ATTRIBUTES),
        "metavar": "ATTRIBUTE",
        "help": "%(choices)s",
    },
    "--grains": {"nargs": "+", "default": [], "choices": GRAINS},
    "--where": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("ATTRIBUTE", "VALUE"),
    },
    "--format": {
        "choices": rebuild.EXTRACT_FORMATS,
        "default": "csv",
        "help": "of the extract (default: csv)",
    },
    "--date-format": {
        "metavar": "PATTERN",
        "help": "of the extract's dates if they are not ISO, such as dd/MM/yyyy",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on a bad row instead of quarantining it",
    },
    "--database": {
        "default": "sales",
        "help": "where SQL finds the tables and views (default: sales)",
    },
    "--extract": {"help": "raw extract that holds the history"},
    "--interval": {
        "help": 'keep running, and look for new files this often, such as "10 minutes"'
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet folder instead of showing its top",
    },
}

_COMMANDS = {
    "rebuild": (_rebuild, "extract export --format --date-format --strict"),
    "ingest": (_ingest, "files output"),
    "ingest-records": (_ingest_records, "files output --strict"),
    "history": (_write_history, "extract output --format --date-format"),
    "load": (_load, "export warehouse --database --strict"),
    "run-all": (
        _run_all,
        "extract export warehouse --format --date-format --database --strict",
    ),
    "merge": (_merge, "export warehouse --database"),
    "export": (_export, "warehouse export"),
    "reports": (_write_reports, "warehouse output"),
    "pages": (_write_report_pages, "extract output --format --date-format --strict"),
    "sql": (_run_sql, "warehouse statement --database --save"),
    "measure": (_evaluate_measures, "warehouse measures --by --grains --where --save"),
    "lookup": (_lookup, "warehouse attribute values --save"),
    "follow": (
        _run_incremental_jobs,
        "job landing output --extract --format --date-format --interval",
    ),
    "watch": (_monitor_quality, "landing output --interval"),
    "query": (_run_query, "name dataset --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a path is unusable or an enforced data quality check fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (DataQualityError, FileNotFoundError, FileExistsError) as error:
        print(f"tallystar: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
