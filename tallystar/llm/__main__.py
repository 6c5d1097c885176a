"""Run one corpus operator from the command line, and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallystar.llm import queries
from tallystar.session import build_session

JOBS = {
    "quality": queries.quality_verdicts,
    "language": queries.language_predictions,
    "toxicity": queries.toxicity_scores,
    "exact-duplicates": queries.exact_duplicates,
    "boilerplate": queries.documents_without_boilerplate,
    "near-duplicates": queries.near_duplicates,
    "model-scores": queries.language_model_scores,
    "mix": queries.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallystar.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument("dataset", help="folder of <table>.parquet inputs")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.dataset
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
