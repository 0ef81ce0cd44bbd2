"""Run a corpus report and write it as Parquet: ``python -m walkshed.llm <report> --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from walkshed.llm.reports import REPORTS
from walkshed.session import get_session
from walkshed.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report selected by ``argv``, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        "walkshed.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="REPORT")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(name, help=report.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--source", required=True, help="source folder, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the report's rows"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
    args = parser.parse_args(argv)
    with scratch_scope():
        report_df = REPORTS[args.report](spark or get_session(args.master), args.source)
        report_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
