"""Command-line entry point for running jobs with ``python -m hearthcast`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hearthcast.plans.jobs.direction import (
    Study,
    direction_forecast_job,
    national_forecast_job,
)
from hearthcast.plans.jobs.evaluation import evaluation_report_job
from hearthcast.plans.jobs.legacy import legacy_forecast_job
from hearthcast.plans.training.forecast import latest_forecast
from hearthcast.session import build_session
from hearthcast.settings import NATIONAL_REGION_NAME
from hearthcast.sources.csv_folder import FILE_NAMES
from hearthcast.sources.schemas import SourceError

JOBS = {
    "backtest": direction_forecast_job,
    "national": national_forecast_job,
    "legacy": legacy_forecast_job,
    "evaluate": evaluation_report_job,
    "forecast": latest_forecast,
}


def _parse_source_file_arg(text: str) -> tuple[str, str]:
    source, _, file_name = text.partition("=")
    if source not in FILE_NAMES or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected SOURCE=NAME for one of {list(FILE_NAMES)}"
        )
    return source, file_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthcast")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument("input_dir", help="folder of input tables or CSV files")
        subparser.add_argument("output_dir", help="folder for the reports")
    backtest = subparsers.choices["backtest"]
    national = subparsers.choices["national"]
    for subparser in (backtest, national):
        subparser.add_argument(
            "--point-in-time",
            dest="study",
            action="store_const",
            const=Study(point_in_time=True),
            default=Study(),
            help="use no figure or label from after a row's date",
        )
    national.add_argument(
        "--region-name", default=NATIONAL_REGION_NAME, help="the region to forecast"
    )
    national.add_argument(
        "--file",
        dest="file_names",
        metavar="SOURCE=NAME",
        type=_parse_source_file_arg,
        action="append",
        default=[],
        help="the file that holds a source, if it is not SOURCE.csv",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    if "file_names" in options:
        options["file_names"] = dict(options["file_names"])
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthcast").setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    spark = SparkSession.getActiveSession() or build_session()
    try:
        job(spark, options.pop("input_dir"), **options).show(truncate=False)
    except SourceError as error:
        raise SystemExit(f"hearthcast: {error}") from error


if __name__ == "__main__":
    main()
