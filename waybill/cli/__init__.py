"""The ``waybill`` CLI: runs jobs and named queries from a scheduler or a terminal."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import waybill
from waybill.cli import jobs, queries, streams
from waybill.runtime.session import build_session

MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=waybill.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, jobs, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(waybill.__name__).setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
    except (argparse.ArgumentError, FileNotFoundError) as exc:
        parser.error(str(exc))
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
