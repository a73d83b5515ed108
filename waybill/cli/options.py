"""Shared CLI options, argument parsers, and factories for stores and stream sources."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from inspect import Parameter, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.warehouses import BottleneckLimits
from waybill.schemas import SHIPMENT_MESSAGES, TableSpec
from waybill.sources.database import DatabaseStore
from waybill.sources.feeds import StreamSource, Folder, KafkaTopic
from waybill.sources.folders import FolderStore, open_existing_store
from waybill.sources.store import Store

JDBC_SCHEME = "jdbc:"
KAFKA_SCHEME = "kafka://"

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m``, ``24h`` or ``7d``."""
    if text[-1:] not in DURATION_UNITS:
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[text[-1]]: float(text[:-1])})


def json_file(path: str) -> dict[str, str]:
    """Load settings from a JSON file, which keeps secrets off the command line."""
    try:
        return json.loads(Path(path).read_text())
    except OSError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def whole_numbers(text: str) -> list[int]:
    return [int(part) for part in text.split(",")]


def bottleneck_limits(text: str) -> BottleneckLimits:
    """Parse three comma-separated thresholds: hours, delay rate and volume ratio."""
    return BottleneckLimits(*map(float, text.split(",")))


# Argument parsers by type annotation. Parameters of other types require the Python API.
OPTION_PARSERS = {
    int: int,
    float: float,
    str | None: str,
    date: date.fromisoformat,
    datetime: moment,
    datetime | None: moment,
    timedelta: duration,
    Sequence[int]: whole_numbers,
    BottleneckLimits: bottleneck_limits,
}


def add_keyword_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    """Expose a function's optional parameters as CLI options."""
    for parameter in _get_configurable_parameters(func):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=OPTION_PARSERS[parameter.annotation],
            default=parameter.default,
            help="default: %(default)s",
        )


def get_keyword_args(args: argparse.Namespace, func: Callable) -> dict:
    return {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_configurable_parameters(func)
    }


def _get_configurable_parameters(func: Callable) -> list[Parameter]:
    return [
        parameter
        for parameter in signature(func).parameters.values()
        if parameter.default is not Parameter.empty
        and parameter.annotation in OPTION_PARSERS
    ]


def get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def add_command(
    subparsers, name: str, handler: CommandHandler, summary: str = ""
) -> argparse.ArgumentParser:
    summary = summary or get_docstring_summary(handler)
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(run=handler)
    return parser


def add_table_options(parser: argparse.ArgumentParser, seed: bool = False) -> None:
    parser.add_argument(
        "--tables", required=True, help="the tables' folder, or a JDBC URL"
    )
    parser.add_argument(
        "--database-properties",
        type=json_file,
        metavar="FILE",
        help="a JSON object of JDBC properties, such as user and password",
    )
    parser.set_defaults(seed=None)
    if seed:
        parser.add_argument(
            "--seed", help="a folder of tables to start from, which is only read"
        )


def add_feed_options(parser: argparse.ArgumentParser, flag: str) -> None:
    parser.add_argument(
        flag,
        required=True,
        help=f"a folder of Parquet files, or {KAFKA_SCHEME}SERVERS/TOPIC",
    )
    parser.add_argument(
        "--topic-properties",
        type=json_file,
        default={},
        metavar="FILE",
        help="a JSON object of Kafka client settings",
    )


def add_as_of_option(parser: argparse.ArgumentParser, flag: str = "--as-of") -> None:
    parser.add_argument(
        flag, type=moment, default=datetime.now(UTC), help="default: now"
    )


def open_store(
    spark: SparkSession,
    location: str,
    args: argparse.Namespace,
    must_exist: bool = False,
) -> Store:
    if not location.startswith(JDBC_SCHEME):
        if must_exist and not args.seed:
            return open_existing_store(spark, location)
        return FolderStore(spark, location, args.seed)
    if args.seed:
        raise argparse.ArgumentError(None, "--seed needs a folder of tables")
    return DatabaseStore(spark, location, args.database_properties)


def open_feed(
    location: str,
    spec: TableSpec = SHIPMENT_MESSAGES,
    batch_limit: int | None = None,
    **topic_options,
) -> StreamSource:
    if not location.startswith(KAFKA_SCHEME):
        return Folder(location, spec, batch_limit)
    servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and topic):
        raise argparse.ArgumentError(
            None, f"expected {KAFKA_SCHEME}SERVERS/TOPIC: {location}"
        )
    return KafkaTopic(servers, topic, messages_per_batch=batch_limit, **topic_options)
