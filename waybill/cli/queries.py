"""Commands that run named queries and ad hoc SQL."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from waybill.catalog import register_all
from waybill.cli import options
from waybill.plans import QUERIES
from waybill.plans.base import Query
from waybill.sources.exports import export_csv, export_json


def add_commands(subparsers) -> None:
    query_parser = subparsers.add_parser("query", help="Run a named query.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name in sorted(QUERIES):
        _add_query_command(query_subparsers, name, QUERIES[name])

    sql_parser = options.add_command(subparsers, "sql", run_sql)
    sql_parser.add_argument("statement")
    options.add_table_options(sql_parser)
    options.add_as_of_option(sql_parser)
    _add_format_options(sql_parser)


def run_sql(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run Spark SQL over the tables, the dashboard views and the risk functions."""
    register_all(
        options.open_store(spark, args.tables, args, must_exist=True), args.as_of
    )
    return _output_result(spark.sql(args.statement), args)


def _add_query_command(subparsers, name: str, query: Query) -> None:
    def run(spark: SparkSession, args: Namespace) -> DataFrame | None:
        return _output_result(
            query(spark, args.tables, **options.get_keyword_args(args, query)), args
        )

    parser = options.add_command(
        subparsers, name, run, options.get_docstring_summary(query)
    )
    parser.add_argument("--tables", required=True, help="the tables' folder")
    options.add_keyword_options(parser, query)
    _add_format_options(parser)


def _add_format_options(parser: ArgumentParser) -> None:
    format_group = parser.add_mutually_exclusive_group()
    for fmt in ("csv", "json", "parquet"):
        format_group.add_argument(
            f"--{fmt}", metavar="FOLDER", help="write the result, not show it"
        )


def _output_result(rows: DataFrame, args: Namespace) -> DataFrame | None:
    """Write the rows and print the output path, or return them for display if no format is set."""
    if args.csv:
        print(export_csv(rows, args.csv))
    elif args.json:
        print(export_json(rows, args.json))
    elif args.parquet:
        rows.write.parquet(args.parquet)
        print(args.parquet)
    else:
        return rows
    return None
