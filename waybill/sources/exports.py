"""CSV and JSON exports for users and downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join
from pyspark.sql.types import StructType

from waybill.functions.times import TIMESTAMP_FORMAT_OPTIONS
from waybill.runtime.files import list_directory

JSON_OPTIONS = {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace.
CSV_OPTIONS = {
    **TIMESTAMP_FORMAT_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _next_export_dir(spark: SparkSession, base_dir: str) -> str:
    """Return the next numbered path under ``base_dir``, so earlier exports are not overwritten."""
    export_numbers = [
        int(name) for name in list_directory(spark, base_dir) if name.isdecimal()
    ]
    return f"{base_dir}/{max(export_numbers, default=0) + 1:06d}"


def export_csv(df: DataFrame, base_dir: str) -> str:
    """Write CSV files with a header to a new directory under ``base_dir``, and return its path.

    Nulls and empty strings both become empty fields. Arrays are joined with semicolons.
    """
    array_exprs = {
        name: array_join(name, "; ") for name, dtype in df.dtypes if "array<" in dtype
    }
    path = _next_export_dir(df.sparkSession, base_dir)
    df.withColumns(array_exprs).write.options(**CSV_OPTIONS, emptyValue="").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)


def export_json(df: DataFrame, base_dir: str) -> str:
    """Write JSON Lines files to a new directory under ``base_dir``, and return its path."""
    path = _next_export_dir(df.sparkSession, base_dir)
    df.write.options(**JSON_OPTIONS).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**TIMESTAMP_FORMAT_OPTIONS, mode="FAILFAST")
        .json(path)
    )
