"""Helpers for building small test tables and comparing results."""

import importlib
import importlib.util
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.plans import QUERIES
from waybill.schemas import TableSpec

NOW = datetime(2025, 3, 15, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``NOW``."""
    return NOW + timedelta(**offset)


def event(seq: int, shipment_id: str | None = "A", **overrides) -> dict:
    """Build a valid, on-time event, received ``seq`` seconds after ``NOW`` by default."""
    received_at = overrides.get("received_at", at(seconds=seq))
    return {
        "ingest_seq": seq,
        "shipment_id": shipment_id,
        "vehicle_id": "V1",
        "status": "in_transit",
        "event_timestamp": received_at,
        "received_at": received_at,
        **overrides,
    }


def make_raw_message(
    seq: int, payload: str | None, received_at: datetime | None = None
) -> dict:
    return {
        "message_seq": seq,
        "payload": payload,
        "received_at": received_at or at(seconds=seq),
    }


def message(
    seq: int, shipment_id: str | None = "A", received_at=None, **overrides
) -> dict:
    """Build a message that is valid by default, applying ``overrides`` to its JSON payload."""
    body = {
        "shipment_id": shipment_id,
        "vehicle_id": "V1",
        "status": "in_transit",
        **overrides,
    }
    return make_raw_message(
        seq, json.dumps(body, default=datetime.isoformat), received_at
    )


def make_arrow_table(spec: TableSpec, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``. Columns missing from a row are null."""
    decimal_columns = {
        name for name, dtype in spec.columns.items() if dtype.startswith("decimal")
    }

    def coerce_value(name: str, value):
        assert name in spec.columns, f"{spec.name} has no column {name}"
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    typed_rows = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows, to_arrow_schema(StructType.fromDDL(spec.ddl))
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_table(data_dir: Path, spec: TableSpec, rows: Sequence[Mapping]) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), data_dir / f"{spec.name}.parquet")


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to UTC and decimals to floats."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return float(value) if isinstance(value, Decimal) else value

    return [
        {name: normalize(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for several (all by default)."""
    tuples = _sorted_tuples(df.select(*columns) if columns else df)
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def _sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    def sort_key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    tuples = [tuple(row.values()) for row in collect_records(data)]
    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-12."""
    expected_columns = (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    assert actual.columns == expected_columns

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual_rows = _sorted_tuples(actual)
    expected_rows = _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            scan = f"read_parquet('{files}', hive_partitioning = false)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference DuckDB SQL for a named query, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
