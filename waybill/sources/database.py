"""Table storage in a SQL database that supports ``MERGE``, such as PostgreSQL 15 or later.

Executors write their rows in parallel to a staging table. One transaction then applies them to the
target and records the write's idempotency tag.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from waybill.schemas import SEQUENCE_COLUMNS, TableSpec
from waybill.sources.store import Store

log = logging.getLogger(__name__)

WRITE_LOG_TABLE = "waybill_writes"

# Not every database can index or compare unbounded text.
STRING_KEY_TYPE = "VARCHAR(1000)"

# Takes a table spec and a staging table name, and returns the SQL that applies the staged rows.
StatementBuilder = Callable[[TableSpec, str], list[str]]


class DatabaseStore(Store):
    """A JDBC-backed store that uses at most ``connections`` connections per read or write.

    Missing tables and sequence columns are created. The last column of a key must never be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        if not self._exists(WRITE_LOG_TABLE):
            columns = "table_name VARCHAR(128), tag VARCHAR(128), PRIMARY KEY (table_name, tag)"
            self._execute(f"CREATE TABLE {WRITE_LOG_TABLE} ({columns})")

    def has(self, spec: TableSpec) -> bool:
        return self._exists(spec.name)

    def read(self, spec: TableSpec) -> DataFrame:
        if not self.has(spec):
            return spec.empty(self.spark)
        options = {**self._properties, **self._read_ranges(spec)}
        return spec.conform(
            self.spark.read.jdbc(self._url, spec.name, properties=options)
        )

    def append(self, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> None:
        self._apply(spec, rows, _append_statements, tag)

    def upsert(self, spec: TableSpec, rows: DataFrame, tag: str | None = None) -> None:
        self._apply(spec, rows, _upsert_statements, tag)

    def replace(self, spec: TableSpec, rows: DataFrame) -> None:
        self._apply(spec, rows, _overwrite_statements, None)

    def _apply(
        self,
        spec: TableSpec,
        rows: DataFrame,
        build_statements: StatementBuilder,
        tag: str | None,
    ) -> None:
        tag_query = (
            f"SELECT tag FROM {WRITE_LOG_TABLE} WHERE table_name = ? AND tag = ?"
        )
        if tag and self._first_row(tag_query, spec.name, tag):
            return
        spec = spec.stored
        if not self.has(spec):
            self._create(spec)
        elif spec.sequenced:
            self._add_sequence_columns(spec)
        staging = f"{spec.name}_{uuid4().hex[:12]}"
        try:
            options = {**self._properties, "numPartitions": str(self._connections)}
            spec.conform(rows).write.jdbc(self._url, staging, properties=options)
            with self._transaction() as connection:
                for statement in build_statements(spec, staging):
                    _prepare_statement(connection, statement).execute()
                if tag:
                    insert_tag_sql = f"INSERT INTO {WRITE_LOG_TABLE} VALUES (?, ?)"
                    _prepare_statement(
                        connection, insert_tag_sql, spec.name, tag
                    ).execute()
            log.info("Wrote table %s", spec.name)
        finally:
            if self._exists(staging):
                self._execute(f"DROP TABLE {staging}")

    def _create(self, spec: TableSpec) -> None:
        writer = spec.empty(self.spark).write
        if types := [
            f"{name} {STRING_KEY_TYPE}"
            for name in spec.key
            if _is_string_key(spec, name)
        ]:
            writer = writer.option("createTableColumnTypes", ", ".join(types))
        writer.jdbc(self._url, spec.name, properties=self._properties)
        if spec.key:
            index = f"{spec.name}_key ON {spec.name} ({_format_column_list(spec.key)})"
            self._execute(f"CREATE INDEX {index}")

    def _add_sequence_columns(self, spec: TableSpec) -> None:
        existing = self.spark.read.jdbc(
            self._url, spec.name, properties=self._properties
        ).columns
        for name in SEQUENCE_COLUMNS.keys() - existing:
            self._execute(f'ALTER TABLE {spec.name} ADD COLUMN "{name}" BIGINT')

    def _read_ranges(self, spec: TableSpec) -> dict[str, str]:
        """Return JDBC options that partition a read on the first bigint or timestamp column."""
        range_types = ("bigint", "timestamp")
        column = next(
            (name for name, dtype in spec.columns.items() if dtype in range_types), None
        )
        if column is None:
            return {}
        lower, upper = self._first_row(
            f'SELECT MIN("{column}"), MAX("{column}") FROM {spec.name}'
        )
        if lower is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": str(self._connections),
        }

    def _exists(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def _execute(self, statement: str) -> None:
        with self._transaction() as connection:
            _prepare_statement(connection, statement).execute()

    def _first_row(self, query: str, *params: str) -> list[str | None]:
        with self._transaction() as connection:
            result_set = _prepare_statement(connection, query, *params).executeQuery()
            column_count = (
                result_set.getMetaData().getColumnCount() if result_set.next() else 0
            )
            return [result_set.getString(index + 1) for index in range(column_count)]

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(self._properties)
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        # Connect through Spark so that JDBC drivers added with --jars or --packages are found.
        options = jdbc.JDBCOptions(self._url, WRITE_LOG_TABLE, scala_properties)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _prepare_statement(connection, sql: str, *params: str):
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(params, start=1):
        statement.setString(index, value)
    return statement


def _is_string_key(spec: TableSpec, name: str) -> bool:
    return name in spec.key and spec.columns[name] == "string"


def _format_column_list(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _staging_expressions(spec: TableSpec) -> dict[str, str]:
    """Map each column to the SQL expression that reads it from the staging table ``s``."""
    return {
        name: (
            f'CAST(s."{name}" AS {STRING_KEY_TYPE})'
            if _is_string_key(spec, name)
            else f's."{name}"'
        )
        for name in spec.columns
    }


def _append_statements(spec: TableSpec, staging: str) -> list[str]:
    values = ", ".join(_staging_expressions(spec).values())
    return [
        f"INSERT INTO {spec.name} ({_format_column_list(spec.columns)}) SELECT {values} FROM {staging} s"
    ]


def _overwrite_statements(spec: TableSpec, staging: str) -> list[str]:
    return [f"DELETE FROM {spec.name}", *_append_statements(spec, staging)]


def _upsert_statements(spec: TableSpec, staging: str) -> list[str]:
    staged = _staging_expressions(spec)

    def build_key_condition(name: str) -> str:
        # Some databases ignore trailing spaces when they compare text.
        same_length = f' AND LENGTH(t."{name}") = LENGTH({staged[name]})'
        return f't."{name}" = {staged[name]}' + (
            same_length if _is_string_key(spec, name) else ""
        )

    *nullable_keys, last_key = spec.key
    conditions = [build_key_condition(last_key)] + [
        f'({build_key_condition(name)} OR t."{name}" IS NULL AND s."{name}" IS NULL)'
        for name in nullable_keys
    ]
    updates = {
        name: staged[name]
        for name in spec.columns
        if name not in (*spec.key, *spec.fixed)
    }
    if spec.sequenced:
        is_stale = 's."last_seq" < t."last_seq"'
        is_earlier = 's."first_seq" < t."first_seq"'
        for name in updates:
            updates[name] = (
                f'CASE WHEN {is_stale} THEN t."{name}" ELSE {staged[name]} END'
            )
        for name in (*spec.fixed, "first_seq"):
            updates[name] = (
                f'CASE WHEN {is_earlier} THEN {staged[name]} ELSE t."{name}" END'
            )
    assignments = ", ".join(f'"{name}" = {value}' for name, value in updates.items())
    return [
        f"""MERGE INTO {spec.name} t USING {staging} s ON {" AND ".join(conditions)}
            WHEN MATCHED THEN UPDATE SET {assignments}
            WHEN NOT MATCHED THEN
                INSERT ({_format_column_list(spec.columns)}) VALUES ({", ".join(staged.values())})"""
    ]
