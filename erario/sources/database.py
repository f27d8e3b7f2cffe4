"""JDBC source and sink for relational databases."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from erario.operators.constraints import Constraints
from erario.scratch import create_scratch_folder
from erario.session import runs_in_one_process

# Every session setting with this prefix is a JDBC option: url, user, password, numPartitions...
SETTINGS_PREFIX = "spark.erario.jdbc."

_DEFAULTS = {"batchsize": "50000", "fetchsize": "50000", "numPartitions": "8"}

# Spark-to-SQL type mappings where the names differ, followed by dialect-specific overrides.
_STANDARD_TYPES = {"double": "double precision", "string": "varchar"}
_DIALECT_TYPES = {"sqlserver": {"boolean": "bit", "string": "nvarchar"}}
_DERBY_MAX_VARCHAR_LENGTH = 32_672
_JAVA_STRING_CLASS = "java.lang.String"


class ColumnDefinition(NamedTuple):
    """Column metadata from the database. ``width`` is set only for string columns."""

    column_name: str
    in_key: bool
    width: int | None
    is_nullable: bool


@dataclass(frozen=True)
class Database:
    """JDBC client for one database. The ``numPartitions`` option caps concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a client for ``url``, defaulting to the URL in the session config.

        If neither is set, local mode uses an embedded Derby database in a scratch directory.
        """
        options = _DEFAULTS | {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(
            spark, options | {"url": url or options.get("url") or _embedded_url(spark)}
        )

    @contextmanager
    def loaded(self, rows: DataFrame) -> Iterator[str]:
        """Batch-insert ``rows`` into a new staging table, yield its name and drop it on exit."""
        staging_table = f"load_{uuid.uuid4().hex[:20]}"
        rows.limit(0).write.save(format="jdbc", **self.options, dbtable=staging_table)
        try:
            rows.write.save(
                format="jdbc", mode="append", **self.options, dbtable=staging_table
            )
            yield staging_table
        finally:
            with self._transaction() as connection:
                connection.createStatement().execute(f"DROP TABLE {staging_table}")

    def create_table(
        self, table: str, like: DataFrame, constraints: Constraints
    ) -> None:
        """Create a table with the schema of ``like`` and the given constraints, unless it exists."""
        type_mapping = _STANDARD_TYPES | _DIALECT_TYPES.get(self._product(), {})
        not_null_cols = {*constraints.key, *constraints.not_null}
        with self._transaction() as connection:
            if (
                connection.getMetaData()
                .getTables(*_resolve_table_identifier(connection, table), None)
                .next()
            ):
                return
            clauses = [
                f"{quoted} {type_mapping.get(dtype, dtype)}"
                + (f"({constraints.widths[name]})" if dtype == "string" else "")
                + (" NOT NULL" if name in not_null_cols else "")
                for quoted, (name, dtype) in zip(
                    _quote_identifiers(connection, like.columns), like.dtypes
                )
            ]
            if constraints.key:
                clauses.append(
                    f"PRIMARY KEY ({', '.join(_quote_identifiers(connection, constraints.key))})"
                )
            connection.createStatement().execute(
                f"CREATE TABLE {table} ({', '.join(clauses)})"
            )

    def replace_rows(self, table: str, staging_table: str, like: DataFrame) -> None:
        """Atomically overwrite ``table`` from a staging table, rolling back if any row fails."""
        with self._transaction() as connection:
            quoted_cols = select_exprs = _quote_identifiers(connection, like.columns)
            if self._product() == "derby":
                # Spark writes strings as CLOBs, which Derby converts only with an explicit cast.
                select_exprs = [
                    (
                        f"CAST({name} AS varchar({_DERBY_MAX_VARCHAR_LENGTH}))"
                        if dtype == "string"
                        else name
                    )
                    for name, (_, dtype) in zip(quoted_cols, like.dtypes)
                ]
            statement = connection.createStatement()
            statement.execute(f"DELETE FROM {table}")
            statement.execute(
                f"INSERT INTO {table} ({', '.join(quoted_cols)}) SELECT {', '.join(select_exprs)} FROM {staging_table}"
            )

    def read(self, table: str, **options: object) -> DataFrame:
        """Read a table. ``options`` are extra Spark JDBC options, e.g. for partitioned reads."""
        return self.spark.read.load(
            format="jdbc", **self.options, **options, dbtable=table
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT count(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def definitions(self, table: str) -> list[ColumnDefinition]:
        """Return a table's column definitions from the database metadata."""
        with self._transaction() as connection:
            key_result = connection.getMetaData().getPrimaryKeys(
                *_resolve_table_identifier(connection, table)
            )
            key_cols = {
                key_result.getString("COLUMN_NAME")
                for _ in iter(key_result.next, False)
            }
            schema_query = f"SELECT * FROM {table} WHERE 1 = 0"
            metadata = (
                connection.createStatement().executeQuery(schema_query).getMetaData()
            )
            return [
                ColumnDefinition(
                    metadata.getColumnName(i),
                    metadata.getColumnName(i) in key_cols,
                    (
                        metadata.getPrecision(i)
                        if metadata.getColumnClassName(i) == _JAVA_STRING_CLASS
                        else None
                    ),
                    bool(metadata.isNullable(i)),
                )
                for i in range(1, metadata.getColumnCount() + 1)
            ]

    def _product(self) -> str:
        return self.options["url"].split(":")[1]

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a driver-side connection and commit on success. Not used to transfer row data."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connect = java.sql.DriverManager.getConnection
        with closing(connect(self.options["url"], properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()


def _quote_identifiers(connection: JavaObject, names: Sequence[str]) -> list[str]:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return [f"{quote}{name}{quote}" for name in names]


def _resolve_table_identifier(
    connection: JavaObject, table: str
) -> tuple[str | None, str | None, str]:
    """Resolve an unquoted table name to the (catalog, schema, name) stored in the database."""
    name = (
        table.upper()
        if connection.getMetaData().storesUpperCaseIdentifiers()
        else table
    )
    return connection.getCatalog(), connection.getSchema(), name


def _embedded_url(spark: SparkSession) -> str:
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    scratch_dir = urlparse(create_scratch_folder(spark)).path
    # Derby would otherwise write its log to the working directory.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{scratch_dir}/derby.log")
    return f"jdbc:derby:{scratch_dir}/database;create=true"
