"""JDBC load target for relational databases."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelsmith.sources.targets import (
    TableExistsError,
    Target,
    nested_from_json,
    nested_to_json,
)
from reelsmith.workspace import ScratchScope

PARTS_TABLE = "loaded_parts"

_WRITE_DEFAULTS = {"batchsize": "10000", "numPartitions": "32"}


class JdbcTarget(Target):
    """Load target for a database with transactional DDL, such as PostgreSQL. Nested columns are stored as JSON.

    ``options`` are Spark's JDBC options, such as ``user``, ``password`` and ``numPartitions``.

    Spark commits each partition separately, so a failed job leaves partial data and a retried task can insert
    duplicates. Every write therefore loads a staging table and validates its row count. A single transaction
    then renames it to the target table, or copies its rows if the target already exists. Load in batches to
    limit the size of these transactions.
    """

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._options = {**_WRITE_DEFAULTS, **(options or {}), "url": url}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    def exists(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            result_set = metadata.getTables(None, connection.getSchema(), name, None)
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
            return False

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        df = (
            self._spark.read.format("jdbc")
            .options(**self._options, dbtable=table)
            .load()
        )
        return nested_from_json(df, schema) if schema else df

    def count(self, table: str) -> int:
        return (
            self._number(f"SELECT COUNT(*) FROM {table}") if self.exists(table) else 0
        )

    def create(self, table: str, df: DataFrame) -> int:
        if self.exists(table):
            raise TableExistsError(table)
        return self._load(table, df, is_new=True)

    def append(self, table: str, df: DataFrame) -> int:
        return self._load(table, df, is_new=not self.exists(table))

    def has_part(self, table: str, part: str) -> bool:
        query = f"SELECT COUNT(*) FROM {PARTS_TABLE} WHERE part_name = ?"
        return self.exists(PARTS_TABLE) and self._number(query, f"{table}/{part}") > 0

    def append_part(self, table: str, df: DataFrame, part: str) -> int:
        if not self.exists(PARTS_TABLE):
            with self._transaction() as connection:
                _prepare(
                    connection,
                    f"CREATE TABLE {PARTS_TABLE} (part_name VARCHAR(255) PRIMARY KEY)",
                ).execute()
        return self._load(table, df, is_new=not self.exists(table), part=part)

    def _load(
        self, table: str, df: DataFrame, is_new: bool, part: str | None = None
    ) -> int:
        columns = ", ".join(self._dialect.quoteIdentifier(name) for name in df.columns)
        with self._draft(df) as (staging_table, n_expected):
            n_staged = self.count(staging_table)
            if n_expected != n_staged:
                raise RuntimeError(
                    f"sent {n_expected} rows but the database holds {n_staged}; nothing was loaded"
                )
            with self._transaction() as connection:
                if part is not None:
                    _prepare(
                        connection,
                        f"INSERT INTO {PARTS_TABLE} VALUES (?)",
                        f"{table}/{part}",
                    ).execute()
                insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                _prepare(
                    connection,
                    (
                        self._renaming(connection, staging_table, table)
                        if is_new
                        else insert_sql
                    ),
                ).execute()
        return n_staged

    def _renaming(self, connection, old_name: str, new_name: str) -> str:
        """Return the dialect-specific SQL statement for renaming a table."""
        jvm = self._spark._jvm
        stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
        empty_namespace = self._spark.sparkContext._gateway.new_array(jvm.String, 0)
        make_identifier = jvm.org.apache.spark.sql.connector.catalog.Identifier.of
        names = (
            name.upper() if stores_uppercase else name for name in (old_name, new_name)
        )
        return self._dialect.renameTable(
            *[make_identifier(empty_namespace, name) for name in names]
        )

    @contextmanager
    def _draft(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Write ``df`` to a staging table, yield its name and the expected row count, and drop it on exit.

        Spark's JDBC writer reports no row count, so ``df`` is materialized once as Parquet and counted there.
        """
        staging_table = f"draft_{uuid.uuid4().hex}"
        try:
            with ScratchScope(self._spark) as scratch:
                materialized_df = scratch.table(nested_to_json(df))
                materialized_df.write.format("jdbc").options(
                    **self._options, dbtable=staging_table
                ).save()
                n_expected = materialized_df.count()
            yield staging_table, n_expected
        finally:
            if self.exists(staging_table):
                with self._transaction() as connection:
                    _prepare(connection, f"DROP TABLE {staging_table}").execute()

    def _number(self, sql: str, *parameters: str) -> int:
        with self._transaction() as connection:
            result_set = _prepare(connection, sql, *parameters).executeQuery()
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self._spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": PARTS_TABLE}
        )
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        connection = self._dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _prepare(connection, sql: str, *parameters: str):
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(parameters, start=1):
        statement.setString(position, value)
    return statement
