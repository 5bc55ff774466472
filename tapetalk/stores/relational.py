"""JDBC tables with parallel, atomic batch loads.

Spark's JDBC writer commits each partition separately, so executors load a staging table instead.
A single transaction then inserts the staged rows into the target table and records the batch ID,
making each load atomic and idempotent. The SQL is compatible with PostgreSQL and Apache Derby.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, when

from tapetalk.functions.numbers import finite_or_null, is_finite
from tapetalk.stores.batches import BatchId
from tapetalk.stores.scratch import cached

GENERATED_ID = "id"

# Read credentials from environment variables to keep them out of process listings.
CREDENTIAL_VARIABLES = {"user": "TAPETALK_DB_USER", "password": "TAPETALK_DB_PASSWORD"}

_SQL_TYPES = {
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "date": "DATE",
    "string": "TEXT",
}
_MAX_DERBY_VARCHAR_LENGTH = 32_672
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection configuration. ``properties`` holds JDBC settings such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(cls, url: str, driver_class: str | None = None) -> Database:
        """Configure a database server connection, using any credentials set in the environment."""
        properties = {
            key: os.environ[name]
            for key, name in CREDENTIAL_VARIABLES.items()
            if name in os.environ
        }
        return cls(url, properties | ({"driver": driver_class} if driver_class else {}))

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> Database:
        """Configure an in-memory Derby database that lasts for the lifetime of a local session's JVM."""
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            # Without this, Derby leaves a log file in the working directory.
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        # Preallocate IDs in large blocks, since each allocation costs a transaction.
        system.setProperty("derby.language.sequence.preallocator", "100000")
        return cls(f"jdbc:derby:memory:{name};create=true", connections=4)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        jvm = spark._jvm
        if "driver" in self.properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield Connection(connection)
        finally:
            connection.close()


class Connection:
    """A JDBC connection wrapper for statements that do not transfer bulk data."""

    def __init__(self, connection):
        self._connection = connection

    @contextmanager
    def _prepared(self, sql: str, params: Sequence):
        statement = self._connection.prepareStatement(sql)
        try:
            for position, value in enumerate(params, start=1):
                statement.setObject(position, value)
            yield statement
        finally:
            statement.close()

    def execute(self, sql: str, *params) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, params) as statement:
            return statement.executeUpdate()

    def first_value(self, sql: str, *params) -> str | None:
        with self._prepared(sql, params) as statement:
            result = statement.executeQuery()
            return result.getString(1) if result.next() else None

    def create_if_absent(self, table: str, columns: Sequence[str]) -> None:
        try:
            self.first_value(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            self.execute(f"CREATE TABLE {table} ({', '.join(columns)})")

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None


class StagingMismatch(RuntimeError):
    """The staged row count differs from the batch's, for example because a task ran twice."""


@dataclass(frozen=True)
class RelationalTable:
    """An append-only table. Reads are partitioned by ``split_on``, either the generated ID or a date column."""

    database: Database
    name: str
    fields: Sequence[Field]
    split_on: str = GENERATED_ID

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", self.name, re.ASCII):
            raise ValueError(f"Not a plain table name: {self.name}")

    @property
    def _ledger(self) -> str:
        return f"{self.name}_batches"

    @property
    def _spelt_out(self) -> list[str]:
        """Nullable double columns that need a companion text column because Derby cannot store NaN or infinity."""
        nullable_doubles = [
            f.name for f in self.fields if f.data_type == "double" and not f.required
        ]
        return nullable_doubles if self.database.is_derby else []

    @property
    def _stored_fields(self) -> list[Field]:
        return [
            *self.fields,
            *(Field(f"{name}_text", "string") for name in self._spelt_out),
        ]

    def _definition(self, column: Field, for_staging: bool = False) -> str:
        sql_type = _SQL_TYPES[column.data_type]
        if column.max_length and not for_staging:
            # Derby measures length in UTF-16 code units, and a character can take up to two.
            sql_type = (
                f"VARCHAR({column.max_length * (2 if self.database.is_derby else 1)})"
            )
        elif column.data_type == "string" and self.database.is_derby:
            sql_type = "CLOB"
        constraint = " NOT NULL" if column.required and not for_staging else ""
        return f'"{column.name}" {sql_type}{constraint}'

    def create_if_absent(self, spark: SparkSession) -> None:
        columns = [self._definition(column) for column in self._stored_fields]
        if self.split_on == GENERATED_ID:
            columns.insert(
                0, f'"{GENERATED_ID}" BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY'
            )
        ledger_columns = [
            "writer VARCHAR(200) NOT NULL",
            "batch BIGINT NOT NULL",
            "PRIMARY KEY (writer, batch)",
        ]
        with self.database.connect(spark) as connection:
            connection.create_if_absent(self.name, columns)
            connection.create_if_absent(self._ledger, ledger_columns)

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch atomically, skipping it if already committed. Database errors propagate."""
        with self.database.connect(df.sparkSession) as connection:
            batch_exists_sql = (
                f"SELECT 1 FROM {self._ledger} WHERE writer = ? AND batch = ?"
            )
            if connection.first_value(batch_exists_sql, *batch_id):
                return
            with cached(df.select(*self._outgoing())) as df:
                expected_count = df.count()
                for attempts_left in reversed(range(_STAGING_ATTEMPTS)):
                    try:
                        return self._load(connection, df, expected_count, batch_id)
                    except StagingMismatch:
                        if not attempts_left:
                            raise

    def _storable(self, column: Field) -> Column:
        value = col(column.name).cast(column.data_type)
        if column.data_type == "string" and not self.database.is_derby:
            # PostgreSQL rejects NUL characters in text, which would fail the batch on every retry.
            return replace(value, lit("\0"), lit("\ufffd"))
        return value

    def _outgoing(self) -> list[Column]:
        columns = {column.name: self._storable(column) for column in self.fields}
        for name in self._spelt_out:
            columns[f"{name}_text"] = when(~is_finite(name), col(name).cast("string"))
            columns[name] = finite_or_null(name)
        return [column.alias(name) for name, column in columns.items()]

    def _load(
        self,
        connection: Connection,
        df: DataFrame,
        expected_count: int,
        batch_id: BatchId,
    ) -> None:
        staging_table = f"{self.name}_{uuid4().hex[:12]}"
        definitions = [
            self._definition(column, for_staging=True) for column in self._stored_fields
        ]
        connection.execute(f"CREATE TABLE {staging_table} ({', '.join(definitions)})")
        try:
            self._stage(df, staging_table)
            column_names = ", ".join(
                f'"{column.name}"' for column in self._stored_fields
            )
            select_list = ", ".join(map(self._staged_value, self._stored_fields))
            with connection.transaction():
                connection.execute(
                    f"INSERT INTO {self._ledger} VALUES (?, ?)", *batch_id
                )
                inserted_count = connection.execute(
                    f"INSERT INTO {self.name} ({column_names}) SELECT {select_list} FROM {staging_table}"
                )
                if inserted_count != expected_count:
                    raise StagingMismatch(
                        f"Staged {inserted_count} rows of a batch of {expected_count}."
                    )
        finally:
            connection.execute(f"DROP TABLE {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        options = {
            "numPartitions": str(self.database.connections),
            "batchsize": "10000",
        }
        df.write.jdbc(
            self.database.url,
            staging_table,
            "append",
            {**options, **self.database.properties},
        )

    def _staged_value(self, column: Field) -> str:
        if column.max_length and self.database.is_derby:
            return f'CAST("{column.name}" AS VARCHAR({_MAX_DERBY_VARCHAR_LENGTH}))'
        return f'"{column.name}"'

    def _cuts(self, spark: SparkSession) -> list[str]:
        """Return ``split_on`` partition boundaries, as SQL literals, that roughly balance rows across connections."""
        quantiles = [
            i / self.database.connections for i in range(1, self.database.connections)
        ]
        if self.split_on == GENERATED_ID:
            with self.database.connect(spark) as connection:
                min_id, max_id = (
                    int(
                        connection.first_value(
                            f'SELECT {aggregate}("{GENERATED_ID}") FROM {self.name}'
                        )
                        or 0
                    )
                    for aggregate in ("MIN", "MAX")
                )
            return [str(min_id + int((max_id - min_id) * q)) for q in quantiles]
        # One row per date, so the result is small enough to collect.
        subquery = f'(SELECT "{self.split_on}", COUNT(*) AS "rows" FROM {self.name} GROUP BY "{self.split_on}") days'
        counts_df = spark.read.jdbc(
            self.database.url, subquery, properties=dict(self.database.properties)
        )
        daily_counts = sorted(counts_df.dropna().collect())
        cumulative = list(accumulate(row_count for _, row_count in daily_counts))
        return [
            f"'{daily_counts[bisect_left(cumulative, q * cumulative[-1])][0]}'"
            for q in quantiles
            if daily_counts
        ]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table over parallel JDBC connections."""
        column = f'"{self.split_on}"'
        boundaries = list(dict.fromkeys(self._cuts(spark)))
        lower_bounds = ["1 = 1", *(f"{column} > {boundary}" for boundary in boundaries)]
        upper_bounds = [
            *(
                f"({column} <= {boundary} OR {column} IS NULL)"
                for boundary in boundaries
            ),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        options = {"fetchsize": "10000", **self.database.properties}
        df = spark.read.jdbc(
            self.database.url, self.name, predicates=predicates, properties=options
        )
        for name in self._spelt_out:
            non_finite_value = col(f"{name}_text").cast("double")
            df = df.withColumn(name, coalesce(name, non_finite_value)).drop(
                f"{name}_text"
            )
        return df
