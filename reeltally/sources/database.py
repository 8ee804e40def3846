"""JDBC access to relational tables keyed by ``movie_id``.

Values are always bound as JDBC parameters. Statements are built only from validated identifiers.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import DataType, StringType, StructType

from reeltally.frames import conform_to_schema
from reeltally.storage.scratch import is_local_mode

SETTINGS_PREFIX = "spark.reeltally.database"
PASSWORD_ENV_VAR = "REELTALLY_DATABASE_PASSWORD"

# Sample one in this many ids to estimate the partition boundaries for parallel reads.
ID_SAMPLING = 101

# Derby reports that it dropped an in-memory database by raising this SQL state.
_SQLSTATE_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``column_names`` maps DataFrame columns to database columns."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    column_names: Mapping[str, str] = field(default_factory=dict)
    table_prefix: str = ""

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Build a client from the session settings under ``spark.reeltally.database``.

        These are ``url`` (unless given), ``user``, ``password``, ``connections`` and
        ``countColumn``. The password falls back to ``REELTALLY_DATABASE_PASSWORD``.
        """

        def get_setting(name: str, default: str | None = None) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", default)

        url = url or get_setting("url")
        if not url:
            raise ValueError(
                f"set {SETTINGS_PREFIX}.url to the database's JDBC address"
            )
        password = get_setting("password", os.environ.get(PASSWORD_ENV_VAR))
        credentials = {"user": get_setting("user"), "password": password}
        return cls(
            spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
            int(get_setting("connections", "8")),
            {"cnt": get_setting("countColumn", "cnt")},
        )

    def table(self, name: str) -> str:
        """Return the validated, prefixed physical name for a logical table name."""
        return _validate_identifier(self.table_prefix + _validate_identifier(name))

    def read(
        self, table: str, schema: StructType, id_table: str | None = None
    ) -> DataFrame:
        """Read a table partitioned by id range, optionally filtered to the ids in ``id_table``.

        Ids are unevenly distributed, so the partition boundaries are quantiles estimated from a
        sample of the ids. Filters and column pruning are pushed down to the database.
        """
        source = self.table(table)
        if id_table:
            source += (
                f" WHERE movie_id IN (SELECT movie_id FROM {self.table(id_table)})"
            )
        columns = ", ".join(f"{self._column(name)} AS {name}" for name in schema.names)
        df = self._query(
            f"SELECT {columns} FROM {source}", self._id_ranges(id_table or table)
        )
        return conform_to_schema(df, schema)

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table, write ``df`` to it from the executors, and index it on ``movie_id``."""
        self._create_empty(table, df.schema)
        self._fill(table, df)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[StagingTable]:
        """Write ``df`` from the executors to a new staging table that is dropped on exit."""
        name = f"staged_{uuid.uuid4().hex[:16]}"
        self._create_empty(name, df.schema)
        try:
            self._fill(name, df)
            yield StagingTable(
                self, name, [self._column(c) for c in df.columns if c != "movie_id"]
            )
        finally:
            with self.transaction() as execute:
                execute(f"DROP TABLE {self.table(name)}")

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., int]]:
        """Yield ``execute(statement, *parameters)``, which returns the number of rows matched.

        The transaction commits when the block exits, or rolls back if it raises.
        """
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)

        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:

            def execute(statement: str, *parameters: str | int) -> int:
                with closing(connection.prepareStatement(statement)) as prepared:
                    for position, value in enumerate(parameters, start=1):
                        prepared.setObject(position, value)
                    return prepared.executeUpdate()

            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _query(self, statement: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {**self.credentials, "fetchsize": "10000"}
        df = self.spark.read.jdbc(
            self.url,
            f"({statement}) chosen",
            predicates=predicates,
            properties=properties,
        )
        return df.toDF(*[name.lower() for name in df.columns])

    def _id_ranges(self, table: str) -> list[str]:
        sample_query = f"SELECT movie_id FROM {self.table(table)} WHERE MOD(movie_id, {ID_SAMPLING:d}) = 0"
        quantiles = [n / self.connections for n in range(1, self.connections)]
        bounds = (
            quantiles
            and self._query(sample_query)
            .agg(percentile_approx("movie_id", quantiles))
            .first()[0]
        )
        if not bounds:
            return ["1 = 1"]
        return [
            f"movie_id < {bounds[0]:d} OR movie_id IS NULL",
            *(
                f"movie_id >= {low:d} AND movie_id < {high:d}"
                for low, high in pairwise(bounds)
            ),
            f"movie_id >= {bounds[-1]:d}",
        ]

    def _create_empty(self, table: str, schema: StructType) -> None:
        columns = ", ".join(
            f"{self._column(c.name)} {_sql_type(c.dataType)}" for c in schema
        )
        with self.transaction() as execute:
            execute(f"CREATE TABLE {self.table(table)} ({columns})")

    def _fill(self, table: str, df: DataFrame) -> None:
        table = self.table(table)
        write_options = {"numPartitions": str(self.connections), "batchsize": "10000"}
        renamed_df = df.withColumnsRenamed(dict(self.column_names))
        renamed_df.write.jdbc(
            self.url, table, "append", {**self.credentials, **write_options}
        )
        with self.transaction() as execute:
            execute(f"CREATE INDEX {table}_id ON {table} (movie_id)")

    def _column(self, name: str) -> str:
        return _validate_identifier(
            self.column_names.get(_validate_identifier(name), name)
        )


@dataclass(frozen=True)
class StagingTable:
    """A staging table, with builders for the SQL that merges it into a target table by id.

    A retried task may stage its rows twice; the statements tolerate these duplicates.
    """

    database: Database
    name: str
    columns: list[str]

    def update(self, table: str) -> str:
        """Build an UPDATE that applies the staged values to every row with a matching id."""
        table = self.database.table(table)
        staging = self.database.table(self.name)
        match_clause = f"FROM {staging} s WHERE s.movie_id = {table}.movie_id"
        assignments = ", ".join(
            f"{c} = (SELECT MAX(s.{c}) {match_clause})" for c in self.columns
        )
        return (
            f"UPDATE {table} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
        )

    def replace(self, table: str) -> list[str]:
        """Build a DELETE/INSERT upsert that replaces all rows of each staged id with its staged row."""
        table = self.database.table(table)
        staging = self.database.table(self.name)
        columns = ", ".join(["movie_id", *self.columns])
        return [
            f"DELETE FROM {table} WHERE movie_id IN (SELECT movie_id FROM {staging})",
            f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging}",
        ]


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a database that isolates a trial run from existing tables.

    Uses the configured database with a unique table prefix, or an embedded one if none is set.
    """
    if spark.conf.get(f"{SETTINGS_PREFIX}.url", None):
        yield replace(
            Database.from_settings(spark),
            table_prefix=f"trial_{uuid.uuid4().hex[:12]}_",
        )
    else:
        with embedded_database(spark) as database:
            yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for trial runs of the database cycle.

    It runs inside the driver JVM and opens no port, so tasks can only connect in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors in other processes can't reach an embedded database; "
            f"use a local session, or a real database at {SETTINGS_PREFIX}.url"
        )
    jvm = spark._jvm
    jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:reeltally_{uuid.uuid4().hex}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database.from_settings(spark, url)
    finally:
        try:
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise


def _sql_type(data_type: DataType) -> str:
    return "CLOB" if isinstance(data_type, StringType) else data_type.simpleString()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL identifier")
    return name
