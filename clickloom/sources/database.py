"""JDBC access to relational database tables with a primary key."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from clickloom.scratch import checkpoint, new_folder
from clickloom.sources import files

URL_SETTING = "spark.clickloom.database.url"
CONNECTIONS = 8

_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
}
# SQL types for unbounded strings and timestamps without a time zone, keyed by the dialect in the JDBC URL.
_DIALECT_TYPES = {
    "derby": {"string": "CLOB", "timestamp_ntz": "VARCHAR(26)"},
    "mysql": {"string": "LONGTEXT", "timestamp_ntz": "DATETIME(6)"},
}
_KEY_DIGEST = "key_sha256"
_MAX_WRITE_ATTEMPTS = 3

_log = logging.getLogger(__name__)


def get_database_url(spark: SparkSession) -> str:
    """The URL that the session names, or on a single JVM that of a new embedded database."""
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Executors cannot share an embedded database. Set {URL_SETTING} to a JDBC URL."
        )
    system = files.get_java_class(spark, "java.lang.System")
    if system.getProperty("derby.stream.error.file") is None:
        # Prevent Derby from writing its log to the working directory.
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    folder = new_folder(spark, "database")
    storage_type = "directory" if files.is_local(spark, folder) else "memory"
    return (
        f"jdbc:derby:{storage_type}:{files.to_absolute_path(spark, folder)};create=true"
    )


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with a primary key, read and written over up to ``connections`` parallel connections.

    Timestamps are transferred as strings, because JDBC converts them through the JVM time zone, which would shift
    values that fall in a DST transition. Derby's TIMESTAMP type does the same, so Derby also stores them as strings.

    Databases limit index key length, so a table with a string key uses the key's SHA-256 digest as its primary key.
    """

    spark: SparkSession
    url: str
    name: str
    schema: StructType
    key: str = "id"
    connections: int = CONNECTIONS
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.connections < 1:
            raise ValueError("A database table needs at least one connection.")

    def create(self) -> DatabaseTable:
        """Create the table if it does not exist."""
        if self._dialect not in _DIALECT_TYPES:
            raise ValueError(
                f"Unsupported database '{self._dialect}'; choose from {sorted(_DIALECT_TYPES)}."
            )
        type_map = _COLUMN_TYPES | _DIALECT_TYPES[self._dialect]
        sql_types = {
            column.name: type_map[column.dataType.simpleString()]
            for column in self.schema
        }
        pk_col = self.key
        if self._has_text_key():
            sql_types[_KEY_DIGEST], pk_col = "CHAR(64)", _KEY_DIGEST
        column_ddl = ", ".join(
            f"{name} {column_type}" for name, column_type in sql_types.items()
        )
        with self._connect() as connection:
            metadata = connection.getMetaData()
            table_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            with closing(
                metadata.getTables(connection.getCatalog(), None, table_name, None)
            ) as result_set:
                table_exists = result_set.next()
            if not table_exists:
                connection.createStatement().execute(
                    f"CREATE TABLE {self.name} ({column_ddl}, PRIMARY KEY ({pk_col}))"
                )
        return self

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by primary key range, and cast them to the declared schema."""
        raw_df = self._fetch([_to_select_expr(column) for column in self.schema])
        return raw_df.select(
            *(
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table.

        Each task commits once. If its executor is lost right after the commit, the task retry violates the primary
        key constraint and fails the write, which is then retried with the rows that are still missing.
        """
        output_df = df.select(*(_to_write_column(column) for column in self.schema))
        if self._has_text_key():
            output_df = output_df.withColumn(_KEY_DIGEST, F.sha2(self.key, 256))
            key_filter = F.lit(True)
        else:
            key_filter = F.col(self.key).between(
                *df.agg(F.min(self.key), F.max(self.key)).first()
            )
        options = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            # Checkpoint the existing keys before writing so that the read and the write cannot deadlock.
            existing_df = checkpoint(self._fetch([self.key]).filter(key_filter))
            try:
                output_df.join(existing_df, self.key, "left_anti").write.jdbc(
                    self.url, self.name, "append", options
                )
                return
            except Py4JJavaError:
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                _log.warning(
                    "Writing to %s failed; trying again with the rows still missing.",
                    self.name,
                )

    def _fetch(self, select_exprs: list[str]) -> DataFrame:
        if self._has_text_key() and self._has_key_digest():
            # Digests are uniformly distributed, so equal-width prefix ranges give roughly balanced partitions.
            bounds = (
                f"'{2**32 * i // self.connections:08x}'"
                for i in range(1, self.connections)
            )
            select_exprs = [*select_exprs, _KEY_DIGEST]
            predicates = build_range_predicates(_KEY_DIGEST, list(bounds))
        else:
            predicates = build_range_predicates(self.key, self._key_cuts())
        subquery = f"(SELECT {', '.join(select_exprs)} FROM {self.name}) AS fetched"
        properties = {**self.properties, "fetchsize": "10000"}
        return self.spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=properties
        )

    @property
    def _dialect(self) -> str:
        return self.url.split(":")[1]

    def _has_text_key(self) -> bool:
        return self.schema[self.key].dataType == StringType()

    def _has_key_digest(self) -> bool:
        """Whether the table has the digest column. One that was created elsewhere indexes its text key itself."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self.name} WHERE 1 = 0"
            ).getMetaData()
            column_names = [
                metadata.getColumnName(i + 1).lower()
                for i in range(metadata.getColumnCount())
            ]
        return _KEY_DIGEST in column_names

    def _literal(self, key: str) -> str:
        """Format a key as a SQL literal. MySQL strings use hex, as backslash escaping depends on server settings."""
        if not self._has_text_key():
            return str(int(key))
        return (
            f"_utf8mb4 X'{key.encode().hex()}'"
            if self._dialect == "mysql"
            else "'" + key.replace("'", "''") + "'"
        )

    def _key_cuts(self) -> list[str]:
        """Return boundary keys, as SQL literals, for one equal-sized partition per connection, even with sparse keys.

        Each query resumes from the previous boundary, so the key index is scanned only once in total.
        """
        with self._connect() as connection:

            def fetch_first_value(query: str) -> list[str]:
                with closing(connection.createStatement()) as statement:
                    result_set = statement.executeQuery(query)
                    return [result_set.getString(1)] if result_set.next() else []

            row_count, bounds = (
                int(*fetch_first_value(f"SELECT COUNT({self.key}) FROM {self.name}")),
                [],
            )
            step = max(1, -(-row_count // self.connections))
            offset = (
                f"LIMIT {step}, 1"
                if self._dialect == "mysql"
                else f"OFFSET {step} ROWS FETCH NEXT 1 ROWS ONLY"
            )
            for _ in range(step, row_count, step):
                where = (
                    f"WHERE {self.key} >= {bounds[-1]}"
                    if bounds
                    else f"WHERE {self.key} IS NOT NULL"
                )
                result = fetch_first_value(
                    f"SELECT {self.key} FROM {self.name} {where} ORDER BY {self.key} {offset}"
                )
                bounds += map(self._literal, result)
            return bounds

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        properties = files.get_java_class(self.spark, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = files.get_java_class(self.spark, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            yield connection


def build_range_predicates(key: str, bounds: Sequence[str]) -> list[str]:
    """Build non-overlapping SQL range predicates, split at ``bounds``, that cover every key including NULL."""
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
    ]
    return [
        f"({key} < {bounds[0]} OR {key} IS NULL)",
        *inner_predicates,
        f"{key} >= {bounds[-1]}",
    ]


def _is_timestamp(column: StructField) -> bool:
    return isinstance(column.dataType, TimestampNTZType)


def _to_write_column(column: StructField) -> Column:
    return (
        F.col(column.name).cast("string")
        if _is_timestamp(column)
        else F.col(column.name)
    )


def _to_select_expr(column: StructField) -> str:
    return (
        f"CAST({column.name} AS CHAR(26)) AS {column.name}"
        if _is_timestamp(column)
        else column.name
    )
