"""JDBC access to the fact table in a relational database. Dates are stored as yyyy-mm-dd strings."""

import datetime
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import EMISSIONS, PanelSpec
from panelcast.operators.analytics import daily_totals
from panelcast.operators.cleaning import filter_listed_entities, enforce_constraints
from panelcast.session import new_work_folder, stored

log = logging.getLogger(__name__)

URL_SETTING = "spark.panelcast.jdbc.url"
ROWS_PER_BATCH = 1000
_MAX_LOAD_ATTEMPTS = 3

# A missing database is created either through a connection property or from the server's maintenance database.
# Each pattern captures the database name in the URL so it can be replaced with the maintenance database's name.
_CREATE_PROPERTIES = {
    "derby": "create",
    "mysql": "createDatabaseIfNotExist",
    "mariadb": "createDatabaseIfNotExist",
}
_MAINTENANCE_DATABASES = {
    "postgresql": (r"//[^/]*/(\w+)(?:\?|$)", "postgres"),
    "sqlserver": (r"(?i);database(?:Name)?=(\w+)(?:;|$)", "master"),
}
# Unicode text types for dialects that measure length in UTF-16 code units (up to two per character).
_TEXT_TYPES = {"derby": ("VARCHAR", 2), "sqlserver": ("NVARCHAR", 2)}
# Binary collations for dialects whose default may be case- or accent-insensitive. Derby needs no override.
_BINARY_COLLATIONS = {
    "sqlserver": "COLLATE Latin1_General_100_BIN2",
    "mysql": "CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
    "mariadb": "CHARACTER SET utf8mb4 COLLATE utf8mb4_bin",
    "postgresql": 'COLLATE "C"',
}


def configured_url(spark: SparkSession) -> str | None:
    return spark.conf.get(URL_SETTING, None)


def embedded_url(spark: SparkSession) -> str:
    """Return the URL of a new embedded Derby database. Requires local mode, as other processes cannot access it."""
    if not spark._jsc.sc().isLocal():
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING} or pass a URL"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    folder = (
        spark._jvm.org.apache.hadoop.fs.Path(new_work_folder(spark, "database"))
        .toUri()
        .getPath()
    )
    return f"jdbc:derby:{folder}"


def _dialect(url: str) -> str:
    return url.split(":")[1]


def maintenance_url(url: str) -> tuple[str, str] | None:
    """Return the maintenance database URL and target database name, or None if not derivable from ``url``."""
    pattern, maintenance_db = _MAINTENANCE_DATABASES.get(_dialect(url), (None, None))
    match = pattern and re.search(pattern, url)
    return (
        (url[: match.start(1)] + maintenance_db + url[match.end(1) :], match[1])
        if match
        else None
    )


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC fact table. ``properties`` holds connection properties such as ``user``, ``password`` and ``driver``."""

    url: str = field(repr=False)
    name: str = "daily_emissions"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    spec: PanelSpec = EMISSIONS

    def __post_init__(self) -> None:
        for identifier in (self.name, *self.spec.columns):
            if not re.fullmatch(r"[A-Za-z]\w*", identifier, re.ASCII):
                raise ValueError(f"{identifier!r} is not a plain SQL identifier")

    def replace(self, panel: DataFrame) -> dict[str, int]:
        """Validate ``panel``, recreate and load the table, and return row and entity counts from the database."""
        spark, spec = panel.sparkSession, self.spec
        enforce_constraints(panel, spec)
        # Most databases ignore trailing spaces in comparisons, so the unique key also includes the name lengths.
        lengths = {
            f"{name}_length": F.length(name) for name in (spec.entity, spec.category)
        }
        df = panel.select(spec.columns).withColumns(
            {spec.date: F.col(spec.date).cast("string"), **lengths}
        )
        # Sort by key to speed up indexing.
        sorted_df = df.sortWithinPartitions(spec.key)
        writer = sorted_df.write.options(
            batchsize=ROWS_PER_BATCH, numPartitions=self.max_connections
        )
        expected_count = panel.count()
        self._create_database_if_absent(spark)

        # Each task is one transaction, but a task lost just after its commit is retried and inserts duplicates.
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._recreate(spark)
            writer.jdbc(self.url, self.name, "append", dict(self.properties))
            n_rows = self._fetch(spark, "COUNT(*)")
            if n_rows == expected_count:
                break
        else:
            raise RuntimeError(
                f"{self.name} holds {n_rows} rows instead of {expected_count}"
            )
        self._execute(
            spark,
            f"ALTER TABLE {self.name} ADD UNIQUE ({', '.join([*spec.key, *lengths])})",
        )
        entities_subquery = f"(SELECT DISTINCT {spec.entity}, {spec.entity}_length FROM {self.name}) entities"
        n_entities = self._fetch(spark, "COUNT(*)", entities_subquery)
        log.info(
            "the database confirms %d rows and %d entities in %s",
            n_rows,
            n_entities,
            self.name,
        )
        return {"n_rows": n_rows, "n_entities": n_entities}

    def read_stored(self, spark: SparkSession) -> DataFrame:
        """Read the rows as stored, partitioning the read by date range to avoid skew from large entities."""
        df = spark.read.jdbc(
            self.url,
            self.name,
            predicates=self._date_ranges(spark),
            properties=self._read_options,
        )
        return df.select(self.spec.columns).toDF(*self.spec.columns)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_stored(spark).withColumn(
            self.spec.date, F.col(self.spec.date).cast("date")
        )

    def read_daily_totals(self, entities: DataFrame) -> DataFrame:
        """Return the daily ``total`` for ``entities``, pushing the filter down to avoid transferring other rows.

        Entity names are passed through a staging table that is dropped afterwards, never interpolated into SQL.
        Aggregation is also pushed down for tables created by ``replace``. Other tables may not compare names
        exactly, so their rows are aggregated in Spark.
        """
        spark = entities.sparkSession
        spec = self.spec
        staging = f"requested_{uuid.uuid4().hex}"
        names = (
            entities.select(spec.entity)
            .distinct()
            .filter(F.length(spec.entity) <= spec.max_name_length)
        )
        columns = spark.read.jdbc(
            self.url, self.name, properties=self._read_options
        ).columns
        is_exact = f"{spec.entity}_length".lower() in map(str.lower, columns)
        self._execute(
            spark,
            f"CREATE TABLE {staging} (entity_name {self._name_type(is_exact)} NOT NULL)",
        )
        try:
            writer = names.toDF("entity_name").write.option(
                "numPartitions", self.max_connections
            )
            writer.jdbc(self.url, staging, "append", dict(self.properties))
            self._execute(
                spark, f"CREATE INDEX {staging}_names ON {staging} (entity_name)"
            )
            queries = (
                self.totals_query(staging, date_filter, is_exact)
                for date_filter in self._date_ranges(spark)
            )
            dfs = (
                spark.read.jdbc(
                    self.url, f"({query}) totals", properties=self._read_options
                )
                for query in queries
            )
            df = reduce(lambda a, b: a.union(b), dfs).toDF(
                spec.entity, spec.date, spec.value
            )
            df = stored(
                df.withColumn(spec.date, F.col(spec.date).cast("date")), "database-rows"
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging}")
        return daily_totals(filter_listed_entities(df, names, spec), spec).drop(
            "n_rows"
        )

    def totals_query(self, staging: str, date_filter: str, aggregate: bool) -> str:
        """Build the SQL that reads the staged entities' rows matching ``date_filter``, optionally summed per day."""
        date, entity, _, value = self.spec.columns
        source = f"FROM {self.name} WHERE {date_filter} AND {entity} IN (SELECT entity_name FROM {staging})"
        if not aggregate:
            return f"SELECT {entity}, {date}, {value} {source}"
        return f"SELECT {entity}, {date}, SUM({value}) AS total {source} GROUP BY {date}, {entity}, {entity}_length"

    def create_statement(self) -> str:
        spec = self.spec
        name_type = self._name_type(is_exact=True)
        types = [
            "VARCHAR(10)",
            name_type,
            name_type,
            "DOUBLE PRECISION",
            "INTEGER",
            "INTEGER",
        ]
        names = [*spec.columns, f"{spec.entity}_length", f"{spec.category}_length"]
        columns = ", ".join(
            f"{name} {sql_type} NOT NULL"
            for name, sql_type in zip(names, types, strict=True)
        )
        return f"CREATE TABLE {self.name} ({columns})"

    def _name_type(self, is_exact: bool) -> str:
        text_type, units_per_character = _TEXT_TYPES.get(
            _dialect(self.url), ("VARCHAR", 1)
        )
        collation = _BINARY_COLLATIONS.get(_dialect(self.url), "") if is_exact else ""
        return f"{text_type}({units_per_character * self.spec.max_name_length}) {collation}".strip()

    @property
    def _read_options(self) -> dict[str, str]:
        return {"fetchsize": str(ROWS_PER_BATCH), **self.properties}

    def _date_ranges(self, spark: SparkSession) -> list[str]:
        """Return date predicates that split the table into at most ``max_connections`` partitions."""
        date = self.spec.date
        first, last = (
            self._fetch(spark, f"{agg_func}({date})") for agg_func in ("MIN", "MAX")
        )
        if first is None:
            return ["1 = 1"]
        first, last = datetime.date.fromisoformat(first), datetime.date.fromisoformat(
            last
        )
        starts = sorted(
            {
                first + (last - first) * i // self.max_connections
                for i in range(self.max_connections)
            }
        )
        bounded_ranges = [
            f"{date} >= '{start}' AND {date} < '{end}'"
            for start, end in zip(starts, starts[1:])
        ]
        return [*bounded_ranges, f"{date} >= '{starts[-1]}'"]

    def _create_database_if_absent(self, spark: SparkSession) -> None:
        create_property = _CREATE_PROPERTIES.get(_dialect(self.url))
        maintenance = maintenance_url(self.url)
        try:
            with _connect(
                spark,
                self.url,
                {
                    **self.properties,
                    **({create_property: "true"} if create_property else {}),
                },
            ):
                return
        except Py4JJavaError:
            if maintenance is None:
                raise
            with _connect(spark, maintenance[0], self.properties) as connection:
                connection.createStatement().execute(
                    f'CREATE DATABASE "{maintenance[1]}"'
                )

    def _recreate(self, spark: SparkSession) -> None:
        with _connect(spark, self.url, self.properties) as connection:
            if self._exists(connection):
                connection.createStatement().execute(f"DROP TABLE {self.name}")
            connection.createStatement().execute(self.create_statement())

    def _exists(self, connection) -> bool:
        tables = connection.getMetaData().getTables(
            connection.getCatalog(), connection.getSchema(), "%", None
        )
        try:
            return any(
                tables.getString("TABLE_NAME").lower() == self.name.lower()
                for _ in iter(tables.next, False)
            )
        finally:
            tables.close()

    def _execute(self, spark: SparkSession, statement: str) -> None:
        with _connect(spark, self.url, self.properties) as connection:
            connection.createStatement().execute(statement)

    def _fetch(self, spark: SparkSession, agg_expr: str, source: str | None = None):
        with _connect(spark, self.url, self.properties) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT {agg_expr} FROM {source or self.name}"
            )
            result.next()
            return result.getObject(1)


@contextmanager
def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]) -> Iterator:
    """Open a raw JDBC connection for statements that Spark's JDBC source does not support."""
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    if "driver" in properties:
        spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            properties["driver"]
        )
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    try:
        yield connection
    finally:
        connection.close()
