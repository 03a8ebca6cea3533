"""JDBC access to the warehouse tables in a relational database."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tallyhouse import schemas
from tallyhouse.schemas import (
    NULLABLE_TEXT_COLUMNS,
    TEXT_LIMITS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from tallyhouse.scratch import materialize

SETTINGS_PREFIX = "spark.tallyhouse.jdbc."

# Maximum number of rows per JDBC insert batch.
BATCH_ROWS = 100_000

_SQL_TYPES = {
    schemas.INT: "INTEGER",
    schemas.BIGINT: "BIGINT",
    schemas.MONEY: "DECIMAL(14,2)",
    schemas.BOOLEAN: "BOOLEAN",
    schemas.DATE: "DATE",
    schemas.TIMESTAMP: "TIMESTAMP",
}


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings. ``properties`` holds driver properties such as user and password.

    With ``cascade``, a refresh also drops dependent views. ``keys`` controls whether key
    constraints are created. They are enabled by default except on Derby, which treats IDs that
    differ only in trailing spaces as equal.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_writers: int = 8
    cascade: bool = False
    keys: bool | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Connection | None":
        """From ``spark.tallyhouse.jdbc.url`` and its sibling settings; None without a URL."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        max_writers = int(settings.pop("maxWriters", cls.max_writers))
        flag_names = settings.keys() & {"cascade", "keys"}
        flags = {name: settings.pop(name).lower() == "true" for name in flag_names}
        return cls(url, settings, max_writers, **flags) if url else None

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


class Database:
    """Creates, loads and reads the five warehouse tables. All row I/O runs on the executors."""

    def __init__(self, spark: SparkSession, connection: Connection):
        self.spark = spark
        self.connection = connection

    def recreate_tables(self) -> None:
        """Drop any existing warehouse tables, fact table first, and recreate all five empty."""
        keys = self.connection.keys
        with_keys = not self.connection.is_derby if keys is None else keys
        cascade_clause = " CASCADE" if self.connection.cascade else ""
        with closing(self._connect()) as conn, closing(
            conn.createStatement()
        ) as statement:
            for table in reversed(WAREHOUSE_TABLES):
                if _has_table(conn, table.name):
                    statement.executeUpdate(f"DROP TABLE {table.name}{cascade_clause}")
            for table in WAREHOUSE_TABLES:
                statement.executeUpdate(create_table_sql(table, with_keys))

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Insert rows from the executors in parallel, one transaction per partition."""
        parts = [df]
        if self.connection.is_derby:
            # On Derby, Spark binds null strings as CLOBs, which VARCHAR columns reject. Omit the
            # column from the insert for those rows so that it defaults to null.
            for name in set(NULLABLE_TEXT_COLUMNS) & set(table.columns):
                null_parts = [
                    part.where(f"{name} IS NULL").drop(name) for part in parts
                ]
                parts = [
                    part.where(f"{name} IS NOT NULL") for part in parts
                ] + null_parts
        for part in parts:
            part.write.format("jdbc").options(
                **self._options(),
                dbtable=table.name,
                batchsize=BATCH_ROWS,
                numPartitions=self.connection.max_writers,
            ).save(mode="append")

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table over parallel JDBC connections and materialize the result."""
        options = {
            **self._options(),
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        df = self.spark.read.jdbc(
            options.pop("url"),
            table.name,
            predicates=self.key_ranges(table),
            properties=options,
        )
        return materialize(df.to(table.schema))

    def key_ranges(self, table: TableSpec) -> list[str]:
        """Return predicates that partition the table into even key ranges, one per connection.

        The database finds the boundaries in one pass over its index, so they follow its collation.
        """
        key = f'"{table.key}"'
        predicates = []
        lower = "1 = 1"
        with closing(self._connect()) as conn, closing(
            conn.createStatement()
        ) as statement:

            def scalar(query: str) -> str | None:
                with closing(statement.executeQuery(query)) as result_set:
                    return result_set.getString(1) if result_set.next() else None

            count = int(scalar(f"SELECT COUNT(*) FROM {table.name}"))
            skip = f"OFFSET {count // self.connection.max_writers + 1} ROWS FETCH NEXT 1 ROWS ONLY"
            while True:
                bound = scalar(
                    f"SELECT {key} FROM {table.name} WHERE {lower} ORDER BY 1 {skip}"
                )
                if bound is None or len(predicates) == self.connection.max_writers - 1:
                    return [*predicates, lower]
                if table.key in TEXT_LIMITS:
                    bound = "'{}'".format(bound.replace("'", "''"))
                predicates.append(f"{lower} AND {key} < {bound}")
                lower = f"{key} >= {bound}"

    def row_counts(self) -> DataFrame:
        """Return each table's row count, pushing the aggregation down to the database."""
        reader = self.spark.read.format("jdbc").options(**self._options())
        count_dfs = (
            reader.load(query=f'SELECT COUNT(*) AS "cnt" FROM {table.name}').selectExpr(
                f"'{table.name}' AS tbl", "CAST(cnt AS BIGINT) AS cnt"
            )
            for table in WAREHOUSE_TABLES
        )
        return reduce(DataFrame.union, count_dfs)

    def _options(self) -> dict[str, str]:
        return {**self.connection.properties, "url": self.connection.url}

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.connection.properties.items():
            if name == "driver":
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                    value
                )
            else:
                properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.connection.url, properties)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database, visible only to this process, and drop it on exit."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    try:
        yield Database(spark, Connection(f"{url};create=true"))
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark.sparkContext._jvm.java.sql.DriverManager.getConnection(
                f"{url};drop=true"
            )


def create_table_sql(table: TableSpec, with_keys: bool = True) -> str:
    parts = [f'"{column.name}" {_sql_type(column)}' for column in table.schema]
    if with_keys:
        parts.append(f'PRIMARY KEY ("{table.key}")')
        if table.pair:
            parts.append('UNIQUE ("{}", "{}")'.format(*table.pair))
        parts += [
            f'FOREIGN KEY ("{p.key}") REFERENCES {p.name} ("{p.key}")'
            for p in table.parents
        ]
    return f"CREATE TABLE {table.name} ({', '.join(parts)})"


def _sql_type(column: StructField) -> str:
    return _SQL_TYPES.get(column.dataType) or f"VARCHAR({TEXT_LIMITS[column.name]})"


def _has_table(conn, name: str) -> bool:
    metadata = conn.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with closing(
        metadata.getTables(None, conn.getSchema(), stored_name, None)
    ) as result_set:
        return result_set.next()
