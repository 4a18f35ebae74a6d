"""JDBC readers and writers, for users who report from a relational database."""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from hazeline.session import literal_rows, is_local_mode, create_scratch_folder

SETTING_PREFIX = "spark.hazeline.jdbc."
_BATCH_ROWS = "10000"
_WRITE_ATTEMPTS = 3

# Derby's defaults suit small transactions. Larger pages and buffers make a bulk load three times as fast.
_EMBEDDED_SETTINGS = {
    "derby.storage.pageSize": 2**15,
    "derby.storage.pageCacheSize": 2000,
    "derby.storage.logBufferSize": 2**20,
    "derby.storage.logSwitchInterval": 2**24,
    "derby.storage.checkpointInterval": 2**27,
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and concurrency limit.

    Attributes:
        url: JDBC URL.
        properties: Connection properties, such as `user` and `password`.
        connections: Number of parallel read or write tasks.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Build from `spark.hazeline.jdbc.url`, `.user` and `.password`, or return None if no URL is set."""
        settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password")
        }
        url = settings.pop("url")
        return (
            cls(url, {name: value for name, value in settings.items() if value})
            if url
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the driver process, for local testing.

        It needs no server, but other processes can't access it, so it can't be used on a cluster.
        """
        if not is_local_mode(spark):
            master = spark.sparkContext.master
            raise RuntimeError(
                f"An embedded database can't serve the executors of {master}. Set {SETTING_PREFIX}url."
            )
        folder = create_scratch_folder(spark, "database").removeprefix("file:")
        properties = spark._jvm.java.lang.System.getProperties()
        for name, value in {
            **_EMBEDDED_SETTINGS,
            "derby.stream.error.file": f"{folder}/log",
        }.items():
            properties.putIfAbsent(name, str(value))
        return cls(f"jdbc:derby:{folder}/readings;create=true", connections=2)


def write_jdbc_table(df: DataFrame, database: Database, table: str) -> None:
    """Write `df` to a new table using its declared column types. The table must not already exist.

    Each task writes in a single transaction, so failed tasks leave no partial writes. If an executor
    is lost just after committing, its rows are duplicated. A row count check detects this and the
    table is overwritten.
    """
    _write_and_verify(df, database, table, "errorifexists")


def create_if_absent(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    index_col: str,
) -> None:
    """Create an empty table with an index on `index_col`. Do nothing if the table already exists."""
    try:
        _create_table(spark, database, table, schema)
    except AnalysisException as error:
        if "already exists" not in str(error):
            raise
    else:
        with transaction(spark, database) as statements:
            statements.execute(
                f"CREATE INDEX {table}_{index_col} ON {table} ({statements.quoted(index_col)})"
            )


@contextmanager
def staging_table(df: DataFrame, database: Database) -> Iterator[str]:
    """Write `df` to a new staging table, yield its name, and drop it when the context exits."""
    table = f"staging_{uuid.uuid4().hex[:16]}"
    _create_table(df.sparkSession, database, table, df.schema)
    try:
        _write_and_verify(df, database, table, "append")
        yield table
    finally:
        with transaction(df.sparkSession, database) as statements:
            statements.execute(f"DROP TABLE {table}")


class Statements:
    """Runs SQL statements inside the database without transferring rows to the caller."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString()

    def quoted(self, column: str) -> str:
        """Quote a column identifier the way Spark does when creating a table."""
        return f"{self._quote}{column}{self._quote}"

    def execute(self, sql: str, *params: str) -> int:
        """Execute a statement with `params` bound to its ? placeholders and return the affected row count."""
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(params, start=1):
                statement.setString(index, value)
            return statement.executeLargeUpdate()

    def delete_dates(
        self, table: str, column: str, dates: Collection[str | None] | None
    ) -> None:
        """Delete rows for the given dates, where a None entry matches NULL. If `dates` is None, delete all rows."""
        if dates is None:
            self.execute(f"DELETE FROM {table}")
        for date in dates or ():
            condition, params = (
                ("IS NULL", ()) if date is None else ("= CAST(? AS DATE)", (date,))
            )
            self.execute(
                f"DELETE FROM {table} WHERE {self.quoted(column)} {condition}", *params
            )

    def copy_rows(
        self,
        source: str,
        target: str,
        columns: Sequence[str],
        key_col: str | None = None,
    ) -> int:
        """Insert rows from `source` into `target`. If `key_col` is given, skip keys already in `target`."""
        column_list = ", ".join(map(self.quoted, columns))
        sql = f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source} fresh"
        if key_col:
            key = self.quoted(key_col)
            sql += f" WHERE NOT EXISTS (SELECT 1 FROM {target} held WHERE held.{key} = fresh.{key})"
        return self.execute(sql)


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[Statements]:
    """Open a transaction that commits when the context exits, or rolls back on an exception."""
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(database.properties))
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            yield Statements(connection)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


def read_jdbc_table(
    spark: SparkSession, database: Database, table: str, split_by: str = "id"
) -> DataFrame:
    """Read `table` in parallel, range-partitioned on the integer column `split_by`. Timestamps are read as NTZ."""
    low, high = _fetch_one(
        spark,
        database,
        f'SELECT MIN("{split_by}") AS lo, MAX("{split_by}") AS hi FROM {table}',
    )
    return spark.read.options(preferTimestampNTZ=True, fetchsize=_BATCH_ROWS).jdbc(
        database.url,
        table,
        column=split_by,
        lowerBound=low or 0,
        upperBound=high or 0,
        numPartitions=database.connections,
        properties=dict(database.properties),
    )


def _fetch_one(spark: SparkSession, database: Database, sql: str) -> tuple:
    return spark.read.jdbc(
        database.url, f"({sql}) answer", properties=dict(database.properties)
    ).collect()[0]


def _writer(df: DataFrame) -> DataFrameWriter:
    column_types = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in df.schema
    )
    return df.write.options(
        createTableColumnTypes=column_types, batchsize=_BATCH_ROWS, truncate=True
    )


def _create_table(
    spark: SparkSession, database: Database, table: str, schema: StructType
) -> None:
    _writer(literal_rows(spark, [], schema)).jdbc(
        database.url, table, "errorifexists", dict(database.properties)
    )


def _write_and_verify(df: DataFrame, database: Database, table: str, mode: str) -> None:
    # Repartition explicitly: the JDBC numPartitions option would also reduce the upstream scan's parallelism.
    writer = _writer(df.repartition(database.connections))
    expected_count = df.count()
    for attempt in range(_WRITE_ATTEMPTS):
        writer.jdbc(
            database.url,
            table,
            "overwrite" if attempt else mode,
            dict(database.properties),
        )
        (actual_count,) = _fetch_one(
            df.sparkSession, database, f"SELECT COUNT(*) AS n FROM {table}"
        )
        if actual_count == expected_count:
            return
    raise RuntimeError(
        f"{table} holds {actual_count} rows instead of {expected_count}; is something else writing to it?"
    )
