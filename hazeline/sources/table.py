"""A Parquet table with a fixed schema and partitioning.

Parquet has no transactions, so each table supports one writer at a time. Spark overwrites a partition by
deleting it and then moving the new one in, so an application killed in between would lose both. New rows are
therefore staged in a write-ahead journal inside the table's folder. While a journal is pending, readers see
its rows in place of the partitions it replaces, and the next writer applies it before anything else.
"""

import secrets
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from hazeline.schemas import DATE
from hazeline.session import default_settings, literal_rows, quick_listing
from hazeline.sources.filesystem import Folder

# Dates or bucket numbers as strings; None is the null partition.
PartitionValues = Collection[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_JOURNAL = "_journal-"
_PENDING = "pending"
_APPLIED = "applied"

# Writes have a per-file cost as well as a per-byte cost. Coalesced by size alone, a small result that
# spans many partitions would go to a single task, which would create all its files sequentially.
_WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}


def isolated_writer(df: DataFrame, mode: str = "append") -> DataFrameWriter:
    """Return a writer that commits only its own files.

    By default all writes to a folder stage their files in `_temporary/0`, and the next one to finish
    also commits any orphaned files that a killed application left there.
    """
    return df.write.mode(mode).option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


@dataclass(frozen=True)
class Partition:
    """A table's partition column, with the SQL expression that derives it if it isn't in the schema."""

    name: str
    kind: DataType = DATE
    derived_as: str | None = None

    @classmethod
    def by_month(cls, time_col: str) -> "Partition":
        """Partition by the calendar month of a timestamp column."""
        return cls("month_start", derived_as=f"trunc(to_date({time_col}), 'month')")

    @property
    def column(self) -> Column:
        """The expression for a row's partition value."""
        return expr(self.derived_as or self.name)

    def is_among(self, values: PartitionValues) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return coalesce(self.column.cast("string"), lit("")).isin(
            [value or "" for value in values]
        )


@dataclass(frozen=True)
class WriteResult:
    """Write metrics: the row count, the partitions written, and the rows matching each named condition."""

    rows: int
    partitions: PartitionValues
    tallies: Mapping[str, int]


@dataclass(frozen=True)
class Table:
    """A Parquet table. Rows are sorted by `order` within each file, so filters on those columns skip pages."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: Partition | None = None
    order: Sequence[str] = ()

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        Folder(self.spark, self.path).create()

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to `partitions`. Files in other partitions aren't listed."""
        df = self._scan(partitions)
        for journal in self._pending_journals():
            staged = self._journal_rows(journal, self.schema).withColumn(
                self.partition.name, self.partition.column
            )
            # Filter on the stored partition column, so that pruning skips files that are about to be deleted.
            base = df.filter(
                ~Partition(self.partition.name).is_among(self.rows_by_partition(staged))
            )
            df = base.unionByName(
                staged
                if partitions is None
                else staged.filter(self.partition.is_among(partitions))
            )
        return df

    def is_written(self, partitions: PartitionValues | None = None) -> bool:
        """Return whether the table, or any of `partitions`, may contain rows. No files are opened."""
        return bool(self._paths(partitions) or self._pending_journals())

    def rows_by_partition(self, df: DataFrame) -> dict[str | None, int]:
        """Count the rows of `df` per table partition. The collected result is bounded by the number of dates."""
        counts = df.groupBy(self.partition.column.alias("value")).count()
        return dict(counts.select(col("value").cast("string"), "count").collect())

    def append(self, df: DataFrame, arranged: bool = False) -> WriteResult:
        """Append rows to the table.

        Set `arranged` to skip the shuffle if `df` already has the partition column and is distributed by it.
        """
        self._finish_pending()
        return self._write(self._typed(df, {}, arranged), "append", (), arranged)

    def append_row(self, values: Mapping[str, object]) -> None:
        """Append one row of literals to an unpartitioned table, such as a log."""
        row = literal_rows(
            self.spark, [[values[name] for name in self.schema.names]], self.schema
        )
        isolated_writer(row).parquet(self.path)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: PartitionValues | None = None,
        **counters: Column,
    ) -> WriteResult:
        """Overwrite only the partitions present in `df`, counting the rows that match each condition in `counters`.

        By passing `partitions`, the caller guarantees that all rows fall within them. If none of them exists
        yet, no data can be lost, so `df` is written directly, without a journal.
        """
        if self.partition is None:
            raise ValueError(f"{self.path} has no partitions to replace.")
        typed_df = self._typed(df, counters)
        if not self.is_written(partitions):
            return self._write(typed_df, "append", counters)
        self._finish_pending()
        with Folder(self.spark, self.path).passing_child(
            _JOURNAL + uuid.uuid4().hex, keep_with=_PENDING
        ) as journal:
            typed_df.write.parquet(f"{journal.path}/rows")
            journal.write_text(_PENDING, "")
            return self._apply(journal, typed_df.schema, counters)

    def merge_small_files(
        self, max_files: int = 8, threshold_bytes: int = 2**23
    ) -> WriteResult:
        """Compact the partitions that have more than `max_files` files smaller than `threshold_bytes`."""
        self._finish_pending()
        to_compact = []
        if self.is_written():
            with quick_listing(self.spark, self.path):
                files = self.spark.read.load(
                    self.path, "binaryFile", recursiveFileLookup=True
                )
            partition_value = regexp_extract("path", "=([^=/]*)/[^/]*$", 1)
            counts = (
                files.filter(col("length") < threshold_bytes)
                .groupBy(partition_value)
                .count()
            )
            to_compact = [
                unquote(name)
                for name, _ in counts.filter(col("count") > max_files).collect()
            ]
        return (
            self.replace_partitions(self.read(to_compact))
            if to_compact
            else WriteResult(0, (), {})
        )

    def _pending_journals(self) -> list[Folder]:
        folder = Folder(self.spark, self.path)
        markers = folder.find(f"{_JOURNAL}*/{_PENDING}") if self.partition else []
        return [folder.child(marker.partition("/")[0]) for marker in markers]

    def _journal_rows(self, journal: Folder, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{journal.path}/rows")

    def _finish_pending(self) -> None:
        for journal in self._pending_journals():
            self._apply(journal, self.schema, ())

    def _apply(
        self, journal: Folder, schema: StructType, counters: Collection[str]
    ) -> WriteResult:
        result = self._write(self._journal_rows(journal, schema), "overwrite", counters)
        journal.move_entry(_PENDING, journal.child(_APPLIED).path)
        return result

    def _scan(self, partitions: PartitionValues | None) -> DataFrame:
        stored_schema = self._stored_schema()
        paths = self._paths(partitions)
        if not paths:
            return literal_rows(self.spark, [], stored_schema)
        with quick_listing(self.spark, self.path):
            reader = self.spark.read.schema(stored_schema).option("basePath", self.path)
            return reader.parquet(*paths).selectExpr(*stored_schema.names)

    def _stored_schema(self) -> StructType:
        if self.partition is None or self.partition.derived_as is None:
            return self.schema
        return StructType(
            [*self.schema, StructField(self.partition.name, self.partition.kind)]
        )

    def _paths(self, partitions: PartitionValues | None) -> list[str]:
        folder = Folder(self.spark, self.path)
        if partitions is None:
            return [] if folder.is_empty() else [self.path]
        partition_dirs = {
            f"{self.partition.name}={value or _NULL_PARTITION}" for value in partitions
        }
        # Spark percent-encodes characters such as the colon in partition folder names.
        return [
            f"{self.path}/{name}"
            for name in sorted(folder.names())
            if unquote(name) in partition_dirs
        ]

    def _typed(
        self, df: DataFrame, counters: Mapping[str, Column], arranged: bool = False
    ) -> DataFrame:
        """Cast `df` to the table's schema and add a flag column for each condition in `counters`."""
        flags = {f"_{name}": condition for name, condition in counters.items()}
        fields = self._stored_schema() if arranged else self.schema
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
        return df.withColumns(flags).selectExpr(*cast_exprs, *flags)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        counters: Collection[str],
        arranged: bool = False,
    ) -> WriteResult:
        metric_exprs = [
            count("*").alias("rows"),
            *(count_if(f"_{name}").alias(name) for name in counters),
        ]
        partition_cols = []
        if self.partition:
            partition_cols = [self.partition.name]
            if not arranged:
                # Unlike repartition, rebalance splits a skewed date across many tasks and files.
                df = df.withColumn(self.partition.name, self.partition.column).hint(
                    "rebalance", *partition_cols
                )
            metric_exprs.append(
                _distinct_text(col(self.partition.name)).alias("partitions")
            )
        # Observe after the last shuffle, where Spark counts each task once regardless of retries.
        observation = Observation()
        df = df.observe(observation, *metric_exprs).selectExpr(
            *self._stored_schema().names
        )
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        with default_settings(df.sparkSession, _WRITE_PARALLELISM_SETTINGS):
            writer = isolated_writer(df, mode).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, partitionBy=partition_cols or None)
        metrics = observation.get
        return WriteResult(
            metrics.pop("rows"), frozenset(metrics.pop("partitions", ())), metrics
        )


def _distinct_text(value: Column) -> Column:
    """Aggregate the distinct values into an array of strings, including null if present."""
    non_null = collect_set(value).cast("array<string>")
    return when(
        bool_or(value.isNull()), array_append(non_null, lit(None).cast("string"))
    ).otherwise(non_null)
