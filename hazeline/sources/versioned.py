"""A merge-on-read table for streaming upserts: batches append changed rows, and reads return the latest per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from hazeline.schemas import BOOLEAN, LONG, schema
from hazeline.sources.table import Partition, PartitionValues, Table

REMOVED = "removed"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one current row per key, written by a single stream. `keys` must determine the partition.

    Every `compact_every` batches, the partitions changed since the last compaction are rewritten
    without their superseded rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: Partition
    keys: Sequence[str]
    compact_every: int = 20

    @property
    def versions(self) -> Table:
        """The underlying table of row versions, each with its `batch_id` and a `removed` tombstone flag."""
        versioned_schema = StructType(
            [*self.schema, *schema(batch_id=LONG, **{REMOVED: BOOLEAN})]
        )
        return Table(self.spark, self.path, versioned_schema, self.partition, self.keys)

    def read(
        self, partitions: PartitionValues | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch `before`, which must be the latest or next batch."""
        df = self.versions.read(partitions)
        df = df if before is None else df.filter(col("batch_id") < before)
        return self._latest(df).select(*self.schema.names)

    def put(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows, deleting keys where `removed` is true. Replaying the latest batch is idempotent."""
        batch_col = col("batch_id")
        if (
            batch_id == 0
            and self.versions.is_written()
            and not self.versions.read().filter(batch_col > 0).isEmpty()
        ):
            raise ValueError(
                f"{self.path} was written by a stream with another checkpoint."
            )
        removed = col(REMOVED) if REMOVED in changes.columns else lit(False)
        self.versions.append(
            changes.withColumns({"batch_id": lit(batch_id), REMOVED: removed})
        )
        if batch_id and batch_id % self.compact_every == 0:
            recent_changes = self.versions.read().filter(
                batch_col >= batch_id - self.compact_every
            )
            df = self.versions.read(self.versions.rows_by_partition(recent_changes))
            # This batch may still be replayed, so compact only earlier batches to preserve its starting snapshot.
            compacted = self._latest(df.filter(batch_col < batch_id))
            self.versions.replace_partitions(
                compacted.unionByName(df.filter(batch_col == batch_id))
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest = df.groupBy(*self.keys).agg(max_by(values, "batch_id").alias("latest"))
        return latest.select(*self.keys, "latest.*").filter(~col(REMOVED))
