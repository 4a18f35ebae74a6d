"""Spark session setup and shared storage for checkpoints and staging tables."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from hazeline.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A larger codegen cache and a single class loader let successive runs and batches reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# At about 1 ms per listing, a parallel listing job is only worth its overhead above this many folders.
_PARALLEL_LISTING_THRESHOLD = 2000

# Staging tables are written once and read soon after, so their upstream shuffle files can be cleaned up.
_STAGING_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Partitioned staging tables have few partitions, so a task can keep one writer open for each and skip the sort.
_PARTITIONED_STAGING_SETTINGS = {
    **_STAGING_SETTINGS,
    "spark.sql.maxConcurrentOutputFileWriters": 8,
}

Stage = Callable[..., DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hazeline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the driver and executors run in one process and so share a local file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this needs no Python workers."""
    payload = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        default=datetime.isoformat,
    )
    parsed_rows = from_json(lit(payload), ArrayType(schema), {"mode": "FAILFAST"})
    # The limit gives Catalyst the row count, so it can eliminate joins with an empty relation.
    return spark.range(1, numPartitions=1).select(inline(parsed_rows)).limit(len(rows))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = (
            Folder(spark, tempfile.gettempdir())
            .temporary_child(f"hazeline-{uuid.uuid4().hex}")
            .path
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that is deleted on application exit."""
    return (
        Folder(spark, get_checkpoint_folder(spark))
        .temporary_child(f"{purpose}-{uuid.uuid4().hex}")
        .path
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a staging table on shared storage and read it back. The table is deleted on application exit.

    Unlike a checkpoint, the table is compressed, columnar and provides size statistics to Catalyst.
    """
    return _materialize_in(create_scratch_folder(df.sparkSession, purpose), df)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    Pass low-cardinality columns as `partition_by` to enable partition pruning for filters on them.
    """
    with Folder(spark, get_checkpoint_folder(spark)).passing_child(
        f"{purpose}-{uuid.uuid4().hex}"
    ) as folder:
        yield lambda df, partition_by=None: _materialize_in(
            folder.path, df, partition_by
        )


def _materialize_in(
    folder: str, df: DataFrame, partition_by: Sequence[str] | None = None
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    with default_settings(
        df.sparkSession,
        _PARTITIONED_STAGING_SETTINGS if partition_by else _STAGING_SETTINGS,
    ):
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    # Let AQE coalesce partitions; otherwise each use of even a tiny cache runs one task per shuffle partition.
    with default_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings until the context exits. Values already set on the session take precedence."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def quick_listing(spark: SparkSession, path: str) -> Iterator[None]:
    """Reduce file listing overhead under `path`. Above 32 folders, Spark defaults to one task per folder."""
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {f"{prefix}.parallelism": spark.sparkContext.defaultParallelism}
    if Folder(spark, path).lists_quickly:
        settings[f"{prefix}.threshold"] = _PARALLEL_LISTING_THRESHOLD
    with default_settings(spark, settings):
        yield
