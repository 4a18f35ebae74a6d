"""Verify that the raw table is append-only using per-load checksums.

Each load is recorded with its row count and a checksum over all columns. Neither depends on row order
or file layout. This detects accidental changes, such as an overwrite or a lost file, but does not
protect against tampering by someone who can also rewrite the checksums.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, xxhash64

from hazeline.plans.verify import IntegrityError
from hazeline.schemas import RAW, LOAD_CHECKSUMS
from hazeline.session import cached
from hazeline.sources.store import Store

INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
UNRECORDED = "unsealed"


def compute_load_checksums(raw: DataFrame) -> DataFrame:
    """Return one row per load with its `loaded_at`, row count (`readings`) and `checksum`."""
    # xxhash64 skips nulls, so hash the null flags too to detect a value moving to an adjacent null column.
    row_hash = xxhash64(*RAW.names, *map(isnull, RAW.names)).cast(
        LOAD_CHECKSUMS["checksum"].dataType
    )
    return raw.groupBy("loaded_at").agg(
        F.count("*").alias("readings"), F.sum(row_hash).alias("checksum")
    )


def compare_load_checksums(raw: DataFrame, checksums: DataFrame) -> DataFrame:
    """Return current load checksums with `sealed_readings` and a `status`: intact, altered, missing or unsealed."""
    recorded_df = checksums.withColumnsRenamed(
        {"readings": "sealed_readings", "checksum": "sealed_checksum"}
    )
    is_unchanged = (col("readings") == col("sealed_readings")) & (
        col("checksum") == col("sealed_checksum")
    )
    status = (
        when(isnull("sealed_readings"), UNRECORDED)
        .when(isnull("readings"), MISSING)
        .when(is_unchanged, INTACT)
        .otherwise(ALTERED)
    )
    return (
        compute_load_checksums(raw)
        .join(recorded_df, "loaded_at", "full")
        .withColumn("status", status)
        .drop("sealed_checksum")
    )


def verify_and_record_checksums(store: Store) -> int:
    """Verify existing checksums, record those of new loads and return the number added. Run this between loads.

    Raises:
        IntegrityError: A load with a recorded checksum has changed or is missing.
    """
    with cached(
        compare_load_checksums(store.raw.read(), store.seals.read())
    ) as loads_df:
        mismatched_df = loads_df.filter(col("status").isin(ALTERED, MISSING))
        count, earliest = mismatched_df.agg(F.count("*"), F.min("loaded_at")).first()
        if count:
            raise IntegrityError(
                f"{count} sealed loads of the raw table have changed, the first of {earliest}."
            )
        return store.seals.append(
            loads_df.filter(col("status") == UNRECORDED).hint("rebalance")
        ).rows
