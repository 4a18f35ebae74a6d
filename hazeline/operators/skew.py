"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. It skips
the usual case here, where one side is an aggregate on the join key, and it never splits a window partition.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, pmod, sequence, when, xxhash64

from hazeline.session import shuffle_partitions

SALT = "_salt"

# A key with at most this many rows is never worth salting.
MIN_HOT_ROWS = 4000
_SLOTS_PER_TASK = 32
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than the average shuffle partition, and the number of salts for each.

    Rows are counted per hash bucket, so the histogram size depends on the number of shuffle partitions,
    not on key cardinality. No hot key is missed; a small key that shares a bucket with one is also salted.
    """

    slot: Column
    slots_by_salts: Mapping[int, Sequence[int]]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
    ) -> "HotKeys":
        """Detect hot keys by counting rows per hash bucket, in one pass over the key columns of `df`.

        A key with more than `max_rows` rows is hot regardless of the average partition size.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        bucket = pmod(F.hash(*keys), lit(num_partitions * _SLOTS_PER_TASK))
        bucket_counts = dict(df.groupBy(bucket).count().collect())
        skew_threshold = min(
            max(sum(bucket_counts.values()) / num_partitions, MIN_HOT_ROWS), max_rows
        )
        buckets_by_salt_count = defaultdict(list)
        for bucket_id, row_count in bucket_counts.items():
            if row_count > skew_threshold:
                buckets_by_salt_count[
                    2
                    ** math.ceil(
                        math.log2(_SALTS_PER_TASK * row_count / skew_threshold)
                    )
                ].append(bucket_id)
        return cls(bucket, dict(buckets_by_salt_count))

    def __bool__(self) -> bool:
        return bool(self.slots_by_salts)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key has more than one salt."""
        return self._salts() > 1

    def scatter(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts, derived from `row_key` so task retries are deterministic."""
        salt = pmod(xxhash64(*row_key), self._salts()).cast("int") if self else lit(0)
        return df.withColumn(SALT, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return df.withColumn(
            SALT, explode(sequence(lit(0), self._salts() - 1)) if self else lit(0)
        )

    def _salts(self) -> Column:
        cases = [
            when(self.slot.isin(buckets), salt_count)
            for salt_count, buckets in self.slots_by_salts.items()
        ]
        return coalesce(*cases, lit(1))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_key: Sequence[str] = ("id",),
) -> DataFrame:
    """Equi-join a potentially skewed `facts` table to a `lookup` table with few rows per key.

    Only hot keys are salted, so lookup replication is minimal. `facts` is read twice and should be a
    scan or a checkpoint. `row_key` lists columns that uniquely identify its rows, and the join keys must
    have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup rows of hot keys.")
    hot_keys = HotKeys.find(facts, keys)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    return (
        hot_keys.scatter(facts, row_key)
        .join(hot_keys.replicate(lookup), [*keys, SALT], how)
        .drop(SALT)
    )
