"""Prefilter a large table before a shuffle join with a much smaller one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Caps the broadcast at this many bucket ids (about 50 MB), regardless of either table's size.
NUM_BUCKETS = 2**21


def bloom_prefilter(
    df: DataFrame,
    lookup: DataFrame,
    *keys: Column | str,
    num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Keep every row whose `keys` occur in `lookup`, plus a few false positives, without shuffling `df`.

    This works like a single-hash Bloom filter, so an exact join must follow. Spark injects its own runtime
    filters only into joins with a selective predicate, and never below an aggregate or a window. Having
    more distinct keys than `num_buckets` only raises the false positive rate. Key columns must have the
    same types on both sides; null keys match each other.
    """
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    lookup_buckets = lookup.select(bucket.alias("_slot")).distinct()
    return df.join(broadcast(lookup_buckets), bucket == col("_slot"), "left_semi")
