"""Duplicate detection for hashes at a scale of about one per corpus word, where duplicates are rare.

Shuffling one row per hash would move several times the size of the text. Instead, hashes are partitioned
into task-sized buckets, and each batch emits one compressed row per bucket. When there are so many
buckets that these rows would be nearly empty, radix partitioning runs over two or more shuffles, each of
which determines one digit of the bucket id.

To avoid skew, all but the first occurrence of a hash are marked as duplicates and salted across all
buckets before each shuffle. A hash's own bucket therefore receives it at most once from each sender.

A task's partitioning depends only on its input rows, not on their order. A task retried after executor
loss is therefore consistent with the buckets that have already been processed.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData

from hazeline.llm.batches import splitmix64, split_batches
from hazeline.session import shuffle_partitions

BUCKET_SIZE = 2**20
MAX_FAN_OUT = 2**14

# Row indices of an integer matrix with one column per occurrence; the position fills all rows from _PLACE on.
_HASH, _ROUTE, _STATE, _PLACE = range(4)
_ALONE, _FIRST, _LATER = range(3)

_BLOCKS_SCHEMA = "bucket int, block binary"


@dataclass(frozen=True)
class Occurrences:
    """Hashed items and their positions. A position is an integer tuple; `places` holds one array per component.

    Two items are treated as equal if their `hashes` match and their `routes` map to the same bucket. Routing
    by a second, independent hash keeps the false positive rate from growing with the corpus.
    """

    hashes: np.ndarray
    routes: np.ndarray
    places: Sequence[np.ndarray]


def find_duplicate_hashes(
    docs: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Occurrences],
    position_cols: Sequence[str],
    estimated_count: int,
    bucket_size: int = BUCKET_SIZE,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return `hash`, the position columns and `is_first` for each occurrence of a hash found at multiple positions.

    `extract_occurrences` is applied to each batch of `docs`, whose `text` must not be null. `estimated_count`
    is the approximate number of occurrences and is only used to size the buckets. An occurrence listed twice
    is not a duplicate of itself, but may be returned twice.
    """
    num_buckets = max(1, math.ceil(estimated_count / bucket_size))
    num_shuffles = max(1, math.ceil(math.log(num_buckets, max_fan_out)))
    fan_out = math.ceil(num_buckets ** (1 / num_shuffles))
    num_buckets = fan_out**num_shuffles

    def partition_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = _as_matrix(extract_occurrences(batch), num_buckets)
        source_bucket = xxhash.xxh3_64_intdigest(matrix[:, :1].tobytes()) % num_buckets
        return _radix_partition(
            matrix, source_bucket, fan_out, num_buckets, num_buckets
        )

    def make_repartitioner(num_routes: int) -> Callable[[pa.Table], pa.Table]:
        def repartition_bucket(blocks: pa.Table) -> pa.Table:
            return pa.table(
                _radix_partition(
                    _decompress_matrix(blocks),
                    blocks["bucket"][0].as_py(),
                    fan_out,
                    num_buckets,
                    num_routes,
                )
            )

        return repartition_bucket

    def emit_duplicates(blocks: pa.Table) -> pa.Table:
        matrix = _decompress_matrix(blocks)
        matrix = matrix[:, _mark_duplicates(matrix) & (matrix[_STATE] != _ALONE)]
        return pa.table(
            [matrix[_HASH], *matrix[_PLACE:], matrix[_STATE] == _FIRST],
            [*column_names, "is_first"],
        )

    column_names = ["hash", *position_cols]
    blocks_df = docs.sortWithinPartitions(*docs.columns).mapInArrow(
        lambda partition: map(partition_batch, split_batches(partition)), _BLOCKS_SCHEMA
    )
    for remaining in range(num_shuffles - 1, 0, -1):
        blocks_df = _group_by_bucket(blocks_df, num_buckets).applyInArrow(
            make_repartitioner(fan_out**remaining), _BLOCKS_SCHEMA
        )
    schema = ", ".join([*(f"{name} long" for name in column_names), "is_first boolean"])
    return _group_by_bucket(blocks_df, num_buckets).applyInArrow(
        emit_duplicates, schema
    )


def _group_by_bucket(blocks_df: DataFrame, num_buckets: int) -> GroupedData:
    """Group by bucket, assigning the equal-sized buckets to tasks round-robin; hash partitioning would cause skew."""
    return blocks_df.repartitionById(
        min(num_buckets, shuffle_partitions(blocks_df.sparkSession)), "bucket"
    ).groupBy("bucket")


def _as_matrix(occurrences: Occurrences, num_buckets: int) -> np.ndarray:
    states = np.broadcast_to(_ALONE, len(occurrences.hashes))
    return np.stack(
        [
            occurrences.hashes,
            occurrences.routes % num_buckets,
            states,
            *occurrences.places,
        ],
        dtype=np.int64,
        casting="unsafe",
    )


def _mark_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Update the states of hashes with multiple positions in place; return a mask that drops redundant entries."""
    order = np.argsort(matrix[_HASH])
    equals_next = np.diff(matrix[_HASH, order]) == 0
    shares_hash = np.zeros(len(order), bool)
    shares_hash[order[1:][equals_next]] = shares_hash[order[:-1][equals_next]] = True
    candidates = np.flatnonzero(shares_hash & (matrix[_STATE] != _LATER))
    keys = np.delete(matrix[:, candidates], _STATE, axis=0)
    key_order = np.lexsort(keys[::-1])
    candidates = candidates[key_order]
    differs = np.diff(keys[:, key_order]) != 0
    same_group = ~differs[:_STATE].any(axis=0)
    same_occurrence = ~differs.any(axis=0)

    group_starts = np.maximum.accumulate(
        np.where(same_group, 0, np.arange(1, len(candidates)))
    )
    confirms_duplicate = same_group & (
        ~same_occurrence | (matrix[_STATE, candidates[1:]] == _FIRST)
    )
    matrix[_STATE, candidates[1:][same_group]] = _LATER
    matrix[_STATE, candidates[group_starts[confirms_duplicate]]] = _FIRST
    is_distinct = np.ones(len(order), bool)
    is_distinct[candidates[1:][same_occurrence]] = False
    return is_distinct


def _radix_partition(
    matrix: np.ndarray,
    source_bucket: int,
    fan_out: int,
    num_buckets: int,
    num_routes: int,
) -> pa.RecordBatch:
    """Partition occurrences by the last digit of their routes (all below `num_routes`), then drop that digit."""
    distinct_idx = np.flatnonzero(_mark_duplicates(matrix))
    duplicate_idx = np.flatnonzero(matrix[_STATE] == _LATER)
    salts = reduce(
        lambda acc, component: splitmix64(acc + splitmix64(component)),
        matrix[_PLACE:, duplicate_idx],
        np.uint64(0),
    )
    matrix[_ROUTE, duplicate_idx] = (
        splitmix64(salts + splitmix64(matrix[_HASH, duplicate_idx])) % num_routes
    )
    matrix[_ROUTE], digits = np.divmod(matrix[_ROUTE], fan_out)
    order = distinct_idx[
        np.argsort(
            digits[distinct_idx].astype(np.min_scalar_type(fan_out)), kind="stable"
        )
    ]
    starts = np.flatnonzero(np.diff(digits[order], prepend=-1))
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _compress_matrix(matrix.take(indices, axis=1), compressor)
        for indices in np.split(order, starts)[1:]
    ]
    target_buckets = (source_bucket * fan_out + digits[order[starts]]) % num_buckets
    return pa.record_batch(
        {
            "bucket": target_buckets.astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _compress_matrix(matrix: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress using XOR delta encoding and byte shuffling, since adjacent positions differ in only a few bits."""
    deltas = matrix.astype("<i8")
    deltas[:, 1:] ^= matrix[:, :-1]
    byte_planes = deltas[_ROUTE:].view(np.uint8).reshape(-1, 8).T
    header = np.array(matrix.shape, "<u4").tobytes()
    return header + deltas[_HASH].tobytes() + compressor.compress(byte_planes.tobytes())


def _decompress_matrix(table: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    blocks = [block.as_buffer() for block in table["block"]]
    shapes = np.array([np.frombuffer(block, "<u4", 2) for block in blocks], np.int64)
    matrix = np.empty((shapes[0, 0], shapes[:, 1].sum()), np.int64)
    for block, submatrix in zip(
        blocks, np.hsplit(matrix, np.cumsum(shapes[:-1, 1])), strict=True
    ):
        count = submatrix.shape[1]
        byte_planes = np.frombuffer(
            decompressor.decompress(block[8 + 8 * count :]), np.uint8
        ).reshape(8, -1)
        submatrix[_HASH] = np.frombuffer(block, "<i8", count, 8)
        submatrix[_ROUTE:] = (
            np.ascontiguousarray(byte_planes.T).view("<i8").reshape(-1, count)
        )
        np.bitwise_xor.accumulate(submatrix, axis=1, out=submatrix)
    return matrix
