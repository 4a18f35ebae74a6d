"""Build training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

A document is split into as many maximum-length chunks as fit, and the remainder by the binary digits of
its length: 4,500 tokens become 2048 + 2048 + 256 + 128 + 16 + 4. Each chunk is a separate sequence, and
sequences of equal length form a bucket from which batches are drawn. No padding is needed, and attention
never crosses document boundaries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, spark_partition_id

from hazeline.llm import batches
from hazeline.llm.tokenization import Vocabulary, sort_by_doc_id
from hazeline.session import materialize

MAX_LENGTH = 2048

_CHUNKS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, number long, ids binary"
)


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return one row per sequence: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id` and token `ids`.

    `start` is the chunk's token offset in its document, and `doc_tokens` is the document's token count,
    including the EOS token. Sequence ids are consecutive from 0, ordered by descending length, then
    `doc_id` and `start`, so each bucket is a contiguous id range.

    A null or empty text yields a sequence of just the EOS token. Rows are not deduplicated, and rows with
    a null id sort last in their buckets.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("The greatest length must be a power of two.")
    chunks = sort_by_doc_id(docs).mapInArrow(
        partial(_tokenize_and_chunk, vocabulary, max_length), _CHUNKS_SCHEMA
    )
    chunks = materialize(chunks.withColumn("part", spark_partition_id()), "sequences")

    # Safe to broadcast: one row per length and shuffle partition, regardless of the number of documents.
    chunk_counts = chunks.groupBy("length", "part").count()
    id_offset = F.sum("count").over(Window.orderBy(desc("length"), "part")) - col(
        "count"
    )
    with_offsets = chunks.join(
        broadcast(chunk_counts.select("length", "part", id_offset.alias("before"))),
        ["length", "part"],
    )
    sequence_id = (col("before") + col("number")).alias("sequence_id")
    return with_offsets.select(
        "doc_id", "start", "length", "doc_tokens", sequence_id, "ids"
    )


def _tokenize_and_chunk(
    vocabulary: Vocabulary, max_length: int, part: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's chunks, where `number` is the partition-local index among chunks of equal length."""
    lengths = max_length >> np.arange(max_length.bit_length())
    running_counts = np.zeros(len(lengths), np.int64)
    for batch, ids, offsets in vocabulary.encode(part):
        token_counts = np.diff(offsets)
        chunk_counts = token_counts[:, None] // lengths
        chunk_counts[:, 1:] %= 2
        flat_index, chunk_index = batches.enumerate_runs(chunk_counts.ravel())
        row, bucket = np.divmod(flat_index, len(lengths))
        chunk_offsets = batches.lengths_to_offsets(lengths[bucket])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": chunk_offsets[:-1] - offsets[row],
                "length": lengths[bucket],
                "doc_tokens": token_counts[row],
                "number": (running_counts + chunk_counts.cumsum(axis=0) - chunk_counts)[
                    row, bucket
                ]
                + chunk_index,
                "ids": batches.to_binary_array(ids, chunk_offsets),
            }
        )
        running_counts += chunk_counts.sum(axis=0)
