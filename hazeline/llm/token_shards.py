"""Storage of a tokenized corpus as compressed shards with random access to individual documents.

Each task writes one shard: a seekable Zstandard file with one frame per document and a final frame that
lists the document ids as JSON. A document's frame holds its tokens as little-endian unsigned 32-bit
integers. The Parquet table `manifest` lists the shards in order.

Each task attempt uses a unique file name, and a shard becomes visible only once Spark commits its manifest
row. Executor loss or speculative execution can therefore leave at most an orphaned file. The directory
must be accessible to all executors and on a filesystem that PyArrow supports.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sort_array,
    spark_partition_id,
    struct,
)

from hazeline.functions.arrays import count_below
from hazeline.llm import batches
from hazeline.llm.seekable import SeekableReader, SeekableWriter
from hazeline.llm.tokenization import TOKEN_DTYPE, Vocabulary, sort_by_doc_id
from hazeline.session import shuffle_partitions
from hazeline.sources.filesystem import Folder

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, documents long, tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_BUFFER_BYTES = 2**20


def write_token_shards(
    docs: DataFrame, vocabulary: Vocabulary, output_dir: str
) -> None:
    """Tokenize all documents and write them in `doc_id` order to `output_dir`, which must be empty or not exist.

    Null or empty text is encoded as just the end-of-document token. All rows are written, including duplicates.
    Null ids sort last, and texts with the same id are ordered deterministically. Empty input gives an empty manifest.
    """
    target = Folder(docs.sparkSession, output_dir)
    if not target.is_empty():
        raise FileExistsError(output_dir)
    target.create()
    shards_df = sort_by_doc_id(docs).mapInArrow(
        partial(_write_shard, vocabulary, target.address), _MANIFEST_SCHEMA
    )
    shards_df.withColumn("shard", spark_partition_id()).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_shards(
    spark: SparkSession, input_dir: str, requested_df: DataFrame | None = None
) -> DataFrame:
    """Read tokenized documents as `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    If `requested_df` is given, only the frames for its `doc_id`s are read and decompressed. Null and unknown
    ids are ignored, and requested ids are deduplicated. A frame checksum mismatch fails the job.
    """
    address = Folder(spark, input_dir).address
    # The manifest has at most one row per shuffle partition of the job that wrote it.
    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, shard int").parquet(
        f"{input_dir}/manifest"
    )
    shards_df = manifest_df.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    )
    if requested_df is not None:
        shards_df = shards_df.join(
            _assign_ids_to_shards(manifest_df, requested_df), "shard"
        )
    num_partitions = max(1, min(manifest_df.count(), shuffle_partitions(spark)))
    return shards_df.repartition(num_partitions).mapInArrow(
        partial(_read_shards, address), _DOCUMENTS_SCHEMA
    )


def _assign_ids_to_shards(manifest_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return the requested ids within each shard's id range. Rows with the same id can span multiple shards."""
    ranges_df = manifest_df.filter(col("first_id").isNotNull()).select(
        struct("shard", "first_id", "last_id").alias("one")
    )
    sorted_ranges = sort_array(collect_list("one"))
    shard_ids, first_ids, last_ids = (
        ranges_df.agg(sorted_ranges[name]).scalar()
        for name in ("shard", "first_id", "last_id")
    )
    doc_id = col("doc_id")
    ids_df = (
        requested_df.select(doc_id.cast("long")).filter(doc_id.isNotNull()).distinct()
    )
    ids_df = ids_df.withColumns(
        {"numbers": shard_ids, "firsts": first_ids, "lasts": last_ids}
    )
    start_idx = count_below(col("lasts"), doc_id)
    stop_idx = count_below(col("firsts"), doc_id.cast("decimal(20)") + 1)
    assignments_df = ids_df.select(
        "doc_id",
        explode(F.slice("numbers", start_idx + 1, stop_idx - start_idx)).alias("shard"),
    )
    return assignments_df.groupBy("shard").agg(collect_list("doc_id").alias("wanted"))


def _locate(address: str, filename: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(address).scheme == "file":
        return fs.LocalFileSystem(), f"{address.removeprefix('file:')}/{filename}"
    return fs.FileSystem.from_uri(f"{address.replace('s3a://', 's3://', 1)}/{filename}")


def _write_shard(
    vocabulary: Vocabulary, address: str, part: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoded_batches = vocabulary.encode(part)
    first_batch = next(encoded_batches, None)
    if first_batch is None:
        return
    filename = f"tokens-{uuid.uuid4().hex}.zst"
    doc_ids = []
    num_tokens = 0
    filesystem, path = _locate(address, filename)
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        writer = SeekableWriter(stream)
        for batch, token_ids, offsets in chain([first_batch], encoded_batches):
            for doc_tokens in np.split(token_ids, offsets[1:-1]):
                writer.add(doc_tokens.tobytes())
            doc_ids += batch["doc_id"].to_pylist()
            num_tokens += len(token_ids)
        writer.add(json.dumps(doc_ids).encode())
        writer.finish()
    id_range = pc.min_max(pa.array(doc_ids, pa.int64())).as_py()
    stats = {
        "first_id": id_range["min"],
        "last_id": id_range["max"],
        "documents": len(doc_ids),
        "tokens": num_tokens,
    }
    yield pa.record_batch(
        {
            "file": [filename],
            **{name: pa.array([value], pa.int64()) for name, value in stats.items()},
        }
    )


def _read_shards(
    address: str, part: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in part):
        filesystem, path = _locate(address, shard["file"])
        with filesystem.open_input_file(path) as file:
            reader = SeekableReader(file)
            sizes = reader.sizes[:-1]
            doc_ids = pa.array(json.loads(reader.frame(len(sizes))), pa.int64())
            starts = (
                shard["start"]
                + batches.lengths_to_offsets(sizes) // TOKEN_DTYPE.itemsize
            )
            frame_idx = np.arange(len(sizes))
            if "wanted" in shard:
                frame_idx = np.flatnonzero(
                    pc.is_in(doc_ids, pa.array(shard["wanted"], pa.int64()))
                )
            batch_ids = np.cumsum(sizes[frame_idx]) // batches.SLICE_BYTES
            for batch_frames in np.split(
                frame_idx, np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                token_ids = pa.array(
                    map(reader.frame, batch_frames.tolist()), pa.binary()
                )
                columns = [
                    doc_ids.take(batch_frames),
                    starts[batch_frames],
                    sizes[batch_frames] // TOKEN_DTYPE.itemsize,
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )
