"""Replay stored readings through a streaming job, to backfill its state or to test it."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery


def replay(
    raw: DataFrame,
    path: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `raw` by appending it to `path` in `num_batches` batches, in id order.

    After each write, `start_query` is called with a stream over `path`. The query must stop once it has
    caught up, so every later batch is processed by a restart from the checkpoint.
    """
    min_id, max_id = (bound or 0 for bound in raw.agg(F.min("id"), F.max("id")).first())
    boundaries = [
        min_id + (max_id + 1 - min_id) * index // num_batches
        for index in range(num_batches + 1)
    ]
    for start_id, end_id in pairwise(boundaries):
        raw.filter(col("id").between(start_id, end_id - 1)).write.mode(
            "append"
        ).parquet(path)
        start_query(
            raw.sparkSession.readStream.schema(raw.schema).parquet(path)
        ).awaitTermination()
