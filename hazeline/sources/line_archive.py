"""CSV files archived as a table of lines: `file_id`, `line_no`, `file_name`, `arrived_at` and `line_text`.

A file's first row holds its header and provides its name and arrival time. Files are processed in
bounded chunks, so that a very large file doesn't end up in a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat, lit, struct, xxhash64

from hazeline.functions.cells import is_blank
from hazeline.functions.times import time_literal
from hazeline.operators.records import parse_header
from hazeline.session import cached, shuffle_partitions
from hazeline.sources.csv_folder import FILE_COLUMNS, manifest
from hazeline.sources.table import isolated_writer

# Lines per chunk for the header join, and lines per restored file (about 10 MB).
CHUNK_LINES = 5_000
FILE_LINES = 100_000

_CHUNK_KEY = ["file_id", "piece"]


def _assign_chunks(lines: DataFrame, piece_lines: int) -> DataFrame:
    # Line 1 also falls into chunk 0, because integer division truncates towards zero.
    return lines.withColumn(
        "piece", call_function("div", col("line_no") - 2, lit(piece_lines))
    )


def _chunk_headers(chunks: DataFrame) -> DataFrame:
    first_line = struct(
        col("line_no").alias("header_no"),
        col("line_text").alias("header"),
        "file_name",
        "arrived_at",
    )
    chunk_starts = chunks.groupBy(*_CHUNK_KEY).agg(F.min(first_line).alias("first"))
    return chunk_starts.withColumn(
        "first", F.min("first").over(Window.partitionBy("file_id"))
    ).select(*_CHUNK_KEY, "first.*")


def _lines_after_header(chunks: DataFrame, headers: DataFrame) -> DataFrame:
    lines = chunks.select(*_CHUNK_KEY, "line_no", "line_text")
    return lines.join(headers, _CHUNK_KEY).filter(col("line_no") > col("header_no"))


def archived_records(lines: DataFrame, piece_lines: int = CHUNK_LINES) -> DataFrame:
    """Return each archived record with its file's header, in the format `parse_records` expects."""
    chunks = _assign_chunks(lines, piece_lines)
    headers = _chunk_headers(chunks).withColumn("header", parse_header(col("header")))
    records = _lines_after_header(chunks.filter(~is_blank(col("line_text"))), headers)
    return records.select(*FILE_COLUMNS, "line_no", "line_text")


def restore_files(
    lines: DataFrame,
    folder: str,
    arrived_after: datetime | None = None,
    arrived_by: datetime | None = None,
    piece_lines: int = FILE_LINES,
) -> None:
    """Restore archived files to `folder` for loading, optionally filtered by arrival time.

    A large file is split into chunks that each repeat the header. The folder's manifest preserves the ids,
    names, arrival times and line numbers, and lets a stream read all chunks of a file in one batch.
    """
    num_partitions = shuffle_partitions(lines.sparkSession)
    chunks = _assign_chunks(lines, piece_lines)
    headers = _chunk_headers(chunks).withColumn("file", xxhash64(*_CHUNK_KEY))
    if arrived_after:
        headers = headers.filter(col("arrived_at") > time_literal(arrived_after))
    if arrived_by:
        headers = headers.filter(col("arrived_at") <= time_literal(arrived_by))
    with cached(headers):
        # Write the manifest first: a stream may pick up the files as soon as they appear.
        manifest_cols = {
            "subfolder": concat(lit("file="), "file"),
            "lines_before": col("piece") * piece_lines,
        }
        manifest(lines.sparkSession, folder).append(
            headers.withColumns(manifest_cols).hint("rebalance")
        )
        header_lines = headers.select(
            "file", col("header_no").alias("line_no"), "header"
        )
        data_lines = chunks.join(headers, _CHUNK_KEY).filter(
            col("line_no") > col("header_no")
        )
        all_lines = data_lines.select("file", "line_no", "line_text").union(
            header_lines
        )
        ordered = (
            all_lines.repartition(num_partitions, "file")
            .sortWithinPartitions("file", "line_no")
            .drop("line_no")
        )
        isolated_writer(ordered).option("maxRecordsPerFile", 0).partitionBy(
            "file"
        ).text(folder, lineSep="\r\n")
