"""Reader for a folder of delivered CSV files, each with its own header.

Spark's CSV source applies one schema to all files and doesn't expose line numbers, so the files are
scanned as text. Large files are still read in parallel: lines are numbered within each split, and a
summary with one row per split supplies the header and the line offset. The files are scanned twice,
first to build that summary, and their lines are never persisted.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    rtrim,
    split,
    substring_index,
    try_element_at,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from hazeline.functions.cells import is_blank
from hazeline.functions.times import as_wall_clock
from hazeline.operators.records import parse_records, parse_header
from hazeline.schemas import LONG, TEXT, TIME, schema
from hazeline.session import (
    cached,
    checkpoint,
    default_settings,
    literal_rows,
    quick_listing,
)
from hazeline.sources.filesystem import Folder
from hazeline.sources.table import Table

FILE_COLUMNS = ("file_id", "file_name", "arrived_at", "header")

_SPLIT_KEY = ["file_path", "file_block_start"]
_MANIFEST_SCHEMA = schema(
    subfolder=TEXT, file_id=LONG, file_name=TEXT, arrived_at=TIME, lines_before=LONG
)

# Files are hashed into buckets (lanes) that are numbered independently, so no single task processes all splits.
_LANES = 64

# Spark ignores names starting with an underscore or a dot. These are the ones expected in a delivery.
_METADATA_FILE_PATTERN = re.compile(
    r"_manifest|_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc"
)


@dataclass(frozen=True)
class Delivery:
    """A batch of input CSV files.

    Attributes:
        files: One row per file, with `FILE_COLUMNS` and its record count, `rows_extracted`.
        records: One row per non-header, non-blank line, with `FILE_COLUMNS`, `line_no`,
            `line_text` and `serial`, a non-negative ID that is unique within the delivery and
            deterministic for the same set of files.
        file_count: Row count of `files`, including empty files.
        record_count: Row count of `records`.
        unread: Maps unreadable files and folders to a reason: `hidden_name`, or
            `no_line_feeds` for CR-only line endings.
    """

    files: DataFrame
    records: DataFrame
    file_count: int
    record_count: int
    unread: Mapping[str, str]


def manifest(spark: SparkSession, folder: str) -> Table:
    """Return the folder's optional manifest of file metadata lost in copying: ID, name and arrival time.

    Each row describes the single file in a subfolder. For a continuation chunk of a larger file,
    `lines_before` is the number of lines omitted between the header and the chunk's first record.
    """
    return Table(spark, f"{folder}/_manifest", _MANIFEST_SCHEMA)


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise `FileNotFoundError` if the input folder is missing."""
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"The input folder {folder} doesn't exist.")


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the entries in `folder` that Spark ignores as hidden, excluding known metadata files."""
    path_parts = (path.split("/") for path in Folder(spark, folder).find_below("[_.]*"))
    outermost = (
        parts
        for parts in path_parts
        if not any(part.startswith(("_", ".")) for part in parts[:-1])
    )
    return [
        "/".join(parts)
        for parts in outermost
        if not _METADATA_FILE_PATTERN.fullmatch(parts[-1])
    ]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str]
) -> DataFrame:
    """Recursively read the files in `folder` as lines with source file metadata, in batch or streaming mode.

    Supports LF and CRLF line endings.
    """
    line = col("value")
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
        *(f"_metadata.{name}" for name in (*_SPLIT_KEY, "file_modification_time")),
    )


def reassemble_chunked_files(lines: DataFrame, folder: str) -> DataFrame:
    """Use the manifest to reassemble chunked files in a small batch of scanned files.

    The batch containing a file's first chunk reads all of its chunks; other batches skip them.
    """
    manifest_table = manifest(lines.sparkSession, folder)
    if not manifest_table.is_written():
        return lines
    scanned_subfolders = [
        name for (name,) in lines.select(_subfolder()).distinct().collect()
    ]
    chunks = manifest_table.read().distinct()
    is_scanned = col("subfolder").isin(scanned_subfolders)
    later_chunks = chunks.filter(col("lines_before") > 0)
    first_chunks = chunks.filter(is_scanned & (col("lines_before") == 0))
    paths = [
        f"{folder}/{row.subfolder}"
        for row in later_chunks.join(first_chunks, "file_id", "left_semi").collect()
    ]
    filtered = lines.filter(
        ~_subfolder().isin(
            [row.subfolder for row in later_chunks.filter(is_scanned).collect()]
        )
    )
    return (
        filtered.union(scan_lines(lines.sparkSession.read, paths))
        if paths
        else filtered
    )


def open_folder(spark: SparkSession, folder: str) -> AbstractContextManager[Delivery]:
    """Open the files in `folder` as a `Delivery` that is valid until the context exits."""
    require_folder(spark, folder)
    with quick_listing(spark, folder):
        lines = scan_lines(spark.read, folder)
    return open_lines(
        lines, folder, lines.inputFiles(), list_hidden_entries(spark, folder)
    )


@contextmanager
def open_lines(
    lines: DataFrame, folder: str, paths: Sequence[str] = (), hidden: Sequence[str] = ()
) -> Iterator[Delivery]:
    """Yield a `Delivery` built from `scan_lines` output, valid until the context exits.

    `lines` must be unshuffled and contain complete files. Scanned `paths` with no lines count as empty files.
    """
    spark = lines.sparkSession
    numbered = lines.withColumn("row", monotonically_increasing_id())
    # Keep file splits identical across scans, even if the executor count changes, so line numbers are stable.
    settings = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    with default_settings(spark, settings), cached(
        _describe_splits(numbered, folder)
    ) as splits:
        # Once the cache is materialized, Spark knows the summary's size and broadcasts it only if it is small.
        is_first = col("file_block_start") == 0
        cr_files = collect_list(
            when(is_first & col("one_line_with_returns"), col("file_name"))
        )
        nonempty_count, record_count, cr_files = splits.agg(
            count_if(is_first), F.sum("records"), cr_files
        ).first()

        files = splits.groupBy(*FILE_COLUMNS).agg(
            F.sum("records").alias("rows_extracted")
        )
        if len(paths) > nonempty_count:
            files = files.unionByName(
                _empty_files(paths, splits), allowMissingColumns=True
            )
        offset = col("row") - col("first_row")
        records = numbered.join(splits, _SPLIT_KEY).filter(
            ~(is_first & (offset == 0)) & ~is_blank(col("line_text"))
        )
        records = records.select(
            *FILE_COLUMNS,
            (col("first_line_no") + offset).alias("line_no"),
            "line_text",
            (col("first_serial") + offset * _LANES).alias("serial"),
        )
        unreadable = dict.fromkeys(hidden, "hidden_name") | dict.fromkeys(
            cr_files, "no_line_feeds"
        )
        yield Delivery(
            files,
            records,
            max(nonempty_count, len(paths)),
            record_count or 0,
            unreadable,
        )


def read_readings_csv(
    spark: SparkSession, path: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file or folder and parse all records with `parse_records`, for use outside the load job."""
    with open_folder(spark, path) as delivery:
        return checkpoint(parse_records(delivery.records.drop("serial"), time_formats))


def _subfolder() -> Column:
    return try_element_at(split("file_path", "/"), lit(-2))


def _file_basename() -> Column:
    return url_decode(
        replace(substring_index("file_path", "/", -1), lit("+"), lit("%2B"))
    )


def _empty_files(paths: Sequence[str], splits: DataFrame) -> DataFrame:
    # Normalize URIs without a host, which Spark reports as either scheme:/// or scheme:/.
    normalized_path = replace(col("file_path"), lit(":///"), lit(":/")).alias(
        "file_path"
    )
    all_files = literal_rows(
        splits.sparkSession, [(path,) for path in paths], schema(file_path=TEXT)
    )
    return (
        all_files.select(normalized_path)
        .subtract(splits.select(normalized_path))
        .select(
            xxhash64("file_path").alias("file_id"),
            _file_basename().alias("file_name"),
            parse_header(lit(""))
            .withField("names", array().cast("array<string>"))
            .alias("header"),
            lit(0).alias("rows_extracted"),
        )
    )


def _describe_splits(lines: DataFrame, folder: str) -> DataFrame:
    """Return one row per split with its `FILE_COLUMNS`, record count and line numbering offsets."""
    splits = lines.groupBy(*_SPLIT_KEY, "file_modification_time").agg(
        F.min("row").alias("first_row"),
        min_by("line_text", "row").alias("first_line"),
        count("*").alias("lines"),
        count_if(~is_blank(col("line_text"))).alias("filled_lines"),
    )
    key_columns = {
        "subfolder": _subfolder(),
        "lane": pmod(F.hash("file_path"), lit(_LANES)),
    }
    manifest_entries = manifest(lines.sparkSession, folder).read().distinct()
    enriched = (
        splits.withColumns(key_columns)
        .join(manifest_entries, "subfolder", "left")
        .repartition("lane")
    )
    file_window = Window.partitionBy("lane", "file_path").orderBy("file_block_start")
    lane_window = Window.partitionBy("lane").orderBy(*_SPLIT_KEY)
    file_offset, lane_offset = (
        F.sum("lines").over(window) - col("lines")
        for window in (file_window, lane_window)
    )
    has_nonblank_header = (col("file_block_start") == 0) & ~is_blank(col("first_line"))
    has_cr = rtrim(col("first_line"), lit("\r")).contains("\r")
    return enriched.withColumn("header", first("first_line").over(file_window)).select(
        *_SPLIT_KEY,
        coalesce("file_id", xxhash64("file_path")).alias("file_id"),
        coalesce("file_name", _file_basename()).alias("file_name"),
        coalesce("arrived_at", as_wall_clock(col("file_modification_time"))).alias(
            "arrived_at"
        ),
        parse_header(col("header")).alias("header"),
        "first_row",
        (coalesce("lines_before", lit(0)) + file_offset + 1).alias("first_line_no"),
        (lane_offset * _LANES + col("lane")).alias("first_serial"),
        (col("filled_lines") - has_nonblank_header.cast("long")).alias("records"),
        (has_cr & (col("lines") == 1) & lead("lines").over(file_window).isNull()).alias(
            "one_line_with_returns"
        ),
    )
