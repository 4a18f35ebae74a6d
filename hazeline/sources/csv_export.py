"""Export of row-limited reports to a single CSV file."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline.sources.filesystem import Folder

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, directory: str, as_of: datetime) -> str:
    """Write `df` to `pollution_data_<yyyyMMdd_HHmmss>.csv`, preserving row order, and return the path.

    A single task writes the file, so apply a limit first. Nulls are written as empty fields and empty
    strings as `""`. An existing export with the same timestamp is never overwritten.
    """
    folder = Folder(df.sparkSession, directory)
    target = folder.child(f"pollution_data_{as_of:%Y%m%d_%H%M%S}.csv").path
    staging_folder = folder.temporary_child(f".export-{uuid.uuid4().hex}").child("rows")
    df.coalesce(1).write.options(**_DIALECT, maxRecordsPerFile=0).csv(
        staging_folder.path
    )
    (part_file,) = (name for name in staging_folder.names() if name.startswith("part-"))
    staging_folder.move_entry(part_file, target)
    return target


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV file, distinguishing nulls from empty strings."""
    # Empty fields parse as null with any nullValue, but the default would also turn `""` into null.
    options = {
        "nullValue": "\0",
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_DIALECT, **options).csv(path)
