"""Parse CSV records into typed readings.

A record is a row with `line_text`, its file's `arrived_at`, and its file's `header` as returned by
`parse_header`. Other columns, such as `file_id` and `line_no`, pass through. All file layouts share one query plan.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    inline,
    isnull,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from hazeline.functions.cells import (
    header_names,
    is_missing,
    original_row_json,
    parse_measure,
    parse_timestamp,
    has_balanced_quotes,
    split_csv_line,
)
from hazeline.rules import POLLUTANTS
from hazeline.schemas import CSV_COLUMNS, MAX_TEXT_LENGTHS

UNKNOWN_STATION = "UNKNOWN"

_KNOWN_HEADERS = list(CSV_COLUMNS.values())


def parse_header(line: Column) -> Column:
    """Parse a header line, once per file, into the metadata needed to parse the file's records.

    `names` holds the column names and `places` the indices of the nine known columns, -1 if absent.
    `distinct_names` and `first_places` do the same for all columns. Duplicate names use the first occurrence.
    """

    def build_header_struct(names: Column) -> Column:
        def find_indices(lookup_names: Column) -> Column:
            return transform(
                lookup_names, lambda name: array_position(names, name).cast("int") - 1
            )

        return struct(
            names.alias("names"),
            size(names).alias("width"),
            find_indices(lit(_KNOWN_HEADERS)).alias("places"),
            array_distinct(names).alias("distinct_names"),
            find_indices(array_distinct(names)).alias("first_places"),
        )

    # Transform a one-element array so the line is split once rather than once per name.
    return transform(array(header_names(line)), build_header_struct)[0]


def _select_evaluated_once(
    df: DataFrame, passthrough_columns: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    # Catalyst inlines a projected expression into every filter that uses it. A generator prevents this.
    row = struct(
        *passthrough_columns, *(column.alias(name) for name, column in columns.items())
    )
    return df.select(inline(array(row)))


def _with_cells(
    records: DataFrame, passthrough_columns: Sequence[str], with_json: bool
) -> DataFrame:
    """Return `passthrough_columns` plus `cells`, the header's `places`, `well_formed` and an optional JSON copy."""
    line = col("line_text")
    header_fields = [
        "width",
        "places",
        *(("distinct_names", "first_places") if with_json else ()),
    ]
    header = {name: col("header")[name] for name in header_fields}
    tokenized = _select_evaluated_once(
        records, passthrough_columns, {"cells": split_csv_line(line), **header}
    )
    derived_columns = {
        "well_formed": (size("cells") == col("width")) & has_balanced_quotes(line)
    }
    if with_json:
        derived_columns["original_row_data"] = original_row_json(
            col("distinct_names"), col("first_places"), col("cells")
        )
    return tokenized.withColumns(derived_columns)


def parse_records(
    records: DataFrame, time_formats: Sequence[str] = (), keep_original: bool = False
) -> DataFrame:
    """Add the nine typed reading columns and a reject `reason`, which is null for valid records.

    Cells map to columns by exact header name. Without a timestamp column, the file's arrival time is used;
    a missing station code or name defaults to UNKNOWN. The reason is the first match among malformed_row,
    bad_timestamp, bad_number and too_long. `keep_original` adds the JSON copy `original_row_data`.
    """
    passthrough_columns = [name for name in records.columns if name != "header"]
    tokenized = _with_cells(records, passthrough_columns, keep_original)
    if keep_original:
        passthrough_columns.append("original_row_data")
    cell_exprs = (
        f"get(cells, places[{index}]) AS _{name}"
        for index, name in enumerate(CSV_COLUMNS)
    )
    extracted = tokenized.selectExpr(*passthrough_columns, "well_formed", *cell_exprs)
    typed = _select_evaluated_once(
        extracted, extracted.columns, _typed_values(time_formats)
    )
    return typed.withColumn("reason", _reject_reason()).selectExpr(
        *passthrough_columns, *CSV_COLUMNS, "reason"
    )


def _cell(name: str) -> Column:
    return col(f"_{name}")


def _typed_values(time_formats: Sequence[str]) -> dict[str, Column]:
    raw_timestamp = _cell("measurement_date")
    return {
        "measurement_date": when(raw_timestamp.isNull(), col("arrived_at")).otherwise(
            parse_timestamp(raw_timestamp, time_formats)
        ),
        **{
            name: when(is_missing(_cell(name)), UNKNOWN_STATION).otherwise(_cell(name))
            for name in MAX_TEXT_LENGTHS
        },
        **{name: parse_measure(_cell(name)) for name in POLLUTANTS},
    }


def _reject_reason() -> Column:
    has_bad_number = reduce(
        or_, (isnull(name) & ~is_missing(_cell(name)) for name in POLLUTANTS)
    )
    is_too_long = reduce(
        or_, (length(name) > limit for name, limit in MAX_TEXT_LENGTHS.items())
    )
    return (
        when(~col("well_formed"), "malformed_row")
        .when(isnull("measurement_date"), "bad_timestamp")
        .when(has_bad_number, "bad_number")
        .when(is_too_long, "too_long")
    )


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of `parse_records` into accepted readings and rejected records."""
    is_rejected = col("reason").isNotNull()
    return parsed.filter(~is_rejected).drop("reason", "line_text"), parsed.filter(
        is_rejected
    ).drop(*CSV_COLUMNS)


def records_to_json(records: DataFrame) -> DataFrame:
    """Serialize every well-formed record to JSON, including unknown columns and invalid values."""
    serialized = _with_cells(
        records, ["file_id", "line_no", "line_text"], with_json=True
    )
    return serialized.filter("well_formed").select(
        "file_id", "line_no", "original_row_data"
    )


def build_header_report(files: DataFrame) -> DataFrame:
    """Replace `header` with the names of missing known columns and the count of unknown columns."""
    missing_columns = array_except(lit(_KNOWN_HEADERS), "header.names")
    unknown_columns = F.filter("header.names", lambda name: ~name.isin(_KNOWN_HEADERS))
    report_columns = {
        "absent_columns": array_join(missing_columns, ","),
        "unknown_columns": size(unknown_columns).cast("long"),
    }
    return files.withColumns(report_columns).drop("header")
