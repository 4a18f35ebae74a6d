"""Parse CSV lines into cells and cells into typed values. Invalid input returns null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    get,
    length,
    lit,
    map_from_arrays,
    nanvl,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    to_json,
    transform,
    trim,
    try_to_timestamp,
    when,
)

from hazeline.functions.times import as_wall_clock

# Missing-value markers written by spreadsheets and data loggers.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A field ends at the next unquoted comma. Possessive quantifiers keep matching linear-time on long lines.
_CSV_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
_NON_NUMERIC_PATTERN = r"[^0-9.eE +-]"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}([-/])\d\d\1\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted strings.

    `from_csv` is unsuitable because it requires one schema for all rows and pads or truncates lines to fit.
    Each input file has its own header, and field count mismatches must be detected.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def has_balanced_quotes(line: Column) -> Column:
    """Check whether a line contains an even number of double quotes."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return ~line.contains('"') | (quote_count.bitwiseAND(1) == 0)


def header_names(line: Column) -> Column:
    """Parse the column names from a header line, stripping any leading byte-order mark."""
    return split_csv_line(regexp_replace(line, "\\A\ufeff", ""))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Such lines are not records."""
    return trim(line) == ""


def is_missing(cell: Column) -> Column:
    """Check whether a cell is null, empty or a missing-value marker."""
    return cell.isNull() | (find_in_set(trim(cell), lit(",".join(MISSING_MARKERS))) > 0)


def parse_measure(cell: Column) -> Column:
    """Parse a cell as a finite double, or return null. A plain cast would also accept `Infinity` or `1d`."""
    number = when(
        (cell != "") & ~cell.rlike(_NON_NUMERIC_PATTERN), cell.try_cast("double")
    )
    # Modulo infinity preserves finite values and turns overflows into NaN without parsing the cell twice.
    return nanvl(number % float("inf"), lit(None))


def parse_timestamp(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a cell as a `timestamp_ntz`, or return null.

    Accepts yyyy-MM-dd or yyyy/MM/dd, followed by a space or T, then HH:mm with optional seconds.
    `formats` lists fallback Spark datetime patterns to try in order.
    """
    text = trim(cell)
    parsed = when(
        text.rlike(_TIMESTAMP_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz"),
    )
    # An explicit offset makes parsing independent of the session time zone.
    utc_text = concat(text, lit(" Z"))
    fallbacks = (
        as_wall_clock(try_to_timestamp(utc_text, lit(f"{pattern} X")))
        for pattern in formats
    )
    return coalesce(parsed, *fallbacks)


def original_row_json(names: Column, indices: Column, cells: Column) -> Column:
    """Build a JSON object mapping `names` to the unmodified cells at `indices`. Empty cells become null."""
    values = transform(
        indices, lambda index: when(get(cells, index) != "", get(cells, index))
    )
    return to_json(map_from_arrays(names, values))
