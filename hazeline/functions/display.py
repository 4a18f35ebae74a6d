"""Display formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    when,
)

NULL_PLACEHOLDER = "N/A"


def station_label(name: Column, code: Column) -> Column:
    """Format a station as `name (code)`, or return null if either is null."""
    return concat(name, lit(" ("), code, lit(")"))


def format_count(count: Column) -> Column:
    """Format a count with commas as thousands separators, or N/A if null."""
    return coalesce(format_number(count, 0), lit(NULL_PLACEHOLDER))


def format_measure(measure: Column) -> Column:
    """Format a measure with exactly two decimals and no thousands separators, or N/A if null."""
    return when(measure.isNull(), NULL_PLACEHOLDER).otherwise(
        format_string("%.2f", measure)
    )
