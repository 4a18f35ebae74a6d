"""Deterministic sums, means and rounding that are independent of row order.

Means of decimal measurements often fall exactly halfway between two hundredths. With a plain sum,
floating-point error would decide how these ties round, so results would vary with partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, rint, signum, try_divide, when

# Tolerances for treating a value just below a half as a tie: absolute (in hundredths) and relative (last two bits).
_ABSOLUTE_TOLERANCE = 1e-8
_RELATIVE_TOLERANCE = 2.0**-51

# Doubles of this magnitude or more cannot resolve hundredths, and scaling them up could overflow.
_LARGE_VALUE_THRESHOLD = 2.0**46
# One thousandth in a scaled sum. Scaling by a power of two loses no precision and keeps any sum of doubles finite.
_THOUSANDTH = 2.0**-74


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def round2(value: Column | str) -> Column:
    """Round to two decimals, ties away from zero, ignoring floating-point error beyond the tenth decimal."""
    value = _to_column(value)
    hundredths = rint(
        value * (100 * (1 + _RELATIVE_TOLERANCE)) + signum(value) * _ABSOLUTE_TOLERANCE
    )
    # Adding zero normalizes -0.0 to 0.0 so it is not displayed as -0.00.
    rounded = hundredths / 100 + 0.0
    return when(F.abs(value) < _LARGE_VALUE_THRESHOLD, rounded).otherwise(value)


def exact_sum(value: Column | str, weight: Column | None = None) -> Column:
    """Aggregate values with up to nine decimals into a scaled sum for `mean_of_sum`.

    Each value is counted once, or `weight` times if given, and split into integer thousandths and billionths.
    Doubles add integers much faster than decimals do and are exact up to 2^53, beyond which the last digit
    is lost. The resulting sums are additive.
    """
    value = _to_column(value)
    thousandths = value * 1e3
    high_part = when(
        F.abs(value) < _LARGE_VALUE_THRESHOLD, rint(thousandths) * _THOUSANDTH
    ).otherwise(value * (1e3 * _THOUSANDTH))
    billionths = nanvl(rint((thousandths - rint(thousandths)) * 1e6), lit(0.0))
    if weight is not None:
        high_part = high_part * weight
        billionths = billionths * weight
    return F.sum(high_part) + F.sum(billionths) / 1e6 * _THOUSANDTH


def mean_of_sum(total: Column, count: Column) -> Column:
    """Compute the mean from an `exact_sum` total and a count, or null if there are no rows."""
    return try_divide(total, count * (1e3 * _THOUSANDTH))


def rounded_mean_of_sum(total: Column, count: Column) -> Column:
    """Return `mean_of_sum` rounded to two decimals."""
    return round2(mean_of_sum(total, count))


def exact_mean(value: Column | str) -> Column:
    """Compute a group's unrounded mean. Groups with the same true mean produce the same double."""
    value = _to_column(value)
    return mean_of_sum(exact_sum(value), F.count(value))


def rounded_mean(value: Column | str) -> Column:
    """Compute a group's mean rounded to two decimals, ties away from zero."""
    return round2(exact_mean(value))


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(count * 100.0, total)


def rounded_percentage(count: Column, total: Column) -> Column:
    """Return `percentage` rounded to two decimals, ties away from zero."""
    return F.round(try_divide(count * 1e4, total)) / 100
