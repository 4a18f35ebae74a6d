"""AQI levels and categories, data quality flags and compliance bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from hazeline.rules import (
    CATEGORIES,
    CLEAN,
    DEFAULT_RULES,
    INCOMPLETE,
    OUTLIER,
    PM25_BOUNDS,
    UNKNOWN_CATEGORY,
    Rules,
)

# Minimum percentage of days with good air quality for the green and yellow bands.
GREEN_THRESHOLD = 80
YELLOW_THRESHOLD = 60


def _bucketize(
    pm25: Column, bounds: Sequence[float], labels: Sequence[int | str]
) -> Column:
    case_expr = when(pm25 <= bounds[0], labels[0])
    for bound, label in zip(bounds[1:], labels[1:-1], strict=True):
        case_expr = case_expr.when(pm25 <= bound, label)
    return case_expr.when(pm25.isNotNull(), labels[-1])


def aqi_level(pm25: Column, bounds: Sequence[float] = PM25_BOUNDS) -> Column:
    """Return the AQI level (1 to 6) for a PM2.5 value, or null for null. Upper bounds are inclusive."""
    return _bucketize(pm25, bounds, range(1, len(CATEGORIES) + 1))


def aqi_category(pm25: Column, bounds: Sequence[float] = PM25_BOUNDS) -> Column:
    """Return the AQI category for a PM2.5 value, or Unknown for null."""
    return _bucketize(pm25, bounds, CATEGORIES).otherwise(UNKNOWN_CATEGORY)


def reaches_level(
    pm25: Column, level: int, bounds: Sequence[float] = PM25_BOUNDS
) -> Column:
    """Check whether PM2.5 is at `level` or worse, using a single comparison for Parquet predicate pushdown."""
    if not 1 <= level <= len(CATEGORIES):
        raise ValueError(f"Levels run from 1 to {len(CATEGORIES)}, got {level}.")
    return pm25 > bounds[level - 2] if level > 1 else pm25.isNotNull()


def level_category(level: Column) -> Column:
    """Map an AQI level to its category. Fractions are truncated; null or a level outside 1 to 6 is Unknown."""
    labels = lit([UNKNOWN_CATEGORY, *CATEGORIES])
    return coalesce(get(labels, level.try_cast("int")), lit(UNKNOWN_CATEGORY))


def is_outlier(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether `quality_flag` marks a raw row as an outlier. Supports Parquet predicate pushdown."""
    is_complete = col("so2").isNotNull() & col("no2").isNotNull()
    return is_complete & (
        (col("pm10") > rules.pm10_max) | (col("pm25") > rules.pm25_max)
    )


def quality_flag(rules: Rules = DEFAULT_RULES) -> Column:
    """Flag a raw row as incomplete (null SO2 or NO2), outlier (above a PM limit) or clean, in that order."""
    is_incomplete = col("so2").isNull() | col("no2").isNull()
    return (
        when(is_incomplete, INCOMPLETE)
        .when(is_outlier(rules), OUTLIER)
        .otherwise(CLEAN)
    )


def compliance_band(good_percentage: Column) -> Column:
    """Map the percentage of days with good air quality to green, yellow or red. Nulls are preserved."""
    return (
        when(good_percentage >= GREEN_THRESHOLD, "green")
        .when(good_percentage >= YELLOW_THRESHOLD, "yellow")
        .when(good_percentage.isNotNull(), "red")
    )
