"""Compliance reports that count days with good or unhealthy air quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    grouping,
    when,
    year,
)

from hazeline.functions.air_quality import compliance_band
from hazeline.functions.rounding import percentage, rounded_percentage
from hazeline.functions.times import month_start
from hazeline.reports.filters import drop_undated
from hazeline.rules import SENSITIVE_LEVEL, UNHEALTHY_LEVEL, WORST_GOOD_LEVEL

# A good day requires at least one good reading under "any", and every reading to be good under "all".
DAY_RULES = {"any": bool_or, "all": bool_and}


def _is_good_day(rule: str, max_level: int) -> Column:
    if rule not in DAY_RULES:
        raise ValueError(
            f"The day rule must be one of {', '.join(DAY_RULES)}, got {rule!r}."
        )
    return DAY_RULES[rule](col("air_quality_index") <= max_level)


def _with_band(counts: DataFrame) -> DataFrame:
    good_percentage = percentage(col("good_days"), col("total_days"))
    return counts.withColumns(
        {
            "good_air_percentage": good_percentage,
            "band": compliance_band(good_percentage),
        }
    )


def good_air_days(
    analytics: DataFrame, max_level: int = WORST_GOOD_LEVEL, rule: str = "any"
) -> DataFrame:
    """Return one row with the network's good and total day counts, good-air percentage and compliance band.

    Under the default rule, a day is good if any station has a good reading.
    """
    days = (
        drop_undated(analytics)
        .groupBy("measurement_date")
        .agg(_is_good_day(rule, max_level).alias("good"))
    )
    return _with_band(
        days.agg(count_if("good").alias("good_days"), count("*").alias("total_days"))
    )


def station_compliance(
    analytics: DataFrame, max_level: int = WORST_GOOD_LEVEL
) -> DataFrame:
    """Compute each station's monthly percentage of good days and compliance band under both day rules."""
    good_day_flags = (_is_good_day(rule, max_level).alias(rule) for rule in DAY_RULES)
    days = (
        drop_undated(analytics)
        .groupBy("station_code", "measurement_date")
        .agg(*good_day_flags)
    )
    return _with_band(
        days.unpivot(["station_code", "measurement_date"], None, "day_rule", "good")
        .groupBy(
            "station_code",
            month_start("measurement_date").alias("month_start"),
            "day_rule",
        )
        .agg(count("*").alias("total_days"), count_if("good").alias("good_days"))
    )


def exceedance_days(
    analytics: DataFrame, min_level: int = UNHEALTHY_LEVEL
) -> DataFrame:
    """Count days per year with any reading at or above `min_level`, network-wide and per station.

    `sensitive_days` counts the days on which sensitive groups should have stayed indoors.
    """
    date_column = "measurement_date"
    station_column = "station_code"
    scope = when(grouping(station_column) == 1, "network").otherwise("station")
    days = (
        drop_undated(analytics)
        .groupingSets(
            [[date_column, station_column], [date_column]], date_column, station_column
        )
        .agg(scope.alias("scope"), F.max("air_quality_index").alias("level"))
    )
    exceedance_count = count_if(col("level") >= min_level)
    return days.groupBy("scope", station_column, year(date_column).alias("year")).agg(
        count("*").alias("total_days"),
        count_if(col("level") >= SENSITIVE_LEVEL).alias("sensitive_days"),
        exceedance_count.alias("exceedance_days"),
        rounded_percentage(exceedance_count, count("*")).alias("exceedance_percentage"),
    )
