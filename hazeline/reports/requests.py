"""Batch evaluation of dashboard requests.

A request has `start_date`, `end_date`, `station_code` and `categories`. A range join from requests to
readings, or even to daily aggregates, would explode the row count. Instead, readings are aggregated into
running totals per station, level and date, so a range of any length is the difference of two lookups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from hazeline.functions.air_quality import level_category
from hazeline.functions.rounding import exact_sum, rounded_mean_of_sum
from hazeline.functions.times import epoch_day
from hazeline.operators.skew import salted_join
from hazeline.reports.filters import drop_undated
from hazeline.rules import CATEGORIES

# An empty station code in a request means all stations, so this sentinel can't select a single station.
_ALL_STATIONS = ""
_LOOKUP_KEYS = ["scope", "level", "day"]


def request_category_counts(requests: DataFrame, analytics: DataFrame) -> DataFrame:
    """Count matching readings per request and category, omitting categories with no matches."""
    matches = _level_totals(requests, analytics)
    return matches.select(
        "request_id",
        level_category(col("level")).alias("pollution_category"),
        "readings",
    )


def request_key_metrics(requests: DataFrame, analytics: DataFrame) -> DataFrame:
    """Compute the four key metrics per request. Requests with no matches get a zero count and nulls."""
    request_ids = requests.select("request_id")
    matches = _level_totals(requests, analytics).unionByName(
        request_ids, allowMissingColumns=True
    )
    reading_count = F.sum("readings")
    return matches.groupBy("request_id").agg(
        coalesce(reading_count, lit(0)).alias("total_records"),
        rounded_mean_of_sum(exact_sum("level", col("readings")), reading_count).alias(
            "avg_aqi"
        ),
        F.max("level").cast("double").alias("max_aqi"),
        rounded_mean_of_sum(F.sum("pm25"), reading_count).alias("avg_pm25"),
    )


def _level_totals(requests: DataFrame, analytics: DataFrame) -> DataFrame:
    """Return the reading count and `pm25` sum (in thousandths) for each request and level with matches."""
    boundaries = _range_boundaries(requests)
    # The join keys are skewed: most requests cover the same recent days across all stations.
    joined = salted_join(
        boundaries,
        _running_totals(analytics, boundaries),
        _LOOKUP_KEYS,
        row_key=["request_id"],
    )
    totals = (
        F.sum(col("sign") * col(name)).alias(name) for name in ("readings", "pm25")
    )
    return (
        joined.groupBy("request_id", "level").agg(*totals).filter(col("readings") > 0)
    )


def _range_boundaries(requests: DataFrame) -> DataFrame:
    """Return two signed rows per request and selected level: +1 on the end date, -1 on the day before the start."""
    categories = col("categories")
    all_labels = lit(list(CATEGORIES))
    labels = when(
        size(categories) > 0, array_intersect(all_labels, categories)
    ).otherwise(all_labels)
    boundaries = array(
        struct(epoch_day("end_date").alias("day"), lit(1).alias("sign")),
        struct((epoch_day("start_date") - 1).alias("day"), lit(-1).alias("sign")),
    )
    return (
        requests.filter(col("start_date") <= col("end_date"))
        .withColumn("label", explode(labels))
        .select(
            "request_id",
            coalesce("station_code", lit(_ALL_STATIONS)).alias("scope"),
            array_position(all_labels, col("label")).cast("int").alias("level"),
            inline(boundaries),
        )
    )


def _running_totals(analytics: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute running totals per scope and level, up to and including each boundary day."""
    code = col("station_code")
    level = col("air_quality_index").cast("int")
    day = epoch_day("measurement_date")
    readings = drop_undated(analytics).withColumns({"level": level, "day": day})
    daily = readings.groupBy(code, "level", "day").agg(
        count("*").alias("readings"),
        exact_sum("pm25_clean").alias("pm25"),
        lit(False).alias("asked"),
    )
    scopes = array_distinct(
        array(lit(_ALL_STATIONS), coalesce(code, lit(_ALL_STATIONS)))
    )
    by_scope = daily.select(
        explode(scopes).alias("scope"), "level", "day", "readings", "pm25", "asked"
    )
    with_boundaries = by_scope.union(
        boundaries.select(*_LOOKUP_KEYS, lit(0), lit(0.0), lit(True))
    )
    increments = with_boundaries.groupBy(*_LOOKUP_KEYS).agg(
        F.sum("readings").alias("readings"),
        F.sum("pm25").alias("pm25"),
        bool_or("asked").alias("asked"),
    )
    window = Window.partitionBy("scope", "level").orderBy("day")
    cumulative = increments.withColumns(
        {name: F.sum(name).over(window) for name in ("readings", "pm25")}
    )
    return cumulative.filter("asked").drop("asked")
