"""Outlier detection and sampling for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, try_divide, xxhash64

from hazeline.functions.air_quality import is_outlier
from hazeline.functions.times import month_start
from hazeline.operators.ordering import with_median_and_mad
from hazeline.operators.rollup import measured
from hazeline.rules import DEFAULT_RULES, Rules

# The median absolute deviation of a standard normal distribution (Iglewicz and Hoaglin, 1993).
_NORMAL_MAD = 0.6745


def robust_outliers(raw: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Detect PM2.5 outliers per station and month using the modified z-score.

    The score uses the median and the median absolute deviation (MAD), which are robust to outliers.
    No outliers are reported for a station-month with a MAD of 0.
    """
    columns = ("id", "station_code", "measurement_date", "pm25")
    readings = measured(raw).select(
        *columns, month_start("measurement_date").alias("month")
    )
    score = try_divide(_NORMAL_MAD * (col("pm25") - col("median")), col("mad"))
    return (
        with_median_and_mad(readings, ["station_code", "month"], "pm25")
        .select(
            *columns, col("median").alias("median_pm25"), "mad", score.alias("score")
        )
        .filter(F.abs("score") > threshold)
    )


def outlier_review_sample(
    raw: DataFrame, size: int = 5, seed: int = 0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Randomly sample up to `size` outliers per station, with the station's total count in `outliers`.

    Rows are ranked by a hash of seed and id, so the sample doesn't depend on row order or retries. Spark
    applies the limit in every task before the shuffle, which avoids moving all of a station's outliers to one task.
    """
    outliers = raw.filter(col("station_code").isNotNull() & is_outlier(rules))
    sample_window = Window.partitionBy("station_code").orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    sampled = outliers.withColumn("draw_no", row_number().over(sample_window)).filter(
        col("draw_no") <= size
    )
    counts = outliers.groupBy("station_code").agg(count("*").alias("outliers"))
    return sampled.join(counts, "station_code").select(
        "station_code", "draw_no", "outliers", "id", "pm10", "pm25"
    )
