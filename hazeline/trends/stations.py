"""Long-term statistics per station."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    lit,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from hazeline.functions.rounding import exact_mean, round2, rounded_mean
from hazeline.functions.times import epoch_day, hour_bit, month_start
from hazeline.operators.ordering import with_rank
from hazeline.operators.rollup import (
    STATION_DAY,
    filter_identified_readings,
    measured,
    valid_value,
)
from hazeline.rules import POLLUTANTS
from hazeline.session import checkpoint


def monthly_station_ranking(raw: DataFrame) -> DataFrame:
    """Rank stations by descending monthly mean PM2.5 and include the previous month's mean and rank."""
    month = month_start("measurement_date").alias("month_start")
    means = checkpoint(
        measured(raw)
        .groupBy("station_code", month)
        .agg(rounded_mean("pm25").alias("avg_pm25"))
    )
    station_window = Window.partitionBy("station_code").orderBy("month_start")
    has_previous_month = lag("month_start").over(station_window) == add_months(
        "month_start", -1
    )
    return (
        with_rank(means, ["month_start"], [desc("avg_pm25")], "month_rank")
        .withColumns(
            {
                "previous_avg_pm25": when(
                    has_previous_month, lag("avg_pm25").over(station_window)
                ),
                "previous_rank": when(
                    has_previous_month, lag("month_rank").over(station_window)
                ),
            }
        )
        .withColumn("pm25_change", round2(col("avg_pm25") - col("previous_avg_pm25")))
    )


def station_trend_slopes(
    raw: DataFrame, min_hours: int = 18, min_days: int = 7
) -> DataFrame:
    """Compute the least-squares slope of each pollutant's daily mean over time, per station.

    Days covering fewer than `min_hours` clock hours are excluded to avoid bias toward night or rush-hour readings.
    """
    timestamp = col("measurement_date")

    def daily_mean_if_covered(pollutant: str) -> Column:
        hours_covered = bit_count(bit_or(when(col(pollutant) >= 0, col("hour_bit"))))
        return when(
            hours_covered >= min_hours, exact_mean(valid_value(pollutant))
        ).alias(pollutant)

    daily_means = (
        filter_identified_readings(raw)
        .withColumns({"day": epoch_day(timestamp), "hour_bit": hour_bit(timestamp)})
        .groupBy(*STATION_DAY)
        .agg(*map(daily_mean_if_covered, POLLUTANTS))
        .unpivot(STATION_DAY, None, "pollutant", "value")
    )
    trends = daily_means.groupBy("station_code", "pollutant").agg(
        count("value").alias("days"),
        avg("value").alias("mean_value"),
        regr_slope("value", "day").alias("slope_per_day"),
    )
    return trends.filter(col("days") >= min_days)


def pollutant_correlations(raw: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pollutant pair per station, using rows where both are valid.

    Rows are pre-aggregated by which pollutants are present, then each pair merges the partial aggregates
    that contain it. This aggregates each reading once instead of fifteen times.
    """
    partial_moments = _moments_by_presence(raw)
    n = col("n")
    pair_window = Window.partitionBy("station_code", "pollutant_a", "pollutant_b")

    def mean_offset(side: str) -> Column:
        total = col(f"{side}.sum")
        return try_divide(total, n) - try_divide(
            F.sum(total).over(pair_window), F.sum(n).over(pair_window)
        )

    def pooled_comoment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            n * (col(moment_col) + col(f"{left}_offset") * col(f"{right}_offset"))
        )

    has_variance = (F.min("a.low") < F.max("a.high")) & (
        F.min("b.low") < F.max("b.high")
    )
    denominator = sqrt(
        pooled_comoment("a.variance", "a", "a")
        * pooled_comoment("b.variance", "b", "b")
    )
    centred = partial_moments.withColumns(
        {f"{side}_offset": mean_offset(side) for side in "ab"}
    )
    return centred.groupBy("station_code", "pollutant_a", "pollutant_b").agg(
        coalesce(F.sum(n), lit(0)).alias("pairs"),
        when(
            has_variance,
            try_divide(pooled_comoment("covariance", "a", "b"), denominator),
        ).alias("correlation"),
    )


def _moments_by_presence(raw: DataFrame) -> DataFrame:
    """Compute moments per station, presence bitmask and pollutant pair; null if either pollutant is missing."""
    pairs = list(combinations(POLLUTANTS, 2))
    values = raw.filter(col("station_code").isNotNull()).withColumns(
        {name: valid_value(name) for name in POLLUTANTS}
    )
    bitmask = reduce(
        add,
        (
            col(name).isNotNull().cast("int") * 2**bit
            for bit, name in enumerate(POLLUTANTS)
        ),
    )
    agg_funcs = {"sum": F.sum, "variance": var_pop, "low": F.min, "high": F.max}

    def summary_stats(pollutant: str) -> Column:
        return struct(
            *(agg_func(pollutant).alias(field) for field, agg_func in agg_funcs.items())
        ).alias(pollutant)

    group_stats = values.groupBy("station_code", bitmask).agg(
        count("*").alias("n"),
        *map(summary_stats, POLLUTANTS),
        *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )
    pair_structs = (
        struct(
            lit(a).alias("pollutant_a"),
            lit(b).alias("pollutant_b"),
            col(f"{a}_{b}").alias("covariance"),
            col(a).alias("a"),
            col(b).alias("b"),
        )
        for a, b in pairs
    )
    has_both = col("covariance").isNotNull()
    partial_moments = group_stats.select(
        "station_code", "n", inline(array(*pair_structs))
    )
    return partial_moments.withColumns(
        {name: when(has_both, col(name)) for name in ("n", "a", "b")}
    )


def pollutant_percentiles(
    raw: DataFrame, percents: Sequence[int] = (50, 90, 98), sketch_size: int = 2000
) -> DataFrame:
    """Estimate percentiles of each pollutant at each station using mergeable KLL sketches.

    Each estimate is an observed value. At the default `sketch_size`, a sketch takes about 50 KB and its
    normalized rank error is below 0.15% with 99% confidence (Karnin, Lang and Liberty, 2016).
    """

    def count_and_sketch(pollutant: str) -> Column:
        value = valid_value(pollutant)
        return struct(
            count(value).alias("readings"),
            kll_sketch_agg_double(value, sketch_size).alias("sketch"),
        )

    estimates = kll_sketch_get_quantile_double(
        "summary.sketch", lit([percent / 100 for percent in percents])
    )
    return (
        raw.filter(col("station_code").isNotNull())
        .groupBy("station_code")
        .agg(*(count_and_sketch(name).alias(name) for name in POLLUTANTS))
        .unpivot("station_code", None, "pollutant", "summary")
        .filter(col("summary.readings") > 0)
        .withColumn("estimates", estimates)
        .select(
            "station_code",
            "pollutant",
            "summary.readings",
            *(
                col("estimates")[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )
