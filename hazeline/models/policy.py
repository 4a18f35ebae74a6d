"""Estimate how policy measures such as car-free days affect pollution, controlling for weather and season.

The log of each station's daily mean is regressed on an indicator for each measure, daily weather and
seasonal terms, with station fixed effects.

All stations share the same air mass, which persists for days, so the error is modelled as a station-level
component plus an autocorrelated date-level component. Their variances are estimated over all dates, so the
confidence intervals hold even for a measure lasting a day or two, whose own residuals are uninformative.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    date_from_unix_date,
    expm1,
    expr,
    lit,
    log,
    log1p,
    map_from_entries,
    sin,
    struct,
    transform,
    when,
    zip_with,
)

from hazeline.functions.times import epoch_day, hour_bit
from hazeline.impact.weather import WEATHER_MEASURES, with_daily_weather
from hazeline.models.linear import product_matrix, product_sums
from hazeline.operators.rollup import (
    STATION_DAY,
    filter_identified_readings,
    valid_value,
)
from hazeline.schemas import DOUBLE, LONG, TEXT, schema
from hazeline.session import checkpoint, literal_rows

_RESULT_SCHEMA = schema(
    measure=TEXT,
    pollutant=TEXT,
    days=LONG,
    measure_days=LONG,
    unadjusted_percentage=DOUBLE,
    effect_percentage=DOUBLE,
    low_percentage=DOUBLE,
    high_percentage=DOUBLE,
)
_EMPTY_STATS = (0, 0, None, None, None, None)
_Z_95 = 1.96
_DAYS_PER_YEAR = 365.2425
# Dates further apart than this are treated as independent.
_MAX_LAG_DAYS = 28
# Minimum residual degrees of freedom (dates minus terms) needed to estimate the error variance.
_MIN_DEGREES_OF_FREEDOM = 5


def policy_effects(
    raw_df: DataFrame,
    weather_df: DataFrame,
    measures: Mapping[str, Column],
    pollutants: Sequence[str] = ("no2", "co", "pm10", "pm25"),
    min_hours: int = 18,
) -> DataFrame:
    """Estimate the percentage change in each pollutant on each measure's days, with a 95% confidence interval.

    `measures` maps each name to a predicate on `date` and `station_code`. They are fitted jointly, so each
    effect controls for the others. `unadjusted_percentage` is the within-station comparison without controls.
    An estimate is null if the effect is not identifiable, e.g. when the measure never applies. The
    confidence bounds are also null if there are too few dates.
    """
    season_angle = 2 * math.pi * col("day") / _DAYS_PER_YEAR
    terms = [
        *(
            coalesce(predicate, lit(False)).cast("double")
            for predicate in measures.values()
        ),
        *(col(name) for name in WEATHER_MEASURES),
        log1p("wind_speed_ms"),
        sin(season_angle),
        cos(season_angle),
        log("value"),
    ]
    daily_df = with_daily_weather(
        _get_complete_days(raw_df, pollutants, min_hours), weather_df
    )
    unpivoted_df = (
        daily_df.unpivot(
            [*STATION_DAY, *WEATHER_MEASURES], list(pollutants), "pollutant", "value"
        )
        .filter(col("value") > 0)
        .withColumn("date", date_from_unix_date("day"))
    )
    products_df = checkpoint(
        _compute_cross_products(unpivoted_df, terms, len(measures))
    )
    fits = {
        row.pollutant: _Fit.of(row, len(terms))
        for row in _aggregate_by_pollutant(
            products_df, len(terms), len(measures)
        ).collect()
    }
    residual_stats = (
        {
            row.pollutant: row
            for row in _compute_residual_sums(
                products_df, fits, len(measures)
            ).collect()
        }
        if fits
        else {}
    )
    results = [
        (
            name,
            pollutant,
            *(
                fits[pollutant].figures(index, residual_stats[pollutant])
                if pollutant in fits
                else _EMPTY_STATS
            ),
        )
        for pollutant in pollutants
        for index, name in enumerate(measures)
    ]
    percentages = {
        name: expm1(name) * 100
        for name in _RESULT_SCHEMA.names
        if name.endswith("_percentage")
    }
    return literal_rows(raw_df.sparkSession, results, _RESULT_SCHEMA).withColumns(
        percentages
    )


def _get_complete_days(
    raw_df: DataFrame, pollutants: Sequence[str], min_hours: int
) -> DataFrame:
    timestamp = col("measurement_date")
    readings_df = filter_identified_readings(raw_df).withColumn(
        "day", epoch_day(timestamp)
    )
    daily_df = readings_df.groupBy(*STATION_DAY).agg(
        bit_count(bit_or(hour_bit(timestamp))).alias("hours"),
        *(avg(valid_value(name)).alias(name) for name in pollutants),
    )
    return daily_df.filter(col("hours") >= min_hours)


def _compute_cross_products(
    df: DataFrame, terms: Sequence[Column], num_measures: int
) -> DataFrame:
    """Demean the terms by station, then sum them and their cross products per pollutant and date.

    Null terms are imputed with the station mean.
    """
    station_window = Window.partitionBy("station_code", "pollutant")
    term_cols = {f"term_{index}": term for index, term in enumerate(terms)}
    demeaned_cols = {
        f"{name}_offset": coalesce(col(name) - avg(name).over(station_window), lit(0.0))
        for name in term_cols
    }
    applied = array(*map(F.max, list(term_cols)[:num_measures])).alias("applied")
    sums = array(*map(F.sum, demeaned_cols)).alias("sums")
    return (
        df.withColumns(term_cols)
        .withColumns(demeaned_cols)
        .groupBy("pollutant", "day")
        .agg(
            count("*").alias("stations"),
            sums,
            product_sums(list(demeaned_cols)).alias("products"),
            applied,
        )
    )


def _aggregate_by_pollutant(
    products_df: DataFrame, num_terms: int, num_measures: int
) -> DataFrame:
    return products_df.groupBy("pollutant").agg(
        count("*").alias("dates"),
        F.sum("stations").alias("station_days"),
        array(
            *(
                F.sum(col("products")[pair_index])
                for pair_index in range(math.comb(num_terms + 1, 2))
            )
        ).alias("products"),
        array(
            *(count_if(col("applied")[index] > 0) for index in range(num_measures))
        ).alias("applied"),
    )


@dataclass(frozen=True)
class _Fit:
    """The least-squares fit for one pollutant. The last term is the response variable."""

    totals: Row
    products: np.ndarray
    inverse: np.ndarray
    effects: np.ndarray

    @classmethod
    def of(cls, totals: Row, num_terms: int) -> "_Fit":
        products = product_matrix(totals.products, num_terms)
        inverse = np.linalg.pinv(products[:-1, :-1], rcond=1e-12, hermitian=True)
        return cls(totals, products, inverse, inverse @ products[:-1, -1])

    def weights(self, num_measures: int) -> list[list[float]]:
        """Return the matrix that maps a date's term sums to its residual sum and its weight in each effect."""
        return [
            [*(-self.effects).tolist(), 1.0],
            *([*row, 0.0] for row in self.inverse[:num_measures].tolist()),
        ]

    def figures(self, index: int, residual_stats: Row) -> tuple:
        """Return a measure's total and active date counts, unadjusted and adjusted effects, and confidence bounds.

        The effects and bounds are on the log scale.
        """
        gram = self.products[:-1, :-1]
        effect = float(self.effects[index])
        unadjusted = (
            float(self.products[index, -1] / gram[index, index])
            if gram[index, index] > 0
            else None
        )
        base_stats = self.totals.dates, self.totals.applied[index], unadjusted
        resolution = self.inverse @ gram
        dof = self.totals.dates - round(np.trace(resolution)) - 1
        if not math.isclose(resolution[index, index], 1, abs_tol=1e-4):
            return *base_stats, None, None, None
        if dof < _MIN_DEGREES_OF_FREEDOM:
            return *base_stats, effect, None, None
        margin = _t_critical_95(dof) * math.sqrt(
            self._variance(index, residual_stats) * self.totals.dates / dof
        )
        return *base_stats, effect, effect - margin, effect + margin

    def _variance(self, index: int, residual_stats: Row) -> float:
        rss = self.products[-1, -1] - self.effects @ self.products[:-1, -1]
        station_variance = max(rss - residual_stats.between_dates, 0) / max(
            self.totals.station_days - self.totals.dates, 1
        )
        date_variance = max(
            residual_stats.of_means - station_variance * residual_stats.per_station, 0
        )
        autocorrelation = (
            min(max((residual_stats.with_last_date or 0) / date_variance, 0), 1)
            if date_variance
            else 0
        )
        lag_products = np.array(residual_stats.overlaps[index])
        lag_correction = (
            2 * lag_products[1:] @ autocorrelation ** np.arange(1, len(lag_products))
        )
        return (
            date_variance * (lag_products[0] + max(lag_correction, 0))
            + station_variance * self.inverse[index, index]
        )


def _compute_residual_sums(
    products_df: DataFrame, fits: Mapping[str, _Fit], num_measures: int
) -> DataFrame:
    """Compute, per pollutant, second moments of daily mean residuals and lagged products of each effect's weights."""
    pollutant = col("pollutant")
    weights = coalesce(
        *(
            when(pollutant == name, lit(fit.weights(num_measures)))
            for name, fit in fits.items()
        )
    )

    def dot_with_sums(weight_row: Column) -> Column:
        return aggregate(
            zip_with(weight_row, "sums", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    daily_df = products_df.select(
        "pollutant", "day", "stations", transform(weights, dot_with_sums).alias("own")
    )
    lag_window = (
        Window.partitionBy("pollutant").orderBy("day").rangeBetween(-_MAX_LAG_DAYS, 0)
    )
    daily_df = daily_df.withColumn(
        "by_day", map_from_entries(collect_list(struct("day", "own")).over(lag_window))
    )
    daily_df = daily_df.withColumn("mean", col("own")[0] / col("stations"))
    daily_df = daily_df.withColumn(
        "last_mean", F.max("mean").over(lag_window.rangeBetween(-1, -1))
    )

    def sum_lag_products(index: int) -> Column:
        sums = (
            f"coalesce(sum(own[{index}] * by_day[day - {lag}][{index}]), 0D)"
            for lag in range(_MAX_LAG_DAYS + 1)
        )
        return expr(f"array({', '.join(sums)})")

    mean_residual = col("mean")
    return daily_df.groupBy("pollutant").agg(
        F.sum(col("stations") * mean_residual * mean_residual).alias("between_dates"),
        avg(mean_residual * mean_residual).alias("of_means"),
        avg(mean_residual * col("last_mean")).alias("with_last_date"),
        avg(1 / col("stations")).alias("per_station"),
        array(*map(sum_lag_products, range(1, num_measures + 1))).alias("overlaps"),
    )


def _t_critical_95(dof: int) -> float:
    """Approximate the two-sided 95% critical value of Student's t with a Cornish-Fisher expansion."""
    z = _Z_95
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
