"""Poisson regression of respiratory admissions on daily PM2.5, fitted per age band.

The expected admission count for a station-day with mean PM2.5 x is exp(a + b x). The likelihood is
maximised where the exp(b x)-weighted mean of x equals its admission-weighted mean. The former increases
with b, so a safeguarded Newton's method finds the root, with one scan per iteration for all bands.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, struct, when

from hazeline.impact.health import admission_days
from hazeline.schemas import DOUBLE, LONG, TEXT, schema
from hazeline.session import checkpoint, literal_rows

AGE_BANDS = ("child", "adult", "senior")

_RESULT_SCHEMA = schema(
    age_band=TEXT,
    station_days=LONG,
    admissions=LONG,
    baseline_rate=DOUBLE,
    relative_risk_per_10=DOUBLE,
)
_TOLERANCE = 1e-11


@dataclass
class _CoefficientSearch:
    """Solver state for one age band's slope b. `centre` is the admission-weighted mean PM2.5."""

    admissions: int
    centre: float
    spread: float
    slope: float = 0.0
    intercept: float | None = None
    low: float = -math.inf
    high: float = math.inf

    def moments(self) -> Column:
        """Aggregate the total weight and the first and second moments about `centre` at the current slope."""
        offset = col("pm25") - self.centre
        weight = exp(offset * self.slope)
        return array(
            F.sum(weight), F.sum(weight * offset), F.sum(weight * offset * offset)
        )

    def advance(
        self, total_weight: float, first_moment: float, second_moment: float
    ) -> None:
        """Take a Newton step, or bisect if it would leave the bracket. Set `intercept` on convergence."""
        mean = first_moment / total_weight
        variance = max(
            second_moment / total_weight - mean * mean, (_TOLERANCE * self.spread) ** 2
        )
        if mean < 0:
            self.low = self.slope
        else:
            self.high = self.slope
        # Cap the step so no weight changes by more than a factor of e^100, avoiding overflow in the next pass.
        step = math.copysign(min(abs(mean) / variance, 100 / self.spread), -mean)
        if min(abs(step), self.high - self.low) <= _TOLERANCE * max(
            abs(self.slope), 1 / self.spread
        ):
            self.intercept = (
                math.log(self.admissions / total_weight) - self.slope * self.centre
            )
        elif self.low < self.slope + step < self.high:
            self.slope += step
        else:
            self.slope = (self.low + self.high) / 2


def admissions_risk_model(
    raw_df: DataFrame, admissions_df: DataFrame, bands: Sequence[str] = AGE_BANDS
) -> DataFrame:
    """Estimate each age band's baseline admission rate and relative risk per 10 µg/m³ of PM2.5.

    The baseline is the daily admissions per station at zero PM2.5. Both estimates are null if the likelihood
    has no unique finite maximum: there are no admissions, or they all fall on the days with the lowest
    PM2.5, or all on those with the highest.
    """
    daily_df = checkpoint(
        admission_days(
            raw_df, admissions_df, {band: col("age_band") == band for band in bands}
        )
    )
    pm25 = col("pm25")

    def summarise_band(band: str) -> Column:
        admission_pm25 = when(col(band) > 0, pm25)
        return struct(
            F.sum(band),
            F.sum(col(band) * pm25),
            F.min(admission_pm25),
            F.max(admission_pm25),
        )

    summary_df = daily_df.agg(
        count("*"), F.min(pm25), F.max(pm25), *map(summarise_band, bands)
    )
    station_day_count, min_pm25, max_pm25, *band_stats = summary_df.first()
    admission_counts, searches = {}, {}
    for band, (admission_count, total_exposure, band_min, band_max) in zip(
        bands, band_stats, strict=True
    ):
        admission_counts[band] = admission_count or 0
        if admission_count and band_min < max_pm25 and band_max > min_pm25:
            searches[band] = _CoefficientSearch(
                admission_count, total_exposure / admission_count, max_pm25 - min_pm25
            )

    while unconverged := [
        search for search in searches.values() if search.intercept is None
    ]:
        band_moments = daily_df.agg(
            *(search.moments() for search in unconverged)
        ).first()
        for search, moments in zip(unconverged, band_moments, strict=True):
            search.advance(*moments)

    fits = {
        band: (search.intercept, 10 * search.slope) for band, search in searches.items()
    }
    rows = [
        (band, station_day_count, admission_counts[band], *fits.get(band, (None, None)))
        for band in bands
    ]
    rates = {name: exp(name) for name in ("baseline_rate", "relative_risk_per_10")}
    return literal_rows(raw_df.sparkSession, rows, _RESULT_SCHEMA).withColumns(rates)
