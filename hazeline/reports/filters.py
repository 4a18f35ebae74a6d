"""Report filters for analytics rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.rules import CLEAN

DEFAULT_SPAN = timedelta(days=7)


def drop_undated(analytics: DataFrame) -> DataFrame:
    """Drop rows with a null `measurement_date`."""
    return analytics.filter(col("measurement_date").isNotNull())


def filter_dates(analytics: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to dates from `start` to `end`, inclusive. Scans of the stored table skip other dates."""
    return analytics.filter(col("measurement_date").between(start, end))


def filter_station(analytics: DataFrame, station_code: str | None = None) -> DataFrame:
    """Filter by station code, or return all rows if none is given."""
    return (
        analytics.filter(col("station_code") == station_code)
        if station_code
        else analytics
    )


def filter_categories(
    analytics: DataFrame, categories: Sequence[str] = ()
) -> DataFrame:
    """Filter by pollution category, or return all rows if `categories` is empty."""
    return (
        analytics.filter(col("pollution_category").isin(*categories))
        if categories
        else analytics
    )


def filter_quality(analytics: DataFrame, flags: Sequence[str] = (CLEAN,)) -> DataFrame:
    """Filter by data quality flag, or return all rows if `flags` is empty."""
    return (
        analytics.filter(col("data_quality_flag").isin(*flags)) if flags else analytics
    )


@dataclass(frozen=True)
class Filters:
    """User-selected dashboard filters. The date range defaults to today and the previous seven days."""

    start: date | None = None
    end: date | None = None
    station: str | None = None
    categories: Sequence[str] = ()
    quality_flags: Sequence[str] = ()

    def in_scope(self, analytics: DataFrame) -> DataFrame:
        """Apply the date, station and quality filters, but not the category filter."""
        end = self.end or date.today()
        in_period = filter_dates(analytics, self.start or end - DEFAULT_SPAN, end)
        return filter_quality(
            filter_station(in_period, self.station), self.quality_flags
        )

    def matching(self, analytics: DataFrame) -> DataFrame:
        """Return the rows that match all filters."""
        return filter_categories(self.in_scope(analytics), self.categories)
