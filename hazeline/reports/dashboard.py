"""Dashboard result sets for a given set of filters."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, least, lit, when

from hazeline.functions.rounding import exact_sum, round2, rounded_mean_of_sum
from hazeline.operators.rollup import daily_sums
from hazeline.reports import panels
from hazeline.reports.filters import Filters
from hazeline.rules import CHARTED_POLLUTANTS
from hazeline.session import checkpoint
from hazeline.sources.csv_export import export_csv
from hazeline.sources.store import Store

# Dimension columns that identify a panel's rows in `as_metrics`, mapped to their data types.
_DIMENSIONS = {"measurement_date": "date", "station_code": "string", "label": "string"}


@dataclass(frozen=True)
class SummaryDashboard:
    """The five panels derived from `daily_sums`, with the same results as aggregating individual readings.

    The trend and comparison ignore the category filter, since means over only the polluted hours would
    be misleading. The station selector ignores all filters.
    """

    sums: DataFrame
    filters: Filters = Filters()

    def kpis(self) -> DataFrame:
        """Compute the reading count, mean and maximum AQI level, and mean PM2.5."""
        level = col("air_quality_index")
        readings = col("readings")
        classified_count = F.sum(when(level.isNotNull(), readings))
        return self.filters.matching(self.sums).agg(
            coalesce(F.sum(readings), lit(0)).alias("total_records"),
            rounded_mean_of_sum(exact_sum(level, readings), classified_count).alias(
                "avg_aqi"
            ),
            F.max(level).alias("max_aqi"),
            _mean("pm25").alias("avg_pm25"),
        )

    def trend(self) -> DataFrame:
        """Compute mean, maximum and minimum PM2.5 per date and station."""
        keys = ("measurement_date", "station_code")
        extremes = round2(F.max("max_pm25")).alias("max_pm25"), round2(
            F.min("min_pm25")
        ).alias("min_pm25")
        series = (
            self.filters.in_scope(self.sums)
            .groupBy(*keys)
            .agg(_mean("pm25").alias("avg_pm25"), *extremes)
        )
        return series.orderBy(*map(asc_nulls_last, keys))

    def comparison(self) -> DataFrame:
        """Compute pollutant means per station name."""
        means = (_mean(name).alias(name) for name in CHARTED_POLLUTANTS)
        return self.filters.in_scope(self.sums).groupBy("station_name").agg(*means)

    def distribution(self) -> DataFrame:
        """Compute the count and percentage of readings per category."""
        return panels.compute_shares(
            self.filters.matching(self.sums), "pollution_category", F.sum("readings")
        )

    def stations(self) -> DataFrame:
        """Return the station selector options in display order."""
        return panels.station_options(self.sums).orderBy("position")

    def filtered_panels(self) -> dict[str, DataFrame]:
        """Return the four filter-dependent panels, keyed by name."""
        return {
            method.__name__: method()
            for method in (self.kpis, self.trend, self.comparison, self.distribution)
        }

    def as_metrics(self) -> DataFrame:
        """Combine all five panels into a long-format table of `panel`, dimensions, `metric` and `value`."""
        return _combine_panel_metrics(self.filtered_panels(), self.sums)


@dataclass(frozen=True)
class Dashboard:
    """All six result sets over `analytics`. Four of them share one scan of the selected date range.

    Precomputed `sums` avoid that scan, and the `daily` table avoids a full history scan for the station selector.
    """

    analytics: DataFrame
    filters: Filters = Filters()
    sums: DataFrame | None = None
    daily: DataFrame | None = None

    @classmethod
    def of_store(cls, store: Store, filters: Filters) -> "Dashboard":
        """Build a dashboard from `store`, using its pre-aggregated tables where available."""
        sums, daily = (
            table.read() if table.is_written() else None
            for table in (store.sums, store.daily)
        )
        return cls(store.analytics.read(), filters, sums, daily)

    def panel(self, name: str) -> DataFrame:
        """Return one panel by name: `kpis`, `trend`, `comparison` or `distribution`."""
        return SummaryDashboard(self._sums(), self.filters).filtered_panels()[name]

    def stations(self) -> DataFrame:
        """Return the station selector options in display order."""
        return panels.station_options(self._station_rows()).orderBy("position")

    def detail(self) -> DataFrame:
        """Return the latest readings that match the filters."""
        return panels.latest_details(self.filters.matching(self.analytics))

    def result_sets(self) -> dict[str, DataFrame]:
        """Return all six result sets, keyed by name."""
        return {
            **self._filtered_panels(),
            "stations": self.stations(),
            "detail": self.detail(),
        }

    def export_detail(self, directory: str, as_of: datetime) -> str:
        """Write the detail rows as a CSV file named after `as_of`, and return its path."""
        return export_csv(self.detail(), directory, as_of)

    def as_metrics(self) -> DataFrame:
        """Combine all panels into a long-format table of `panel`, dimensions, `metric` and `value`.

        Only the row count is included for the detail panel.
        """
        panel_dfs = self._filtered_panels()
        detail_count = panel_dfs["kpis"].select(
            least("total_records", lit(panels.DETAIL_ROWS)).alias("rows")
        )
        return _combine_panel_metrics(
            {**panel_dfs, "detail": detail_count}, self._station_rows()
        )

    def _sums(self) -> DataFrame:
        return (
            daily_sums(self.filters.in_scope(self.analytics))
            if self.sums is None
            else self.sums
        )

    def _filtered_panels(self) -> dict[str, DataFrame]:
        sums = checkpoint(self._sums()) if self.sums is None else self.sums
        return SummaryDashboard(sums, self.filters).filtered_panels()

    def _station_rows(self) -> DataFrame:
        return self.analytics if self.daily is None else self.daily


def _mean(pollutant: str) -> Column:
    return rounded_mean_of_sum(F.sum(f"{pollutant}_sum"), F.sum(f"{pollutant}_count"))


def _combine_panel_metrics(
    panel_dfs: Mapping[str, DataFrame], station_rows: DataFrame
) -> DataFrame:
    panel_dfs = {
        **panel_dfs,
        "stations": panels.stations(station_rows).withColumn("listed", lit(1)),
    }
    return reduce(
        DataFrame.union,
        (_unpivot_panel(name, panel_df) for name, panel_df in panel_dfs.items()),
    )


def _unpivot_panel(panel_name: str, panel_df: DataFrame) -> DataFrame:
    labelled = panel_df.withColumnsRenamed(
        {"station_name": "label", "pollution_category": "label"}
    )
    id_columns = [name for name in _DIMENSIONS if name in labelled.columns]
    dimensions = (
        col(name) if name in id_columns else lit(None).cast(data_type).alias(name)
        for name, data_type in _DIMENSIONS.items()
    )
    return labelled.unpivot(id_columns, None, "metric", "value").select(
        lit(panel_name).alias("panel"),
        *dimensions,
        "metric",
        col("value").cast("double"),
    )
