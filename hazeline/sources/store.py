"""The tables that the nightly job maintains under one root folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hazeline import schemas
from hazeline.sources.table import Partition, PartitionValues, Table

# SQL names of the large tables.
RAW_NAME = "raw_data_pollution"
ANALYTICS_NAME = "analytics_pollution"
DAILY_NAME = "daily_aggregations_pollution"

BY_MEASUREMENT_DAY = Partition(
    "measurement_day", derived_as="to_date(measurement_date)"
)
BY_AGGREGATION_DATE = Partition("aggregation_date")
STATION_TIME_ORDER = ("station_code", "measurement_date")


@dataclass(frozen=True)
class Store:
    """The pipeline's tables. The three large ones are partitioned by measurement date.

    Attributes:
        raw: Append-only table of readings as delivered.
        analytics: Cleaned and classified readings, keyed by the id of their raw row.
        daily: Summaries per date and station.
        sums: Unrounded totals per date, station, category and flag. Maintained only after an initial build.
        audit: One row per task attempt.
        quarantine: The records rejected by each run, with the reason.
        loads: The time, id range and dates of each load, written before its rows.
        changes: The start time, end time and affected dates of each transform or repair.
        seals: A checksum of each completed load, used to detect changes to the raw table.
    """

    raw: Table
    analytics: Table
    daily: Table
    sums: Table
    audit: Table
    quarantine: Table
    loads: Table
    changes: Table
    seals: Table

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Store":
        """Return the store under `root` without reading or writing anything."""
        return cls(
            raw=Table(
                spark,
                f"{root}/raw",
                schemas.RAW,
                BY_MEASUREMENT_DAY,
                STATION_TIME_ORDER,
            ),
            analytics=Table(
                spark,
                f"{root}/analytics",
                schemas.ANALYTICS,
                Partition("measurement_date"),
                ("station_code", "hourly_timestamp"),
            ),
            daily=Table(
                spark,
                f"{root}/daily",
                schemas.DAILY,
                BY_AGGREGATION_DATE,
                ("station_code",),
            ),
            sums=Table(
                spark,
                f"{root}/sums",
                schemas.DAILY_SUMS,
                Partition("measurement_date"),
                ("station_code",),
            ),
            audit=Table(spark, f"{root}/audit", schemas.AUDIT),
            quarantine=Table(
                spark,
                f"{root}/quarantine",
                schemas.QUARANTINE,
                Partition("run_id", schemas.TEXT),
            ),
            loads=Table(spark, f"{root}/loads", schemas.LOADS),
            changes=Table(spark, f"{root}/changes", schemas.CHANGES),
            seals=Table(spark, f"{root}/seals", schemas.LOAD_CHECKSUMS),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to access the tables."""
        return self.raw.spark

    def create_tables(self) -> None:
        """Create any tables that don't exist yet."""
        for table in vars(self).values():
            table.create()

    def raw_readings(
        self, dates: PartitionValues | None, external_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the raw rows for `dates` (all if None), from `external_df` if given, else from the store."""
        if external_df is None:
            return self.raw.read(dates)
        return (
            external_df
            if dates is None
            else external_df.filter(self.raw.partition.is_among(dates))
        )

    def sql_tables(self) -> dict[str, DataFrame]:
        """Return the queryable tables, keyed by their SQL names."""
        return {
            RAW_NAME: self.raw.read(),
            ANALYTICS_NAME: self.analytics.read(),
            DAILY_NAME: self.daily.read(),
            "elt_audit_log": self.audit.read(),
            "quarantined_records": self.quarantine.read(),
        }
