"""Thresholds for cleaning, flagging and classifying readings."""

from dataclasses import dataclass

GASES = ("so2", "no2", "o3", "co")
PARTICLES = ("pm10", "pm25")
POLLUTANTS = (*GASES, *PARTICLES)

# CO is excluded because it uses a different scale and would not be visible on a shared axis.
CHARTED_POLLUTANTS = ("so2", "no2", "o3", "pm10", "pm25")

# Labels for air-quality levels 1 to 6.
CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
UNKNOWN_CATEGORY = "Unknown"

# Inclusive PM2.5 upper bounds, in µg/m³, for levels 1 to 5 under the current and stricter standards.
PM25_BOUNDS = (12.0, 35.4, 55.4, 150.4, 250.4)
STRICT_PM25_BOUNDS = (9.0, 35.4, 55.4, 125.4, 225.4)

WORST_GOOD_LEVEL = 2
SENSITIVE_LEVEL = 3
UNHEALTHY_LEVEL = 4

# Allowed values of data_quality_flag.
CLEAN = "clean"
INCOMPLETE = "incomplete_data"
OUTLIER = "outlier_detected"

# Long-term station means, in µg/m³, above which traffic limits and tree planting are recommended.
NO2_LIMIT = 50.0
PM10_LIMIT = 60.0


@dataclass(frozen=True)
class Rules:
    """Configuration for transforming raw readings into analytics rows.

    Attributes:
        bounds: Inclusive PM2.5 upper bounds for levels 1 to 5.
        pm10_max: PM10 threshold above which a reading is flagged as an outlier.
        pm25_max: PM2.5 threshold above which a reading is flagged as an outlier.
        fill_value: Value imputed for missing pollutants. If None, nulls are preserved and a reading
            without PM2.5 is classified as Unknown instead of Good.
    """

    bounds: tuple[float, ...] = PM25_BOUNDS
    pm10_max: float = 500.0
    pm25_max: float = 250.0
    fill_value: float | None = 0.0

    def __post_init__(self) -> None:
        if len(self.bounds) != len(CATEGORIES) - 1 or list(self.bounds) != sorted(
            set(self.bounds)
        ):
            raise ValueError(
                f"Expected {len(CATEGORIES) - 1} rising PM2.5 bounds, got {self.bounds}."
            )


DEFAULT_RULES = Rules()
STRICT_RULES = Rules(bounds=STRICT_PM25_BOUNDS, pm10_max=400.0, pm25_max=225.0)
