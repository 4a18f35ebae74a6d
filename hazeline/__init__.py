"""Loading, cleaning and analysis of air-quality sensor readings on Apache Spark."""

__version__ = "0.1.0"
