"""Data quality checks for coverage gaps, faulty sensors, late or corrected readings, and failed runs."""
