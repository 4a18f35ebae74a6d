"""Pollution trend analysis: episodes, rankings, slopes, correlations and percentiles."""
