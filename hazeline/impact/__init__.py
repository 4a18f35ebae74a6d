"""Analyses that join readings with weather, hospital admissions and geospatial data."""
