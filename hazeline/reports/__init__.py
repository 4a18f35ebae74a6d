"""Reports over analytics rows: the dashboard, good-air indicators, time profiles and hotspots."""
