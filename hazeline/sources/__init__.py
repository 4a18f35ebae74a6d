"""Readers and writers for CSV deliveries, the Parquet store, exports and relational databases."""
