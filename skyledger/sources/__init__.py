"""Readers and writers for Parquet tables, CSV deliveries, the raw line feed, databases and versioned table stores."""
