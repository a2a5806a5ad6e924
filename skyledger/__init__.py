"""Airline ticket sales on PySpark: CSV ingestion, a snowflake-schema warehouse, reports, streaming and ML models."""
