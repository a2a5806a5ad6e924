"""Data quality checks and audits. They report violations without modifying any data."""
