"""Build and refresh the snowflake-schema warehouse from the operational tables."""
