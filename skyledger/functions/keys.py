"""Serialize table keys as strings so that rows from different tables can be validated or reported together."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_key(columns: Sequence[str]) -> Column:
    """Format a key for display by joining its values with ``|``."""
    return F.concat_ws("|", *columns)


def encode_key(columns: Sequence[str]) -> str:
    """Return SQL that encodes a key as one string, escaping ``|`` within values so that keys are safe to compare.

    The result is null if any key column is null.
    """
    return " || '|' || ".join(
        f"replace(replace(string({column}), '~', '~~'), '|', '~|')"
        for column in columns
    )


def format_encoded_key(column: str) -> Column:
    """Convert a key produced by ``encode_key`` to the display format of ``format_key``."""
    return F.regexp_replace(column, "~([~|])", "$1")


def case_by_table(expressions: Mapping[str, str]) -> str:
    """Return a SQL CASE that selects an expression by ``table_name``, yielding null for unlisted tables."""
    cases = " ".join(f"WHEN '{name}' THEN {sql}" for name, sql in expressions.items())
    return f"CASE table_name {cases} END"
