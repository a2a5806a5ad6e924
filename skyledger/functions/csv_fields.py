"""SQL expressions that split a CSV record into fields and cast them to their types.

Spark's CSV parser is too permissive for a load that must reject malformed files: it repairs stray quotes, trims
numbers, accepts partial dates and cannot distinguish ``""`` from an empty field. These expressions accept only:

* fields without double quotes, or fully quoted fields with inner quotes doubled;
* an empty unquoted field as null and ``""`` as the empty string;
* the formats in ``TYPE_PATTERNS``.
"""

from dataclasses import replace

from skyledger.model import Field, Table
from skyledger.model.table import MONEY

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_OFFSET_PATTERN = r"[+-](0[0-9]|1[0-5])(:[0-5][0-9])?"

# Required format for each non-string type. The subsequent cast rejects invalid dates and overflows.
TYPE_PATTERNS = {
    MONEY: r"[+-]?[0-9]+(\.[0-9]+)?",
    "smallint": r"[+-]?[0-9]+",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN,
    "boolean": r"(?i:true|false|t|f)",
}


def split_record(record: str, max_fields: int) -> str:
    """Return SQL that splits a record into fields, preserving their quotes.

    The result is null for malformed quoting, and may be null for records with more than ``max_fields`` fields.
    """
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',', {max_fields + 1})
        WHEN {record} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{max_fields - 1}}}\\z'
        THEN regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),')
    END"""


def unquote(field: str) -> str:
    return f"""CASE
        WHEN startswith({field}, '"') THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} != '' THEN {field}
    END"""


def try_cast_field(text: str, field: Field) -> str:
    """Return SQL that casts ``text`` to a non-string field's type, yielding null for invalid values."""
    pattern = field.spelling or TYPE_PATTERNS[field.sql_type]
    return (
        f"IF({text} RLIKE r'^{pattern}\\z', try_cast({text} AS {field.sql_type}), NULL)"
    )


def with_fractional_seconds(table: Table) -> Table:
    """Return a copy of the table definition that accepts timestamps with up to microsecond precision, as in exports."""
    timestamp_pattern = (
        _DATE_PATTERN + _TIME_PATTERN + r"(\.[0-9]{1,6})?" + _UTC_OFFSET_PATTERN
    )
    fields = (
        (
            replace(field, spelling=timestamp_pattern)
            if field.kind == "timestamp"
            else field
        )
        for field in table.fields
    )
    return replace(table, fields=tuple(fields))
