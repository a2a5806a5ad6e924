"""Parse raw CSV lines into typed rows, each with a list of its validation faults.

Lines from multiple tables are parsed in a single pass. Expressions are built per field position, and table-specific
settings are looked up in constant arrays, so the generated code stays small enough for the JVM to compile.
For example, a ticket's sixth field passes through these columns::

    raw_line  ->  _text_5  ->  _decimal_5  ->  price
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import csv_fields
from skyledger.functions.keys import case_by_table
from skyledger.model import Field, Table
from skyledger.operators.constraints import broken_rules

# Type faults make a line unparseable. Rule faults are constraint violations on a parseable line.
TYPE_FAULTS = ("malformed", "too_long", "bad_value")
RULE_FAULTS = ("range", "domain", "cross")


def _select_by_table_sql(values: Iterable[str | int | None]) -> str:
    """Build SQL that selects the value for the line's table, given one constant per table."""
    return f"array({', '.join('NULL' if value is None else repr(value) for value in values)})[_table]"


def _value_column(position: int, field: Field) -> str:
    return f"_{'string' if field.is_text else field.kind}_{position}"


@dataclass(frozen=True)
class _FieldPosition:
    """A CSV field index and each table's field at that index (None for tables with fewer fields)."""

    number: int
    fields: tuple[Field | None, ...]

    @property
    def text(self) -> str:
        return f"_text_{self.number}"

    @property
    def unpadded(self) -> str:
        """SQL for the field's text. Trailing spaces are trimmed for ``char`` fields only."""
        is_char = _select_by_table_sql(
            bool(field and field.kind == "char") for field in self.fields
        )
        return f"IF({is_char}, rtrim(_unquoted_{self.number}), _unquoted_{self.number})"

    @property
    def values(self) -> dict[str, str]:
        """SQL by column name for each type at this position. Only the line's own field type can be non-null."""
        value_exprs = {}
        for field in filter(None, self.fields):
            same_type_fields = [
                f if f and f.spark_type == field.spark_type else None
                for f in self.fields
            ]
            if field.is_text:
                max_length = _select_by_table_sql(
                    f and f.max_length for f in same_type_fields
                )
                expr = f"IF({max_length} >= length({self.text}), {self.text}, NULL)"
            else:
                expr = f"IF({_select_by_table_sql(map(bool, same_type_fields))}, {csv_fields.try_cast_field(self.text, field)}, NULL)"
            value_exprs[_value_column(self.number, field)] = expr
        return value_exprs

    @property
    def fault(self) -> str:
        null_faults = (
            f"not_null:{field.name}" if field and not field.nullable else None
            for field in self.fields
        )
        type_faults = (
            field and f"{'too_long' if field.is_text else 'bad_value'}:{field.name}"
            for field in self.fields
        )
        return f"""CASE
            WHEN {self.text} IS NULL THEN {_select_by_table_sql(null_faults)}
            WHEN {" AND ".join(f"{column} IS NULL" for column in self.values)} THEN {_select_by_table_sql(type_faults)}
        END"""


def _build_column_exprs(tables: Sequence[Table]) -> list[str]:
    """Build a select expression per column that reads it from its field position in the line's table."""
    exprs_by_column = defaultdict(dict)
    for table in tables:
        for field in table.fields:
            if field.delivered:
                exprs_by_column[field.name][table.name] = _value_column(
                    table.delivered_fields.index(field), field
                )
            else:
                exprs_by_column[field.name][
                    table.name
                ] = f"CAST({field.default} AS {field.spark_type})"
    return [
        f"{case_by_table(exprs_by_table)} AS {column}"
        for column, exprs_by_table in exprs_by_column.items()
    ]


def _select_with_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Select through a generator, which splits the generated method and blocks predicate pushdown.

    A filter pushed through a plain projection would duplicate the entire parse expression.
    """
    return df.selectExpr(f"inline(array(struct({', '.join(columns)})))")


def _split_fields(
    lines_df: DataFrame, tables: Sequence[Table], positions: Sequence[_FieldPosition]
) -> DataFrame:
    """Add the ``_table`` index and a text column per field position. ``_fields`` is null for malformed lines."""
    table_index = case_by_table(
        {table.name: str(index) for index, table in enumerate(tables)}
    )
    expected_fields = _select_by_table_sql(
        len(table.delivered_fields) for table in tables
    )
    max_fields = len(positions)
    split_df = (
        lines_df.selectExpr(
            "*",
            f"{table_index} AS _table",
            f"{csv_fields.split_record('raw_line', max_fields)} AS _split",
        )
        .selectExpr(
            "*", f"IF(array_size(_split) = {expected_fields}, _split, NULL) AS _fields"
        )
        .selectExpr(
            "*", *(f"get(_fields, {i}) AS _field_{i}" for i in range(max_fields))
        )
        .selectExpr(
            "*",
            *(
                f"{csv_fields.unquote(f'_field_{i}')} AS _unquoted_{i}"
                for i in range(max_fields)
            ),
        )
        .selectExpr(
            "*", *(f"{position.unpadded} AS {position.text}" for position in positions)
        )
    )
    return _select_with_barrier(
        split_df,
        *lines_df.columns,
        "_table",
        "_fields",
        *(position.text for position in positions),
    )


def parse_lines(lines_df: DataFrame, *tables: Table) -> DataFrame:
    """Add the tables' columns and ``faults`` to rows that have ``table_name``, ``raw_line`` and ``load_time``.

    Fields are mapped by position. A value that is invalid for its type becomes null, so rules that depend on it are
    skipped. Columns absent from the files get their defaults, and columns belonging to other tables are null.
    No lines are dropped and no shuffle is required.
    """
    fields_by_position = zip_longest(*(table.delivered_fields for table in tables))
    positions = [
        _FieldPosition(index, fields) for index, fields in enumerate(fields_by_position)
    ]
    split_df = _split_fields(lines_df, tables, positions)

    value_exprs = {
        name: sql for position in positions for name, sql in position.values.items()
    }
    column_exprs = _build_column_exprs(tables)
    typed_df = split_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in value_exprs.items())
    ).selectExpr("*", *column_exprs)

    rule_faults_sql = case_by_table(
        {table.name: broken_rules(table.rules) for table in tables}
    )
    faults_sql = f"rtrim(concat_ws(' ', {', '.join(position.fault for position in positions)}, {rule_faults_sql}))"
    validated_df = _select_with_barrier(
        typed_df,
        *lines_df.columns,
        *value_exprs,
        f"IF(_fields IS NULL, 'malformed:*', {faults_sql}) AS faults",
    )
    # Project the columns again after the generator, where Spark can prune the unused ones.
    return validated_df.selectExpr(*lines_df.columns, *column_exprs, "faults")


def has_fault(*kinds: str) -> Column:
    return F.col("faults").rlike(f"({'|'.join(kinds)}):")


def is_valid() -> Column:
    return F.col("faults") == ""


def is_parseable() -> Column:
    """Match well-formed lines with no type faults. They may still contain nulls or violate rules."""
    return ~has_fault(*TYPE_FAULTS)
