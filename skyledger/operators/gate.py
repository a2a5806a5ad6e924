"""Validate all declared constraints across several tables with one scan per table and a single shuffle.

Each row emits an occurrence for each of its unique and foreign keys. Grouping the occurrences by key detects both
duplicate keys and foreign keys with no parent row. References to a hot parent key are partially aggregated before
the shuffle, so they cause no skew. Previously validated rows are pruned before the shuffle with a Bloom filter on
the keys that occur in the new rows.

Surrogate keys are mostly consecutive, so each group packs 64 of them into a bitmask. This detects exactly whether a
violation exists, but does not report the key. A second pass identifies individual keys only if validation fails.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import format_encoded_key, encode_key
from skyledger.model import Table, Tables
from skyledger.operators.constraints import explode_faults, with_violations
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.operators.merge import union_all

_MASK_WIDTH = 64

# Key occurrence roles: a row's own unique key, a foreign key reference, or a report of row-level violations.
_HOLDS, _REFERS, _REPORTS = range(3)


@dataclass(frozen=True)
class _UniqueKey:
    """A table's unique key. Values are split into a text part and, if the last column is an integer, a numeric part."""

    key_no: int
    table_name: str
    columns: tuple[str, ...]
    has_number: bool

    def mention(self, columns: Sequence[str], role: int) -> str:
        """Build the SQL struct for an occurrence of this key, taking its value from ``columns``."""
        text_cols, number_sql = (
            (columns[:-1], columns[-1]) if self.has_number else (columns, "0")
        )
        text_sql = encode_key(text_cols) or "''"
        return f"struct({self.key_no} AS key_no, {text_sql} AS text, bigint({number_sql}) AS number, {role} AS role)"

    @property
    def description(self) -> str:
        """The SQL struct with the table name, key name and reconstructed value of an occurrence."""
        value_sql = "text"
        if self.has_number:
            value_sql = "number" if len(self.columns) == 1 else "text || '|' || number"
        return f"struct('{self.table_name}' AS table_name, '{self.columns[0]}' AS key_name, string({value_sql}) AS value)"


def _collect_unique_keys(
    tables: Collection[Table],
) -> dict[tuple[str, tuple[str, ...]], _UniqueKey]:
    """Return the unique keys that the tables declare or reference, indexed by table name and key columns."""
    keys = {}
    for table in tables:
        integer_cols = {
            field.name for field in table.fields if field.kind in ("int", "bigint")
        }
        declared_keys = [(table.name, key, key) for key in table.unique_keys]
        referenced_keys = [
            (fk.parent, fk.parent_columns, fk.columns) for fk in table.foreign_keys
        ]
        for table_name, key, columns in (*declared_keys, *referenced_keys):
            keys.setdefault(
                (table_name, key),
                _UniqueKey(
                    len(keys), table_name, key, has_number=columns[-1] in integer_cols
                ),
            )
    return keys


def _build_key_occurrences(
    tables: Collection[Table], rows: Tables, trusted: Tables
) -> DataFrame:
    keys, dfs = _collect_unique_keys(tables), []
    for table in tables:
        occurrence_exprs = [
            *(keys[table.name, key].mention(key, _HOLDS) for key in table.unique_keys),
            *(
                keys[fk.parent, fk.parent_columns].mention(fk.columns, _REFERS)
                for fk in table.foreign_keys
            ),
            f"IF(faults = '', NULL, {keys[table.name, table.key].mention(table.key, _REPORTS)})",
        ]
        checked = with_violations(
            rows[table.name], [*table.not_null_rules, *table.rules]
        )
        dfs.append(
            checked.selectExpr(
                "faults", f"inline(array({', '.join(occurrence_exprs)}))"
            )
        )
    new_occurrences = union_all(dfs).filter(
        f"role = {_REPORTS} OR (text IS NOT NULL AND number IS NOT NULL)"
    )
    parent_keys = sorted(
        {
            (fk.parent, fk.parent_columns)
            for table in tables
            for fk in table.foreign_keys
        }
    )
    trusted_dfs = [
        trusted[parent].selectExpr(
            "'' AS faults", f"inline(array({keys[parent, key].mention(key, _HOLDS)}))"
        )
        for parent, key in parent_keys
        if parent in trusted
    ]
    if not trusted_dfs:
        return new_occurrences
    trusted_keys = {(parent, key) for parent, key in parent_keys if parent in trusted}
    lookup_dfs = []
    for table in tables:
        key_usages = [((table.name, key), key) for key in table.unique_keys]
        key_usages += [
            ((fk.parent, fk.parent_columns), fk.columns) for fk in table.foreign_keys
        ]
        if occurrence_exprs := [
            keys[key].mention(columns, _REFERS)
            for key, columns in key_usages
            if key in trusted_keys
        ]:
            lookup_dfs.append(
                rows[table.name].selectExpr(
                    f"inline(array({', '.join(occurrence_exprs)}))"
                )
            )
    return new_occurrences.unionByName(
        apply_bloom_filter(
            union_all(trusted_dfs), union_all(lookup_dfs), ["key_no", "text", "number"]
        )
    )


def _find_violating_groups(occurrences: DataFrame, width: int) -> DataFrame:
    """Return the groups of ``width`` consecutive keys that contain a missing or duplicate key.

    Row-level violations form separate groups with ``holders = 0``, so they are always returned.
    """
    return (
        occurrences.withColumn(
            "bit", F.expr(f"shiftleft(1L, int(pmod(number, {width})))")
        )
        .groupBy(
            "key_no",
            "text",
            F.expr(f"number - pmod(number, {width}) AS number"),
            F.expr(f"IF(role = {_REPORTS}, faults, '') AS faults"),
        )
        .agg(
            F.expr(f"count_if(role = {_HOLDS}) AS holders"),
            F.expr(f"bit_or(IF(role = {_HOLDS}, bit, 0)) AS held"),
            F.bit_or("bit").alias("mentioned"),
        )
        .filter("holders > bit_count(held) OR mentioned != held")
    )


def keeps_constraints(tables: Collection[Table], rows: Tables, trusted: Tables) -> bool:
    """Return whether ``rows`` satisfy all constraints declared on the tables.

    ``trusted`` holds previously validated rows, which may be referenced but are not revalidated.
    """
    return (
        _find_violating_groups(
            _build_key_occurrences(tables, rows, trusted), _MASK_WIDTH
        ).count()
        == 0
    )


def find_constraint_violations(
    tables: Collection[Table], rows: Tables, trusted: Tables
) -> DataFrame:
    """Return not-null, rule, unique key and foreign key violations.

    For key violations, ``detail`` is the number of rows that have the unique key value.
    """
    description_cases = " ".join(
        f"WHEN {key.key_no} THEN {key.description}"
        for key in _collect_unique_keys(tables).values()
    )
    key_violation_sql = "IF(holders = 0, 'missing_key:', 'repeated_key:') || key_name"
    violating_keys = (
        _find_violating_groups(_build_key_occurrences(tables, rows, trusted), width=1)
        .selectExpr("*", f"inline(array(CASE key_no {description_cases} END))")
        .withColumn("detail", F.expr("IF(faults = '', string(holders), NULL)"))
        .withColumn("faults", F.expr(f"IF(faults = '', {key_violation_sql}, faults)"))
    )
    violations = explode_faults(violating_keys).withColumn(
        "row_key", format_encoded_key("value")
    )
    return violations.select(
        "table_name", "rule_kind", "rule_name", "row_key", "detail"
    )
