"""Table constraint checks as set-based queries. Each returns all violations instead of failing on the first.

A violation has ``table_name``, ``rule_kind``, ``rule_name``, ``row_key`` and a free-text ``detail``. Intermediate
results store each row's violations in a ``faults`` column as space-separated ``kind:name`` entries.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import format_key
from skyledger.model import ForeignKey, Rule, Table

VIOLATION_TYPES = dict.fromkeys(
    ("table_name", "rule_kind", "rule_name", "row_key", "detail"), "string"
)


def broken_rules(rules: Iterable[Rule]) -> str:
    """Build a SQL expression listing a row's rule violations. It evaluates to an empty string for a valid row."""
    checks_sql = "".join(
        f", IF(NOT ({rule.predicate}), '{rule.kind}:{rule.name}', NULL)"
        for rule in rules
    )
    return f"concat_ws(' '{checks_sql})"


def with_violations(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    return df.selectExpr("*", f"{broken_rules(rules)} AS faults")


def explode_faults(df: DataFrame) -> DataFrame:
    """Explode the ``faults`` column into one row per violation, with its ``rule_kind`` and ``rule_name``."""
    exploded = df.filter("faults != ''").selectExpr(
        "*", "explode(split(faults, ' ')) AS _fault"
    )
    return exploded.selectExpr(
        "* EXCEPT (faults, _fault)",
        "substring_index(_fault, ':', 1) AS rule_kind",
        "substring_index(_fault, ':', -1) AS rule_name",
    )


def to_violations(
    df: DataFrame,
    table: Table,
    row_key: Column,
    detail: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Project rows with ``rule_kind`` and ``rule_name`` to the violation schema, retaining ``extra_cols``."""
    return df.select(
        *extra_cols,
        F.lit(table.name).alias("table_name"),
        "rule_kind",
        "rule_name",
        row_key.alias("row_key"),
        detail.cast("string").alias("detail"),
    )


def with_rule_labels(df: DataFrame, kind: str, name: str) -> DataFrame:
    return df.selectExpr("*", f"'{kind}' AS rule_kind", f"'{name}' AS rule_name")


def find_rule_violations(
    df: DataFrame, table: Table, rules: Iterable[Rule], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in a single scan, without a shuffle, and return the violations."""
    return to_violations(
        explode_faults(with_violations(df, rules)),
        table,
        format_key(table.key),
        F.lit(None),
        extra_cols,
    )


def find_foreign_key_violations(
    df: DataFrame,
    table: Table,
    foreign_key: ForeignKey,
    parent: DataFrame,
    extra_cols: Sequence[str] = (),
    condition: str = "true",
) -> DataFrame:
    """Report non-null foreign keys with no parent row satisfying ``condition``. ``detail`` is the foreign key value."""
    column_pairs = zip(foreign_key.columns, foreign_key.parent_columns, strict=True)
    join_condition = " AND ".join(
        f"child.{column} = parent.{parent_column}"
        for column, parent_column in column_pairs
    )
    children = df.dropna(subset=list(foreign_key.columns)).alias("child")
    orphans = children.join(
        parent.alias("parent"), F.expr(f"{join_condition} AND {condition}"), "left_anti"
    )
    orphans = with_rule_labels(orphans, "missing_parent", foreign_key.columns[0])
    return to_violations(
        orphans,
        table,
        format_key(table.key),
        format_key(foreign_key.columns),
        extra_cols,
    )
