"""Data quality findings for upstream data providers, read from the operational load's published reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import utc_date
from skyledger.model import Tables
from skyledger.model.table import LOAD_TIME
from skyledger.operators.parse import RULE_FAULTS
from skyledger.plans.delivery_checks import WITH_KEPT_COLUMNS
from skyledger.plans.operational_load import LOAD_VIOLATIONS, MISSING_PARENTS

_SINGLE_COLUMN_FAULTS = ("too_long", "bad_value", "not_null", "range", "domain")


def _select_line_columns(findings_df: DataFrame, *columns) -> DataFrame:
    return findings_df.select(
        utc_date(LOAD_TIME).alias("delivery_date"), "table_name", "line_id", *columns
    )


def get_rejection_reasons(tables: Tables) -> DataFrame:
    """Return each rejected line's faults as a ``reason`` and ``column_name`` (``*`` if not specific to one column)."""
    rule_kind = F.col("rule_kind")
    rule_name = F.col("rule_name")
    reason = (
        F.when(rule_name.endswith(WITH_KEPT_COLUMNS), "seats")
        .when(rule_kind.isin(*RULE_FAULTS), "rule")
        .when(rule_kind.isin("too_long", "bad_value"), "unfit")
        .when(rule_kind == "not_null", "missing")
        .otherwise(rule_kind)
    )
    column_name = F.when(rule_kind.isin(*_SINGLE_COLUMN_FAULTS), rule_name).otherwise(
        "*"
    )
    return _select_line_columns(
        tables[LOAD_VIOLATIONS.name],
        reason.alias("reason"),
        column_name.alias("column_name"),
    )


def get_orphan_lines(tables: Tables) -> DataFrame:
    """Return lines that were loaded while their parent was missing, with the foreign key column and its value."""
    column_name = F.col("rule_name").alias("column_name")
    missing_value = F.col("detail").alias("missing_value")
    return _select_line_columns(
        tables[MISSING_PARENTS.name], column_name, "row_key", missing_value
    )
