"""Schema definitions for all tables: columns, keys, defaults and constraints."""

from skyledger.model.operational import FLIGHT_KEY, OPERATIONAL
from skyledger.model.table import Field, ForeignKey, Rule, Table, Tables
from skyledger.model.warehouse import WAREHOUSE

__all__ = [
    "FLIGHT_KEY",
    "OPERATIONAL",
    "WAREHOUSE",
    "Field",
    "ForeignKey",
    "Rule",
    "Table",
    "Tables",
]
