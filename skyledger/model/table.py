"""Classes and helpers for declaring the table schemas that drive parsing, merging and validation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"

# The column that holds a batch's load timestamp. Default expressions may reference it.
LOAD_TIME = "load_time"


@dataclass(frozen=True)
class Field:
    """A column with its SQL type.

    ``default`` is a SQL expression used when the column is missing from the input; it never replaces a null.
    A column with ``delivered=False`` is absent from CSV files, so an upsert preserves its stored value.
    ``spelling`` is a pattern for the value's format in source files, if that differs from the default for its type.
    """

    name: str
    sql_type: str
    nullable: bool = False
    default: str | None = None
    delivered: bool = True
    spelling: str | None = None

    @property
    def kind(self) -> str:
        return self.sql_type.partition("(")[0]

    @property
    def is_text(self) -> bool:
        return self.kind in ("char", "varchar")

    @property
    def max_length(self) -> int:
        return int(self.sql_type.partition("(")[2].rstrip(")"))

    @property
    def spark_type(self) -> str:
        return "string" if self.is_text else self.sql_type


@dataclass(frozen=True)
class Rule:
    """A row-level SQL predicate. As with a SQL CHECK constraint, a row passes when the predicate is null."""

    kind: str
    name: str
    predicate: str


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the business key; ``generated_key`` names the surrogate key, if any."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    generated_key: str | None = None
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: tuple[Rule, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    @property
    def delivered_fields(self) -> list[Field]:
        return [field for field in self.fields if field.delivered]

    @property
    def delivered_columns(self) -> list[str]:
        return [field.name for field in self.delivered_fields]

    @property
    def kept_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.delivered]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """All column sets that have a uniqueness constraint."""
        surrogate_key = (self.generated_key,) if self.generated_key else ()
        return [key for key in (self.key, self.unique, surrogate_key) if key]

    @property
    def not_null_rules(self) -> list[Rule]:
        required_columns = (field.name for field in self.fields if not field.nullable)
        return [
            Rule("not_null", name, f"{name} IS NOT NULL") for name in required_columns
        ]


def unconstrained_table(name: str, key: tuple[str, ...] = (), /, **types: str) -> Table:
    """Declare a job output table with no constraints."""
    return Table(
        name,
        tuple(
            Field(column, sql_type, nullable=True) for column, sql_type in types.items()
        ),
        key,
    )


def references(
    column: str, parent: str, parent_column: str | None = None
) -> ForeignKey:
    return ForeignKey((column,), parent, (parent_column or column,))


def positive(column: str) -> Rule:
    return Rule("range", column, f"{column} > 0")


def non_negative(column: str) -> Rule:
    return Rule("range", column, f"{column} >= 0")


def one_of(column: str, allowed_values: tuple[str, ...]) -> Rule:
    values_sql = ", ".join(f"'{value}'" for value in allowed_values)
    return Rule("domain", column, f"{column} IN ({values_sql})")


def index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}
