"""Merge new rows into existing tables: column defaults, upserts, insert-only loads and surrogate keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.model import Table
from skyledger.sources.scratch import materialize

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition ID above.
_ROW_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a growing table of narrow rows with unique keys as the build side of a shuffle hash join.

    The probe side is then neither sorted nor spilled. The hint also prevents a broadcast through the driver, which
    Spark chooses even for millions of rows if their compressed files look small. Each shuffle partition of the build
    side must fit in a task's memory.
    """
    return df.hint("shuffle_hash")


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns using their default value, or null if they are nullable. Existing nulls are preserved."""
    existing_cols = set(df.columns)
    missing_fields = [
        field for field in table.fields if field.name not in existing_cols
    ]
    for field in missing_fields:
        if field.default is None and not field.nullable:
            raise ValueError(f"{table.name}.{field.name} is missing and has no default")
    defaults = [
        f"CAST({field.default or 'NULL'} AS {field.spark_type}) AS {field.name}"
        for field in missing_fields
    ]
    return df.selectExpr("*", *defaults) if defaults else df


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order, using defaults for missing columns."""
    casts = [
        f"CAST({field.name} AS {field.spark_type}) AS {field.name}"
        for field in table.fields
    ]
    return with_defaults(df, table).selectExpr(*casts)


def latest(
    versions: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    kept: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Deduplicate to the latest version per key by ``order_cols``, taking the ``kept`` columns from the earliest.

    Uses an aggregation rather than a window, so a hot key is partially aggregated before the shuffle.
    ``extra_aggs`` adds further aggregates over each key's versions.
    """
    sort_key = F.struct(*order_cols)
    update_cols = [
        column for column in versions.columns if column not in (*key_cols, *kept)
    ]
    deduplicated = versions.groupBy(*key_cols).agg(
        F.max_by(F.struct(*update_cols), sort_key).alias("_last"),
        *(F.min_by(column, sort_key).alias(column) for column in kept),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return deduplicated.select(
        *(
            f"_last.{name}" if name in update_cols else name
            for name in versions.columns
        ),
        *extra_aggs,
    )


def filter_new_rows(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Appending only these makes a load idempotent."""
    return df.join(existing.select(*key_cols), list(key_cols), "left_anti")


def with_stored_values(
    batch: DataFrame, existing: DataFrame, key_cols: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Replace the batch's ``kept`` columns with the existing values, including nulls, wherever the key matches."""
    if not kept:
        return batch
    joined = batch.join(
        existing.select(*key_cols, F.struct(*kept).alias("_stored")),
        list(key_cols),
        "left",
    )
    values = {
        column: F.expr(f"IF(_stored IS NULL, {column}, _stored.{column})")
        for column in kept
    }
    return joined.withColumns(values).drop("_stored")


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    kept: Sequence[str] = (),
) -> DataFrame:
    """Insert new rows and overwrite matching rows, even with nulls, preserving their ``kept`` columns.

    Keys must be unique within the batch.
    """
    incoming = with_stored_values(batch, existing, key_cols, kept).select(
        existing.columns
    )
    return incoming.unionByName(filter_new_rows(existing, batch, key_cols))


def with_change_kind(
    batch: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add ``change_kind``, classifying each row as 'inserted', 'unchanged' or 'updated' relative to ``existing``."""
    joined = batch.join(
        existing.select(*key_cols, F.struct(*compare_cols).alias("_stored")),
        list(key_cols),
        "left",
    )
    old_values = F.col("_stored")
    change_kind = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values == F.struct(*compare_cols), "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("change_kind", change_kind).drop("_stored")


def row_index_in_partition(monotonic_id: Column) -> Column:
    return monotonic_id % (1 << _ROW_BITS)


def with_surrogate_key(df: DataFrame, key_col: str, max_existing_key: int) -> DataFrame:
    """Assign each row a unique integer key above ``max_existing_key``, in row order and without shuffling the rows.

    The initial load is numbered in one pass, with a large key range per partition. Repeating that on every load would
    exhaust the key space, so later loads are materialized, counted per partition and numbered consecutively. The keys
    are non-deterministic until written: write the result and read the keys back from the written table.
    """
    numbered = df.withColumn(key_col, F.monotonically_increasing_id())
    if max_existing_key == 0:
        return numbered.withColumn(key_col, F.col(key_col) + 1)
    numbered = materialize(numbered)
    partition_id = F.shiftright(key_col, _ROW_BITS).cast("int")
    row_index = row_index_in_partition(F.col(key_col))
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
            initial=max_existing_key + 1,
        )
    )
    return numbered.withColumn(
        key_col,
        F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id] + row_index,
    )
