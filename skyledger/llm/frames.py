"""Column and DataFrame helpers that avoid name collisions with unrelated input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str | Column) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key(id_column: str, content: str | Column) -> Column:
    """Build a key that distinguishes documents with duplicate or null ids by content hash. Sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("anonymous"),
        F.col(id_column).alias("id"),
        F.xxhash64(content).alias("content"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def get_unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct passes through a generator, so the optimizer cannot inline an expensive expression into later filters.
    """
    temp_column = get_unique_column_name(df, "fields")
    df = df.withColumn(temp_column, F.explode(F.array(struct_column)))
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``lookup_df`` where its ``key`` equals ``join_key``, adding the match as the struct ``output_column``.

    Unmatched rows get null. Null fields of a struct key compare as equal. Spark broadcasts ``lookup_df`` if its
    measured size is small enough, and otherwise shuffles both sides and splits skewed partitions.
    """
    lookup_struct_df = lookup_df.select(F.struct("*").alias(output_column))
    return df.join(lookup_struct_df, join_key == F.col(output_column)["key"], "left")
