"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ta re mi lo su ka ne do pi ru".split(),
    "bb": "sch ung ei ö ach ver ß zu keit ü".split(),
    "cc": "ou é eau que ç ier è oi ment ê".split(),
}

# Column names that collide with operators' temporary or output columns, or that require quoting.
CLASHING_COLUMNS = (
    *(
        "key",
        "id",
        "count",
        "rank",
        "score",
        "rule",
        "host",
        "place",
        "epoch",
        "tokens",
        "n_tokens",
        "n_words",
        "kept",
    ),
    *(
        "fingerprint",
        "leader",
        "starts",
        "removed_spans",
        "lang_pred",
        "token_ids",
        "limits",
        "position",
        "node",
    ),
    *(
        "_fields",
        "_FOUND",
        "_text",
        "_leader",
        "_rank",
        "_end",
        "_epoch",
        "_limits",
        "_row",
        "a.b",
        "x y",
    ),
)


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of ID, text and optional language and source. Omitted fields are null."""
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def assert_clashing_columns_preserved(df: DataFrame, *overwritten: str) -> None:
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns and table.num_rows > 0
    assert all(
        set(table[name].to_pylist()) == {"mine"}
        for name in CLASHING_COLUMNS
        if name not in overwritten
    )


# Covers nulls in every column, blank and very long texts, a duplicate row, and duplicate or null IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "aa", "web"),
    (1, generate_text(1, 80), "aa", "web"),
    (1, generate_text(2, 80), "aa", "web"),
    (None, generate_text(3, 80, "bb"), "bb", None),
    (None, generate_text(4, 80), None, "web"),
    (5, None, "aa", "web"),
    (6, "", None, None),
    (7, " \t\r\n\x0b\x0c", "bb", "web"),
    (8, "\n".join(generate_text(line, 40) for line in range(100, 1600)), "aa", "books"),
    (9, "x" * 100_000, "aa", "web"),
    (-10, "İstanbul\u00a0ΣΑΣ 🛫\x00 e\u0301 \u2028 123 <|endoftext|>", "cc", "web"),
    (2**63 - 1, "one two", "cc", "web"),
    (None, None, None, None),
]
