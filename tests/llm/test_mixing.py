import random
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import MixLevel, MixConfig, mix_documents, plan_budgets
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents_df,
    make_df,
    with_clashing_columns,
)

LEAF_SCHEMA = pa.schema({"key": pa.list_(pa.string()), "tokens": pa.int64()})
MIXTURE_LEVELS = (
    MixLevel("domain", {"web": 3}),
    MixLevel("lang", {"xx": 0, ("web", "en"): 2}),
    MixLevel("source"),
)
LEAF_SIZES = {
    "web en a": 5000,
    "web en b": 50,
    "web de a": 5000,
    "web xx a": 5000,
    "books en a": 200,
    "books de a": 100,
}


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (160, 1, [40, 40, 40, 0, 20, 20]),
        (800, 1, [350, 50, 200, 0, 100, 100]),
        (1200, 1, [550, 50, 300, 0, 200, 100]),
        (3300, 1, [1950, 50, 1000, 0, 200, 100]),
        (3300, 2, [1700, 100, 900, 0, 400, 200]),
        (10**6, 1, [5000, 50, 5000, 0, 200, 100]),
        (5, 1, [2, 1, 1, 0, 0, 1]),
    ],
    ids=[
        "no shortage",
        "among sources",
        "among languages",
        "among domains",
        "two epochs",
        "all dry",
        "whole tokens",
    ],
)
def test_redistributes_token_shortfall_to_siblings_before_ancestors(
    spark, total, max_epochs, expected
):
    leaves_df = make_df(
        spark, [(path.split(), size) for path, size in LEAF_SIZES.items()], LEAF_SCHEMA
    )
    budgets_df = plan_budgets(
        leaves_df, MixConfig(MIXTURE_LEVELS, total, max_epochs=max_epochs)
    )
    assert {
        " ".join(key): budget
        for key, budget in collect_sorted_rows(budgets_df, "key", "budget")
    } == dict(zip(LEAF_SIZES, expected))


def test_selects_shortest_prefix_across_epochs_that_fills_each_leaf_budget(
    spark, many_tasks
):
    rng = random.Random(7)
    rows = [
        (doc_id, "w " * rng.randint(0, 20), None, "hot" if doc_id % 9 else "rare")
        for doc_id in range(900)
    ]
    docs_df = make_documents_df(spark, rows)
    config = MixConfig([MixLevel("source")], total_tokens=5000, max_epochs=3, seed=1)
    columns = ("source", "epoch", "place", "doc_id", "n_tokens")
    all_rows, expected = (
        collect_sorted_rows(
            mix_documents(docs_df, replace(config, total_tokens=10**9)), *columns
        ),
        [],
    )
    assert len(all_rows) == 3 * len(rows)
    for source in ("hot", "rare"):
        source_rows = [row for row in all_rows if row[0] == source]
        expected += [
            row
            for row, cumulative_tokens in zip(
                source_rows, accumulate(row[-1] for row in source_rows)
            )
            if cumulative_tokens - row[-1] < 2500
        ]
    assert (
        collect_sorted_rows(mix_documents(docs_df.repartition(5), config), *columns)
        == expected
    )
    assert collect_sorted_rows(
        mix_documents(docs_df, replace(config, seed=2)), "doc_id"
    ) != sorted((row[3],) for row in expected)


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    config = MixConfig([MixLevel("lang"), MixLevel("source")])
    mixed_df = mix_documents(with_clashing_columns(docs_df), config)
    nonempty_leaf_docs_df = make_documents_df(
        spark,
        [row for row in EDGE_CASE_ROWS if row[2:] not in [(None, None), ("bb", "web")]],
    )
    assert collect_sorted_rows(mixed_df, *docs_df.columns) == collect_sorted_rows(
        nonempty_leaf_docs_df
    )
    assert_clashing_columns_preserved(mixed_df, "epoch", "n_tokens", "place")
    assert mix_documents(docs_df, config, tokens=F.col("n_chars")).isEmpty()
    assert mix_documents(make_documents_df(spark, []), config).isEmpty()
