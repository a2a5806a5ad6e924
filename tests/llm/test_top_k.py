import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.top_k import (
    DISTANCE,
    INNER_PRODUCT,
    quantize,
    compute_segment_stats,
    find_top_k,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df, with_clashing_columns

INT_EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())}
)
FLOAT_EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(1).normal(size=(50, 64))
    bounds = [level @ level.T for level in (*compute_segment_stats(vectors), vectors)]
    assert len(bounds) == 4 and (np.diff(bounds, axis=0) < 1e-9).all()


@pytest.mark.parametrize(
    ("metric", "schema"),
    [
        (INNER_PRODUCT, INT_EMBEDDING_SCHEMA),
        (DISTANCE, INT_EMBEDDING_SCHEMA),
        (DISTANCE, FLOAT_EMBEDDING_SCHEMA),
    ],
)
@pytest.mark.parametrize("block_components", [2_000, 1 << 20])
def test_top_k_matches_brute_force(spark, metric, schema, block_components):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (1200, 11)) + rng.integers(-4, 5, (1200, 1))
    vectors[::3] = vectors[0]
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), schema)
    expected = []
    for query_id in range(0, 1200, 4):
        scores = (
            vectors @ vectors[query_id]
            if metric == INNER_PRODUCT
            else ((vectors - vectors[query_id]) ** 2).sum(axis=1)
        )
        ranked_ids = np.argsort(
            -scores if metric == INNER_PRODUCT else scores, kind="stable"
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[ranked_ids != query_id][:5], 1)
        ]
    assert (
        collect_sorted_rows(
            find_top_k(
                embeddings_df.filter("vec_id % 4 = 0"),
                embeddings_df,
                5,
                metric,
                block_components=block_components,
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, [None, 1]),
        (3, [math.nan, 1]),
        (4, [math.inf, 1]),
        (None, [1, 1]),
    ]
    valid_rows = [(0, [0.5, -0.001]), (5, [1]), (6, []), *[(7, [0.25, 0.25, 9])] * 2]
    embeddings_df = with_clashing_columns(
        make_df(spark, invalid_rows + valid_rows, FLOAT_EMBEDDING_SCHEMA)
    )
    embeddings_df = embeddings_df.withColumn("embedding", quantize("embedding", 256))
    top_k_df = find_top_k(embeddings_df.filter("vec_id < 5"), embeddings_df, 5)
    assert collect_sorted_rows(top_k_df) == [
        (0, 1, 5, 32768),
        (0, 2, 7, 8128),
        (0, 3, 7, 8128),
        (0, 4, 6, 0),
    ]
    empty_df = embeddings_df.filter(F.lit(False))
    assert (
        find_top_k(empty_df, embeddings_df, 5).isEmpty()
        and find_top_k(embeddings_df, empty_df, 5).isEmpty()
    )


def test_large_scores_are_exact_until_they_saturate(spark):
    int32_max = 2**31 - 1
    embeddings_df = make_df(
        spark,
        [(0, [int32_max]), (1, [int32_max]), (2, [2**62]), (3, [-(2**62)])],
        INT_EMBEDDING_SCHEMA,
    )
    actual = collect_sorted_rows(
        find_top_k(embeddings_df.filter("vec_id = 0"), embeddings_df, 3),
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(1, 2, 2**63 - 1024), (2, 1, int32_max**2), (3, 3, 1024 - 2**63)]
