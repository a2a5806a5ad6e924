import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from skyledger.network.queries import airport_importance
from skyledger.operators.graph import connected_components
from skyledger.operators.page_rank import STEPS_PER_CHECKPOINT, page_rank
from skyledger.sources.sql import ACTIVE_TICKETS_CTE
from tests.comparing import arrow_to_tuples, collect_sorted_rows, run_sql


def make_df(spark, rows: list[tuple], *columns: str):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=list(columns))
    )


def compute_exact_page_rank(edges: list[tuple]) -> dict:
    """Compute the exact PageRank fixed point by solving a dense linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, scores / len(nodes), strict=True))


def test_connected_components_of_long_chain_star_and_pair(spark):
    nodes = random.Random(5).sample(range(1000), 402)
    chain = nodes[:300]
    star = nodes[300:400]
    pair = nodes[400:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        tuple(pair),
        tuple(reversed(pair)),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(connected_components(make_df(spark, edges, "a", "b")))
        == expected
    )


def test_page_rank_with_cycle_dangling_node_and_unreachable_node(spark):
    edges = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("c", "a", 1),
        ("d", "a", 3),
        ("d", "e", 1),
        ("x", "y", 2),
        ("y", "x", 9),
    ]
    scores = dict(
        collect_sorted_rows(
            page_rank(make_df(spark, edges, "source", "target", "weight"))
        )
    )
    assert scores == pytest.approx(compute_exact_page_rank(edges), abs=1e-10)


def test_page_rank_on_chain_longer_than_checkpoint_interval(spark):
    edges = [(node, node + 1, 1) for node in range(2 * STEPS_PER_CHECKPOINT)]
    scores = dict(
        collect_sorted_rows(
            page_rank(
                make_df(spark, edges, "source", "target", "weight"), tolerance=1e-4
            )
        )
    )
    assert (
        sum(
            abs(scores[node] - exact_score)
            for node, exact_score in compute_exact_page_rank(edges).items()
        )
        < 1e-4
    )


def test_airport_importance_matches_exact_page_rank(spark, samples):
    data_dir = str(samples / "sf0.01")
    sql = f"""WITH {ACTIVE_TICKETS_CTE} SELECT origin_airport, destination_airport, count(*)
        FROM live JOIN flight USING (flight_number, scheduled_date) JOIN route USING (route_code) GROUP BY ALL"""
    edges = arrow_to_tuples(run_sql(sql, data_dir))
    result = collect_sorted_rows(airport_importance(spark, data_dir))
    assert {code: score for code, _, _, score in result} == pytest.approx(
        compute_exact_page_rank(edges), abs=1e-10
    )
    for code, tickets_out, tickets_in, _ in result:
        assert tickets_out == sum(
            weight for source, _, weight in edges if source == code
        )
        assert tickets_in == sum(
            weight for _, target, weight in edges if target == code
        )
