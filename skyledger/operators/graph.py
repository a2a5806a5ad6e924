"""Iterative graph algorithms implemented with joins and aggregations.

Each runs until convergence, with no limit on path length. State is checkpointed to shared storage after every
iteration, so query plans stay small and an executor failure costs at most one iteration.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import checkpoint


def find_shortest_paths(
    first_legs: DataFrame,
    extend_paths: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    cost_col: str,
) -> DataFrame:
    """Return the minimum ``cost_col`` and, independently, the fewest legs (``min_legs``) per reachable ``key_cols``.

    ``extend_paths`` adds one leg to each path and must never decrease its cost. Iteration k finds the best paths of up
    to k legs, and only those that just improved are extended again (Bellman-Ford).
    """
    best_paths = first_legs.groupBy(*key_cols).agg(F.min(cost_col).alias(cost_col))
    best_paths = frontier = checkpoint(best_paths.withColumn("min_legs", F.lit(1)))
    for num_legs in count(2):
        if frontier.isEmpty():
            return best_paths
        candidates = extend_paths(frontier).select(
            *key_cols,
            cost_col,
            F.lit(num_legs).alias("min_legs"),
            F.lit(None).alias("known"),
        )
        merged = (
            best_paths.withColumn("known", F.col(cost_col))
            .unionByName(candidates)
            .groupBy(*key_cols)
            .agg(
                *(
                    F.min(column).alias(column)
                    for column in (cost_col, "min_legs", "known")
                )
            )
        )
        merged = checkpoint(merged)
        best_paths = merged.drop("known")
        frontier = merged.filter(f"NOT {cost_col} <=> known").drop("known")


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one, and flag the updated rows as ``moved``."""
    joined = df.join(
        pointers.selectExpr(f"node AS {column}", "component AS _next"), column, "left"
    )
    return joined.withColumns(
        {column: F.coalesce("_next", column), "moved": F.isnotnull("_next")}
    ).drop("_next")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root. Each iteration halves the path length."""
    while True:
        updated = checkpoint(_follow_pointers(pointers, "component", pointers))
        pointers = updated.select("node", "component")
        if updated.filter("moved").isEmpty():
            return pointers


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given edges between ``a`` and ``b``.

    The smallest node of each component is omitted. Each iteration merges nodes into their smallest neighbour and
    contracts the resulting groups, so even a long chain needs only a logarithmic number of iterations.
    """
    components = edges.selectExpr("a AS node", "b AS component").filter("false")
    while True:
        edges = checkpoint(
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return components
        min_neighbours = edges.groupBy(edges.a.alias("node")).agg(
            F.min("b").alias("component")
        )
        roots = _compress_paths(checkpoint(min_neighbours))
        components = checkpoint(
            _follow_pointers(components, "component", roots)
            .select("node", "component")
            .union(roots)
        )
        edges = _follow_pointers(_follow_pointers(edges, "a", roots), "b", roots)
