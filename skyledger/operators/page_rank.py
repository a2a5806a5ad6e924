"""Weighted PageRank implemented with iterative joins, using one shuffle per iteration.

Plain power iteration needs well over a hundred iterations on a hub-and-spoke network. The scores are therefore
periodically checkpointed and refined with reduced rank extrapolation, which cuts the iteration count to about a third.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import checkpoint

STEPS_PER_CHECKPOINT = 12


def _run_iteration(
    history: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Append each node's next score to ``scores``. Its previous scores propagate through a zero-weight self-loop."""
    contributions = (
        history.withColumnRenamed("node", "source")
        .hint("shuffle_hash")
        .join(transitions, "source")
    )
    previous_scores_sql = "first(scores) FILTER (WHERE share = 0)"
    scores = F.expr(
        f"array_append({previous_scores_sql}, 1 + {damping}D * sum(element_at(scores, -1) * share)) AS scores"
    )
    return contributions.groupBy(F.expr("target AS node")).agg(scores)


def _weighted_sum(array_col: str, weights: np.ndarray) -> Column:
    """Return the weighted sum of the last ``len(weights)`` elements of an array column."""
    terms = (
        f"element_at({array_col}, {index}) * {weight}D"
        for index, weight in enumerate(weights, -len(weights))
    )
    return F.expr(" + ".join(terms))


def _extrapolate_scores(history: DataFrame, last_residual: float) -> Column:
    """Return the combination of recent scores that minimizes the residual, or the latest score if it is no worse."""
    dot_products = [
        F.expr(f"sum(move * moves[{step}])") for step in range(STEPS_PER_CHECKPOINT)
    ]
    gram_rows = (
        history.select("moves", F.posexplode("moves").alias("step", "move"))
        .groupBy("step")
        .agg(*dot_products)
    )
    gram = np.array([row[1:] for row in sorted(gram_rows.collect())])
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-14 * np.eye(len(gram)), np.ones(len(gram))
    )
    weights /= weights.sum()
    extrapolated_residual = history.select(
        F.sum(F.abs(_weighted_sum("moves", weights)))
    ).first()[0]
    return (
        _weighted_sum("scores", weights)
        if extrapolated_residual < last_residual
        else F.element_at("scores", -1)
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and a positive ``weight``.

    The scores sum to 1, with a total absolute error below ``tolerance``. A dangling node (one with no outgoing edges)
    distributes its score uniformly, like a random jump. That only rescales the solution, so the final normalization
    handles it and no iteration needs a global sum.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", "double(weight) / outgoing AS share"
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    transitions = checkpoint(
        transitions.union(nodes.select("node", "node", F.lit(0.0))).repartition(
            "source"
        )
    )

    latest_score = F.element_at("scores", -1)
    deltas = F.expr(
        f"transform(sequence(1, {STEPS_PER_CHECKPOINT}), step -> scores[step] - scores[step - 1])"
    )
    history = nodes
    estimate = F.lit(1 / (1 - damping))
    while True:
        history = history.select("node", F.array(estimate).alias("scores"))
        for _ in range(STEPS_PER_CHECKPOINT):
            history = _run_iteration(history, transitions, damping)
        history = checkpoint(history.withColumn("moves", deltas))
        total_score, last_residual = history.select(
            F.sum(latest_score), F.sum(F.abs(F.element_at("moves", -1)))
        ).first()
        # Each further residual is at most ``damping`` times the previous one, which bounds the remaining error.
        if (
            total_score is None
            or 2 * last_residual * damping / (1 - damping) < tolerance * total_score
        ):
            return history.select(
                "node", (latest_score / (total_score or 1)).alias("score")
            )
        estimate = _extrapolate_scores(history, last_residual)
