"""Exact nearest-neighbour search, pruned by segment means and standard deviations (Hwang, Han and Ahn, 2012).

When two vectors are split into segments of n components, their squared distance is at least the sum over the segments
of ``n * ((mean - mean')^2 + (std - std')^2)``, and finer segments tighten that bound. Since the vector norms are known,
the same sum gives an upper bound on the inner product. A pair is pruned if the bound at any resolution shows that it
cannot beat the query's current k-th best match. Only the remaining pairs are scored exactly.

Queries and candidates are partitioned into blocks of bounded size. Each pair of blocks (a tile) is searched separately.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.session import get_shuffle_partitions
from skyledger.sources.scratch import materialize

INNER_PRODUCT = "inner_product"
DISTANCE = "squared_distance"
# Number of vector components per block (about 8 MB).
BLOCK_COMPONENTS = 1 << 20

_SEARCH_BATCH_SIZE = 256
_TASKS_PER_PARTITION = 16
# Relative tolerance that keeps floating-point error in the bounds from pruning valid matches.
_PRUNING_TOLERANCE = 1e-9
_LONG_LIMIT = float(2**63 - 1024)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def compute_segment_stats(matrix: np.ndarray) -> list[np.ndarray]:
    """Return each row's segment means and standard deviations from coarse to fine, scaled to preserve its norm."""
    levels, segment_size = [], 2
    while not levels or segment_size <= matrix.shape[1]:
        segments = np.pad(
            matrix, ((0, 0), (0, -matrix.shape[1] % segment_size))
        ).reshape(len(matrix), -1, segment_size)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            * math.sqrt(segment_size)
        )
        segment_size *= 4
    return levels[::-1]


@dataclass(frozen=True)
class _Block:
    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Block":
        vectors = _to_matrix(table["vector"], dim)
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        return cls(
            table["id"].to_numpy(),
            vectors,
            squared_norms,
            compute_segment_stats(vectors),
        )


def _prune_candidates(
    queries: _Block, candidates: _Block, max_costs: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose cost (squared distance or negated inner product) may be within ``max_costs``."""
    rows = np.arange(len(queries.ids))
    columns = np.arange(len(candidates.ids))
    mask = queries.ids[:, None] != candidates.ids
    squared_norms = queries.squares[:, None] + candidates.squares
    min_products = (
        (squared_norms - max_costs[:, None]) / 2
        if metric == DISTANCE
        else -max_costs[:, None]
    ) - _PRUNING_TOLERANCE * squared_norms
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        mask &= ~(query_stats[rows] @ candidate_stats[columns].T < min_products)
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            active = np.ix_(row_mask, column_mask)
            rows = rows[row_mask]
            columns = columns[column_mask]
            mask = mask[active]
            min_products = min_products[active]
    row_idx, column_idx = np.nonzero(mask)
    return rows[row_idx], columns[column_idx]


def _compute_costs(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    if metric == DISTANCE:
        return np.einsum("ij,ij->i", left - right, left - right)
    return -np.einsum("ij,ij->i", left, right)


def _compute_exact_costs(
    queries: _Block,
    candidates: _Block,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    metric: str,
) -> np.ndarray:
    left = queries.vectors[query_idx]
    right = candidates.vectors[candidate_idx]
    costs = _compute_costs(left, right, metric)
    if (
        costs.dtype.kind == "i"
        and 2 * (queries.squares.max() + candidates.squares.max()) >= _LONG_LIMIT
    ):
        approx_costs = _compute_costs(
            left.astype(float), right.astype(float), metric
        ).clip(-_LONG_LIMIT, _LONG_LIMIT)
        costs = np.where(
            np.abs(approx_costs) < _LONG_LIMIT, costs, approx_costs.astype(np.int64)
        )
    return costs


def _search(
    queries: _Block, candidate_batches: list[_Block], k: int, metric: str
) -> pa.Table:
    query_idx, match_ids, costs = (
        np.zeros(0, int),
        candidate_batches[0].ids[:0],
        np.zeros(0, queries.vectors.dtype),
    )
    max_costs = np.full(len(queries.ids), np.inf)
    for candidates in candidate_batches:
        new_query_idx, candidate_idx = _prune_candidates(
            queries, candidates, max_costs, metric
        )
        new_costs = _compute_exact_costs(
            queries, candidates, new_query_idx, candidate_idx, metric
        )
        qualifies = new_costs <= max_costs[new_query_idx]
        query_idx, costs = np.append(query_idx, new_query_idx[qualifies]), np.append(
            costs, new_costs[qualifies]
        )
        match_ids = np.append(match_ids, candidates.ids[candidate_idx[qualifies]])
        order = np.lexsort((match_ids, costs, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        max_costs[query_idx[order[rank == k - 1]]] = costs[order[rank == k - 1]]
        query_idx, match_ids, costs = (
            values[order[rank < k]] for values in (query_idx, match_ids, costs)
        )
    return pa.table(
        {"query_id": queries.ids[query_idx], "id": match_ids, "cost": costs}
    )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str, copies: int
) -> DataFrame:
    """Drop invalid rows and cap duplicates at ``copies``. More cannot change the result and would skew block sizes."""
    vector = F.col(vector_column).cast(f"array<{element_type}>")
    typed_df = df.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    valid_df = typed_df.filter(
        F.isnotnull("id")
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )
    counts_df = valid_df.groupBy("id", "vector").count()
    repeated = F.explode(
        F.array_repeat("vector", F.least("count", F.lit(copies)).cast("int"))
    )
    return materialize(counts_df.select("id", repeated.alias("vector")))


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top candidates for each ``query_id``, with their 1-based ``rank``, id and ``score``.

    Candidates are ranked by highest inner product or lowest squared distance, with ties broken by the smaller id. A
    candidate with the query's own id is skipped. Scores of integer vectors are exact longs that saturate on overflow.
    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded.
    Duplicate candidates each get their own rank, and queries with the same id share one ranking.
    """
    if k < 1 or metric not in (INNER_PRODUCT, DISTANCE):
        raise ValueError(
            f"k must be positive and the metric {INNER_PRODUCT} or {DISTANCE}"
        )
    input_types = (
        df.select(vector_column).schema[0].dataType.elementType
        for df in (queries, candidates)
    )
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries = _prepare_vectors(
        queries, id_column, vector_column, element_type, copies=1
    )
    candidates = _prepare_vectors(
        candidates, id_column, vector_column, element_type, copies=k
    )

    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    dim = max(max_dim or 1 for _, max_dim in shapes)
    query_blocks, candidate_blocks = (
        max(1, math.ceil(num_rows * dim / block_components)) for num_rows, _ in shapes
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.hash("id", "vector"), num_blocks)

    def replicate_to_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def split_into_batches(table: pa.Table) -> list[_Block]:
        return [
            _Block.of(table.slice(start, _SEARCH_BATCH_SIZE), dim)
            for start in range(0, len(table), _SEARCH_BATCH_SIZE)
        ]

    def search_tile(tile: pa.Table) -> pa.Table:
        query_rows = tile.filter(tile["asks"])
        candidate_rows = tile.filter(pc.invert(tile["asks"]))
        if len(query_rows) == 0 or len(candidate_rows) == 0:
            cost_type = pa.int64() if element_type == "long" else pa.float64()
            return pa.schema(
                {"query_id": pa.int64(), "id": pa.int64(), "cost": cost_type}
            ).empty_table()
        candidate_batches = split_into_batches(candidate_rows)
        return pa.concat_tables(
            _search(batch, candidate_batches, k, metric)
            for batch in split_into_batches(query_rows)
        )

    def assign_tiles(
        df: DataFrame, is_query: bool, query_block: Column, candidate_block: Column
    ) -> DataFrame:
        blocks_df = df.select(
            "*",
            F.lit(is_query).alias("asks"),
            query_block.alias("down"),
            candidate_block.alias("across"),
        )
        return blocks_df.selectExpr(
            "id",
            "vector",
            "asks",
            f"bigint(down) * {candidate_blocks} + across AS tile",
        )

    left = assign_tiles(
        queries,
        True,
        hash_to_block(query_blocks),
        replicate_to_blocks(candidate_blocks),
    )
    right = assign_tiles(
        candidates,
        False,
        replicate_to_blocks(query_blocks),
        hash_to_block(candidate_blocks),
    )
    # Work per tile is the product of its block sizes, so partition round-robin rather than hash or coalesce by size.
    num_tasks = min(
        query_blocks * candidate_blocks,
        _TASKS_PER_PARTITION * get_shuffle_partitions(left.sparkSession),
    )
    partitioned = (
        left.union(right)
        .withColumn("task", (F.col("tile") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
    )
    matches = partitioned.groupBy("task", "tile").applyInArrow(
        search_tile, f"query_id long, id long, cost {element_type}"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "id"))
    score = matches.cost if metric == DISTANCE else -matches.cost
    ranked = matches.select(
        "query_id",
        rank.alias("rank"),
        matches.id.alias(id_column),
        score.alias("score"),
    )
    return ranked.filter(ranked["rank"] <= k)


def quantize(vector: str | Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite values become null, so search skips the vector."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x.cast("double")))
    )
