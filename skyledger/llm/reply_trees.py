"""Convert reply trees into conversations, one per selected root-to-leaf path.

A *message* has a ``tree_id``, a ``message_id`` within its tree, a ``parent_id``, a ``role``, a ``text`` and a
``score``. Paths are traversed by pointer jumping: each self-join doubles the distance covered, so a depth of 1,000
takes ten iterations. These shuffle only ids, and texts are joined once at the end. Only built-in Spark functions are
used.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import sanitize_text
from skyledger.operators.ordered import build_ordered_groups
from skyledger.sources.scratch import checkpoint, materialize

# For rank limits up to this threshold, Spark selects each group's top rows per task before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees.

    Each turn's parent is the previous turn, and no rows are dropped. Null turns sort last, ties are broken by role
    and text, and null ids form one conversation.
    """
    cleaned = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    numbered = cleaned.withColumn("message_id", position)
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Return one row per message, keyed by a struct of tree id and message id to make joins on the tree null-safe."""
    id_type = messages.select("message_id").schema[0].dataType

    def build_node_key(column: str):
        return F.struct(
            F.col("tree_id").alias("tree"), F.col(column).cast(id_type).alias("id")
        )

    nodes = messages.select(
        build_node_key("message_id").alias("node"),
        F.when(F.isnotnull("parent_id"), build_node_key("parent_id")).alias("parent"),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    nodes = materialize(nodes)
    if nodes.groupBy("node").count().filter("count > 1").isEmpty():
        return nodes
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "parent", "role", "text")
    )
    return materialize(
        nodes.withColumn("version", row_number).filter("version = 1").drop("version")
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where table k maps each ``node`` to its 2^k-th ancestor, ``above``.

    ``total`` and ``length`` are the summed score and the length of that path segment. Once the segment includes the
    root, ``above`` is null and the node is omitted from later tables. Messages in a cycle never reach a root; only
    they remain when an iteration resolves no more nodes.
    """
    tables = [
        nodes.selectExpr("node", "parent AS above", "score AS total", "1L AS length")
    ]
    n_unresolved = tables[0].filter("above IS NOT NULL").count()
    while n_unresolved:
        lower = (
            tables[-1]
            .filter("above IS NOT NULL")
            .toDF("node", "middle", "lower_total", "lower_length")
        )
        upper = reduce(
            DataFrame.union,
            (table.filter("above IS NULL") for table in tables[:-1]),
            tables[-1],
        )
        next_table = lower.join(
            upper.withColumnRenamed("node", "middle"), "middle", "left"
        ).selectExpr(
            "node",
            "above",
            "lower_total + zeroifnull(total) AS total",
            "lower_length + zeroifnull(length) AS length",
        )
        tables.append(checkpoint(next_table))
        n_remaining = tables[-1].filter("above IS NOT NULL").count()
        n_unresolved = n_remaining if n_remaining < n_unresolved else 0
    return tables


def _rank_paths(paths: DataFrame, limit: int | None) -> DataFrame:
    """Add ``path_rank`` and keep the top ``limit`` paths per tree, without sending a large tree to a single task.

    A small limit is applied before the shuffle. With a large limit or none, trees are range-partitioned by sort key.
    """
    if limit is not None and limit <= int(
        paths.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        rank_window = Window.partitionBy("tree_id").orderBy(
            F.desc("path_score"), F.desc("length"), "leaf_id"
        )
        ranked = paths.withColumn("path_rank", F.row_number().over(rank_window))
    else:
        keyed = paths.selectExpr(
            "*",
            "struct(tree_id) AS tree",
            "-path_score AS demerit",
            "-length AS shortness",
        )
        groups = build_ordered_groups(
            keyed, ["tree"], ["demerit", "shortness", "leaf_id"]
        )
        ranked = groups.with_rank_and_size("place", "paths").rows.withColumn(
            "path_rank", F.col("place").cast("int")
        )
    return ranked if limit is None else ranked.filter(ranked.path_rank <= limit)


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top-scoring paths, or on all paths if ``paths_per_tree`` is ``None``.

    The result has ``tree_id``, ``leaf_id``, ``path_rank``, ``path_score``, ``position`` (zero-based), ``role`` and
    ``text``. A path's score is the mean of its message scores, treating null as 0; ties go to the longer path, then
    the smaller leaf id. A message whose parent is null or missing is a root, and messages in or below a cycle are
    excluded. Duplicate ids resolve to the row with the highest score. Null roles and texts become empty strings.
    """
    nodes = _build_nodes(messages)
    ancestor_tables = _build_ancestor_tables(nodes)
    rooted = reduce(
        DataFrame.union, (table.filter("above IS NULL") for table in ancestor_tables)
    )
    leaves = rooted.join(
        nodes.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    paths = leaves.selectExpr(
        "*",
        "node.tree AS tree_id",
        "node.id AS leaf_id",
        "total / length AS path_score",
    )
    paths = _rank_paths(paths, paths_per_tree)

    # Taking or skipping each power-of-two jump from a leaf visits each of its ancestors exactly once.
    path_columns = ["tree_id", "leaf_id", "path_rank", "path_score"]
    path_nodes = paths.selectExpr(*path_columns, "node", "length - 1 AS position")
    for level in reversed(range(len(ancestor_tables) - 1)):
        jumps = (
            ancestor_tables[level].filter("above IS NOT NULL").select("node", "above")
        )
        current = F.struct("node", "position")
        ancestor = F.struct(
            F.col("above").alias("node"),
            (F.col("position") - 2**level).alias("position"),
        )
        expanded = path_nodes.join(jumps, "node", "left").select(
            *path_columns, F.inline(F.array(current, ancestor))
        )
        path_nodes = expanded.filter("position >= 0")
    return path_nodes.join(nodes.select("node", "role", "text"), "node").drop("node")
