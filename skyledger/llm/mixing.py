"""Mix a corpus to target weights by hierarchical token budgeting, using only built-in Spark functions.

Documents are grouped into a hierarchy such as domain, language, source. The token budget is allocated top-down and
split by weight at each node. Budget that exceeds a child's capacity is redistributed to its siblings, and only the
excess over their combined capacity goes to the parent's siblings. Each leaf then samples its documents in a seeded
order, epoch by epoch, until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    join_lookup,
    sanitize_text,
    get_unique_column_name,
    expand_struct,
    word_count,
)
from skyledger.sources.scratch import materialize


@dataclass(frozen=True)
class MixLevel:
    """One level of the hierarchy, whose nodes are the values of ``column``.

    ``weights`` are relative among siblings, keyed by column value or, to target a single node, by its path tuple from
    the root. Unlisted nodes, including null, get the ``default`` weight. A weight of 0 excludes the whole subtree.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        by_path = (
            F.when(path == F.lit(list(key)), w)
            for key, w in self.weights.items()
            if isinstance(key, tuple)
        )
        node_value = F.element_at(path, -1)
        by_value = (
            F.when(node_value == key, w)
            for key, w in self.weights.items()
            if not isinstance(key, tuple)
        )
        return F.coalesce(*by_path, *by_value, F.lit(self.default)).cast("double")


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``total_tokens`` (if unset, ``share`` of the corpus) with up to ``max_epochs`` per leaf."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, at least one epoch and a budget that is not negative"
            )

    def leaf(self) -> Column:
        return F.array(*(F.col(level.column).cast("string") for level in self.levels))


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s budget (``offered``) by ``weight`` into integer budgets, capped at ``capacity``.

    Uses water-filling: children saturate in order of capacity per unit weight. Assuming the first i are saturated
    gives a candidate rate per unit weight for the rest, and the true rate is the maximum of these candidates.
    """
    parent_window = Window.partitionBy("parent")
    saturation_window = parent_window.orderBy(
        F.col("capacity") / F.col("weight"), "key"
    )
    preceding = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining = parent_window.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("key")
    )
    rate = (F.col("offered") - F.zeroifnull(F.sum("capacity").over(preceding))) / F.sum(
        "weight"
    ).over(remaining)
    exact_share = F.least(
        F.col("capacity"), F.max("rate").over(parent_window) * F.col("weight")
    )
    shares = (
        children.withColumn("rate", rate)
        .withColumn("exact", exact_share)
        .withColumn("whole", F.floor("exact"))
    )
    remainder_window = parent_window.orderBy(
        shares.whole == shares.capacity, F.desc(shares.exact - shares.whole), "key"
    )
    rounds_up = F.row_number().over(remainder_window) <= shares.offered - F.sum(
        "whole"
    ).over(parent_window)
    return shares.select(
        "key",
        F.least("capacity", shares.whole + rounds_up.cast("long")).alias("budget"),
    )


def plan_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its path from the root (``key``) and its size (``tokens``).

    The budgets sum to the configured total, or to the leaves' combined capacity if that is smaller.
    """
    leaves = materialize(leaves)
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    eligible_leaves = leaves.filter("tokens > 0")
    for depth, level in enumerate(config.levels, 1):
        eligible_leaves = eligible_leaves.filter(
            level.weight(F.slice("key", 1, depth)) > 0
        )

    budgets = None
    for depth, level in enumerate(config.levels, 1):
        capacity = (F.sum("tokens") * config.max_epochs).alias("capacity")
        nodes = eligible_leaves.groupBy(F.slice("key", 1, depth).alias("key")).agg(
            capacity
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("key", 1, depth - 1),
                "weight": level.weight(F.col("key")),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("offered", F.lit(total_budget).cast("long"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "offered"), "parent")
        budgets = _allocate_child_budgets(nodes)
    return leaves.join(budgets, "key", "left").withColumn(
        "budget", F.zeroifnull("budget")
    )


def _epoch_sort_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    """Return a document's seeded pseudorandom sort key for an epoch, in the range [0, 2^63)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), epoch.cast("long"), doc_hash), 1
    )


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's number of ``full_epochs`` and the last sort key (``last_place``) of its partial epoch.

    To avoid sorting a whole leaf, its n documents are bucketed into sqrt(n) sort key ranges. The token totals per
    bucket identify the one where the budget runs out, and only that bucket is sorted.
    """
    plans = materialize(
        budgets.filter("budget > 0").selectExpr(
            "key",
            "budget div tokens AS full_epochs",
            "budget % tokens AS rest",
            "ceil(sqrt(documents)) AS ranges",
        )
    )
    candidates = doc_sizes.join(plans.filter("rest > 0"), "key")
    candidates = candidates.withColumn(
        "place", _epoch_sort_key(candidates.identity, candidates.full_epochs, seed)
    )
    bucket_expr = f"place div ({2**63 - 1} div ranges) AS part"
    candidates = materialize(
        candidates.selectExpr("key", "rest", "place", "tokens", bucket_expr)
    )

    def find_cutoff(df: DataFrame, order_column: str) -> DataFrame:
        sums = df.groupBy("key", "rest", order_column).agg(
            F.sum("tokens").alias("tokens")
        )
        prior_tokens = (
            F.sum("tokens").over(Window.partitionBy("key").orderBy(order_column))
            - sums.tokens
        )
        return (
            sums.withColumn("rest", sums.rest - prior_tokens)
            .filter("0 < rest AND rest <= tokens")
            .drop("tokens")
        )

    cutoff_buckets = materialize(find_cutoff(candidates, "part"))
    cutoffs = find_cutoff(
        candidates.drop("rest").join(cutoff_buckets, ["key", "part"]), "place"
    )
    return materialize(
        plans.join(cutoffs, "key", "left").selectExpr(
            "key", "full_epochs", "place AS last_place"
        )
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with ``n_tokens`` and a sort key (``place``).

    ``tokens`` gives a row's size and defaults to its word count; null, empty and negative sizes count as 0. Texts are
    never truncated, so a leaf's last document may overshoot its budget. Leaves with no tokens are excluded. A null in a
    level's column forms its own node. Sort keys are derived from the seed, epoch, nullable id and text, so rows with
    the same id and text are sampled together and the result does not depend on partitioning. Texts are not shuffled as
    long as the leaf table is small enough for Spark to broadcast.
    """
    n_tokens = F.greatest(
        (word_count(sanitize_text(text_column)) if tokens is None else tokens).cast(
            "long"
        ),
        F.lit(0),
    )
    doc_hash = F.xxhash64(id_column, text_column)
    doc_sizes = materialize(
        docs.select(
            config.leaf().alias("key"),
            doc_hash.alias("identity"),
            n_tokens.alias("tokens"),
        )
    )
    leaves = doc_sizes.groupBy("key").agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
    )
    cutoffs = _compute_epoch_cutoffs(
        doc_sizes, plan_budgets(leaves, config), config.seed
    )

    cutoff_col = get_unique_column_name(docs, "end")
    epoch_col = get_unique_column_name(docs, "epoch")
    full_epochs = F.col(cutoff_col)["full_epochs"]
    in_partial_epoch = (
        _epoch_sort_key(doc_hash, full_epochs, config.seed)
        <= F.col(cutoff_col)["last_place"]
    )
    n_epochs = full_epochs + F.when(in_partial_epoch, 1).otherwise(0)
    epochs = F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs.cast("int") - 1))
    sampled_docs = join_lookup(docs, config.leaf(), cutoffs, cutoff_col).withColumn(
        epoch_col, F.explode(epochs)
    )
    sort_key = _epoch_sort_key(doc_hash, F.col(epoch_col), config.seed)
    output_fields = F.struct(
        F.col(epoch_col).alias("epoch"),
        n_tokens.alias("n_tokens"),
        sort_key.alias("place"),
    )
    return expand_struct(sampled_docs, output_fields).drop(cutoff_col, epoch_col)
