"""Skew-resistant window calculations for groups that may be too large for one task.

A standard window sends each group to a single task, which fails when one account or aircraft has a third of all
rows. This module range-partitions rows by both group key and sort key into evenly sized blocks. A window runs within
each block, and results for the few groups that cross a block boundary are adjusted using one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.session import get_shuffle_partitions
from skyledger.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned into blocks by ``build_ordered_groups``. Methods add columns; ``rows`` returns the result."""

    blocks: DataFrame
    keys: list[str]
    order: list[str]
    split_groups: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` from the preceding rows in the group."""
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        return self._add(
            {
                name: F.coalesce(
                    F.last(value, True).over(_preceding_rows_window(self._in_block)),
                    "_carry",
                )
            },
            summary=F.max_by(value, sort_key),
            carry=lambda summary_window: F.last("_summary", True).over(
                _preceding_rows_window(summary_window)
            ),
        )

    def with_running_sums(self, **values: Column) -> "OrderedGroups":
        """Add a running sum of each value within the group, including the current row. Nulls count as 0."""
        running_window = self._in_block.rowsBetween(Window.unboundedPreceding, 0)
        return self._add(
            {
                name: F.zeroifnull(F.sum(value).over(running_window))
                + F.zeroifnull(f"_carry.{name}")
                for name, value in values.items()
            },
            summary=F.struct(
                *(F.sum(value).alias(name) for name, value in values.items())
            ),
            carry=lambda summary_window: F.struct(
                *(
                    F.sum(f"_summary.{name}")
                    .over(_preceding_rows_window(summary_window))
                    .alias(name)
                    for name in values
                )
            ),
        )

    def with_rank_and_size(self, rank_col: str, size_col: str) -> "OrderedGroups":
        """Add the 1-based row number within the group and the group's row count."""

        def unbounded_window(window: WindowSpec) -> WindowSpec:
            return window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )

        return self._add(
            {
                rank_col: F.row_number().over(self._in_block)
                + F.zeroifnull("_carry.earlier"),
                size_col: F.coalesce(
                    "_carry.size", F.count("*").over(unbounded_window(self._in_block))
                ),
            },
            summary=F.count("*"),
            carry=lambda summary_window: F.struct(
                F.sum("_summary")
                .over(_preceding_rows_window(summary_window))
                .alias("earlier"),
                F.sum("_summary").over(unbounded_window(summary_window)).alias("size"),
            ),
        )

    def with_run_number(self, name: str, continues: Column) -> "OrderedGroups":
        """Number the runs in each group. A row starts a new run unless ``continues`` is true for it."""
        return self.with_running_sums(**{name: F.when(continues, 0).otherwise(1)})

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COLUMN, *self.keys).orderBy(*self.order)

    def _add(
        self,
        columns: dict[str, Column],
        summary: Column,
        carry: Callable[[WindowSpec], Column],
    ) -> "OrderedGroups":
        """Add ``columns``, which may reference ``_carry``, the state carried over from a split group's other blocks.

        At most one group crosses each boundary, so neither broadcast exceeds two rows per block.
        """
        partition_cols = [_BLOCK_COLUMN, *self.keys]
        split_group_rows = self.blocks.join(
            F.broadcast(self.split_groups), self.keys, "left_semi"
        )
        summaries = split_group_rows.groupBy(partition_cols).agg(
            summary.alias("_summary")
        )
        carry_values = summaries.select(
            *partition_cols,
            carry(Window.partitionBy(self.keys).orderBy(_BLOCK_COLUMN)).alias("_carry"),
        )
        blocks = (
            self.blocks.join(F.broadcast(carry_values), partition_cols, "left")
            .withColumns(columns)
            .drop("_carry")
        )
        return replace(self, blocks=blocks)


def build_ordered_groups(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> OrderedGroups:
    """Range-partition rows for window calculations. ``key_cols`` must be non-null; ``order_cols`` should have few ties.

    Range boundaries are sampled, so the blocks are materialized to keep them identical across downstream steps and
    task retries.
    """
    blocks = materialize(
        df.repartitionByRange(*key_cols, *order_cols).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
    )
    group_key = F.struct(*key_cols)
    boundary_keys = blocks.groupBy(_BLOCK_COLUMN).agg(
        F.array_distinct(F.array(F.min(group_key), F.max(group_key))).alias("groups")
    )
    split_groups = (
        boundary_keys.select(F.inline("groups"))
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    # Hash partitioning on the block ID would assign several blocks to some tasks and none to others.
    repartitioned = blocks.repartitionById(
        get_shuffle_partitions(df.sparkSession), _BLOCK_COLUMN
    )
    return OrderedGroups(repartitioned, list(key_cols), list(order_cols), split_groups)


def sum_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """For each point, sum ``measures`` over the intervals in its group where ``start <= at < end``.

    A range join would pair every point with every interval containing it. This sweep-line algorithm adds an interval's
    measures at its start and subtracts them at its end, so the work stays linear however many intervals overlap. Any
    other input columns feed a hash tiebreaker that distributes rows with equal timestamps across tasks.
    """
    start_event = F.struct(intervals.start.alias("at"), *measures)
    end_event = F.struct(
        intervals.end.alias("at"),
        *((-intervals[name]).alias(name) for name in measures),
    )
    deltas = intervals.select(
        *key_cols, F.inline(F.array(start_event, end_event)), F.hash("*").alias("_tie")
    )
    events = points.selectExpr("*", "hash(*) AS _tie", "true AS _is_point").unionByName(
        deltas.withColumn("_is_point", F.lit(False)), allowMissingColumns=True
    )
    ordered_events = build_ordered_groups(events, key_cols, ["at", "_is_point", "_tie"])
    totals = ordered_events.with_running_sums(
        **{name: F.col(name) for name in measures}
    ).rows
    return totals.filter("_is_point").drop("_is_point", "_tie")
