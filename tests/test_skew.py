"""Tests that skew-handling operators match their naive equivalents and spread hot keys across tasks."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.ordered import build_ordered_groups, sum_covering_intervals
from skyledger.operators.skew import (
    estimate_frequent_values,
    find_hot_keys,
    salted_join,
)
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 50 has half the rows and a run of null values longer than one block."""
    return spark.range(ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, 50, pmod(hash(id), 600)) AS key",
        "IF(id % 7 = 0 OR id BETWEEN 1000 AND 5000, NULL, pmod(hash(id, 1), 100)) AS value",
    )


def max_partition_fraction(df, partition_expr) -> float:
    return (
        max(
            count
            for (count,) in collect_sorted_rows(
                df.select(partition_expr.alias("task")).groupBy("task").count(), "count"
            )
        )
        / ROWS
    )


def test_ordered_groups_match_builtin_window_functions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    groups = build_ordered_groups(skewed, ["key"], ["id"])
    result = (
        groups.with_previous("previous", value)
        .with_running_sums(so_far=value)
        .with_rank_and_size("rank", "size")
    )
    expected_df = skewed.withColumns(
        {
            "previous": F.last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "so_far": F.zeroifnull(F.sum(value).over(window)),
            "rank": F.row_number().over(window),
            "size": F.count("*").over(Window.partitionBy("key")),
        }
    )
    assert collect_sorted_rows(
        result.rows, *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert max_partition_fraction(groups.blocks, F.col("_block")) < 0.2


def test_run_numbering_handles_single_group_and_empty_input(spark):
    for count in (0, 1, 100):
        df = spark.range(count).withColumn("key", F.lit("only"))
        result = build_ordered_groups(df, ["key"], ["id"]).with_run_number(
            "run", continues=F.col("id") % 30 > 0
        )
        assert collect_sorted_rows(result.rows, "id", "run") == [
            (i, i // 30 + 1) for i in range(count)
        ]


def test_sum_covering_intervals_matches_brute_force(spark):
    randrange = random.Random(3).randrange
    intervals = [
        {
            "key": randrange(2),
            "start": (start := randrange(6)),
            "end": start + randrange(4),
            "amount": randrange(9),
        }
        for _ in range(300)
    ]
    points = [{"id": i, "key": randrange(3), "at": randrange(10)} for i in range(300)]
    dfs = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (points, intervals)
    )

    def brute_force_sum(key: int, position: int) -> int:
        return sum(
            interval["amount"]
            for interval in intervals
            if interval["key"] == key
            and interval["start"] <= position < interval["end"]
        )

    expected = [
        (point["id"], brute_force_sum(point["key"], point["at"])) for point in points
    ]
    assert (
        collect_sorted_rows(
            sum_covering_intervals(*dfs, ["key"], ["amount"]), "id", "amount"
        )
        == expected
    )


def test_find_hot_keys_returns_only_keys_exceeding_partition_size(skewed):
    assert find_hot_keys(skewed, "key") == [50]
    assert find_hot_keys(skewed.filter("id < 0"), "key") == []
    assert collect_sorted_rows(
        estimate_frequent_values(skewed, "key", min_share=0.4)
    ) == [(50, pytest.approx(ROWS / 2, rel=0.05), ROWS)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    spark, skewed, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS label")
    salted_df = salted_join(
        skewed, lookup_df, "key", find_hot_keys(skewed, "key"), spread_by="id", how=how
    )
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(salted_df, *unsalted_df.columns) == collect_sorted_rows(
        unsalted_df
    )
    assert (
        max_partition_fraction(salted_df, F.spark_partition_id())
        < 0.2
        < 0.5
        < max_partition_fraction(unsalted_df, F.spark_partition_id())
    )


def test_rejects_min_share_below_sketch_resolution(spark):
    with pytest.raises(ValueError, match="resolves shares"):
        estimate_frequent_values(spark.range(1), "id", min_share=1e-6)
