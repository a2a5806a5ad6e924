"""Tests for the query plan properties that jobs need to scale to very large datasets."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

import skyledger
from skyledger import catalog
from skyledger.model.operational import AIRCRAFT, TICKET
from skyledger.operators.merge import upsert
from skyledger.sources.feed import read_feed, get_valid_lines
from skyledger.sources.tables import create_empty_df, read_stored_tables

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_LIMIT = 8000
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
LAZY_QUERIES = (
    *(
        "airline_punctuality",
        "check_types",
        "check_foreign_keys",
        "dropped_ticket_audit",
        "booking_passenger_as_of",
    ),
    *(
        "booking_curve",
        "unflown_revenue",
        "passenger_cohorts",
        "passenger_rolling_spend",
        "hub_connections",
    ),
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(catalog.QUERIES[name](spark, awkward_dir))
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_upsert_into_empty_table_skips_join(spark, awkward_dir, plan_of):
    batch_df = read_stored_tables(spark, awkward_dir)["aircraft"]
    assert "Join" not in plan_of(
        upsert(
            create_empty_df(spark, AIRCRAFT.schema),
            batch_df,
            AIRCRAFT.key,
            ["first_seats"],
        )
    )


def test_parsing_splits_each_line_once_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(
        get_valid_lines(read_feed(spark, awkward_dir), TICKET).where("price > 1")
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "EqualTo(table_name,ticket)" in plan
    )


def test_type_checks_scan_feed_once_and_keep_codegen_below_jit_limit(
    spark, awkward_dir, capsys, plan_of
):
    faults_df = catalog.QUERIES["check_types"](spark, awkward_dir)
    assert plan_of(faults_df).count("FileScan") == 1
    faults_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_LIMIT
    )


def test_library_avoids_local_checkpoints_overwrite_mode_and_rdd_api():
    for path in Path(skyledger.__file__).parent.rglob("*.py"):
        assert not re.search(
            r"local_?checkpoint|[\"']overwrite[\"']|\.rdd\b",
            path.read_text(),
            re.IGNORECASE,
        ), path
