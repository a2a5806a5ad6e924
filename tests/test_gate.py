"""Tests for single-pass constraint validation, using synthetic rows."""

import pytest

from skyledger.model import OPERATIONAL, Field, Table
from skyledger.model.operational import TICKET, TICKET_SERVICE
from skyledger.model.table import references
from skyledger.operators.gate import find_constraint_violations, keeps_constraints
from skyledger.sources.tables import create_literal_df
from tests.building import make_table_dfs, make_single_sale, make_row
from tests.comparing import collect_sorted_rows

GATES = Table("gates", (Field("gate_key", "bigint"),), key=("gate_key",))
SLOTS = Table(
    "slots",
    (Field("flight", "varchar(8)"), Field("gate_key", "bigint")),
    key=("flight", "gate_key"),
    foreign_keys=(references("gate_key", "gates"),),
)


def test_valid_tables_have_no_violations(spark):
    table_dfs = make_table_dfs(spark, make_single_sale())
    assert keeps_constraints(OPERATIONAL.values(), table_dfs, trusted={})
    assert (
        collect_sorted_rows(
            find_constraint_violations(OPERATIONAL.values(), table_dfs, trusted={})
        )
        == []
    )


def test_detects_each_violation_type(spark):
    tickets = [
        make_row("ticket", ticket_number="T1", seat_number=None, fare_basis=None),
        make_row("ticket", ticket_number="T2", baggage_kg=-1, cabin_class="economy"),
        *[make_row("ticket", ticket_number="T3")] * 2,
        make_row("ticket", ticket_number="T4", booking_ref="b1"),
        make_row("ticket", ticket_number=None, booking_ref=None),
    ]
    violations_df = find_constraint_violations(
        [TICKET],
        make_table_dfs(spark, {"ticket": tickets}),
        trusted=make_table_dfs(spark, make_single_sale()),
    )
    assert collect_sorted_rows(
        violations_df, "table_name", "row_key", "rule_kind", "rule_name"
    ) == [
        ("booking", "b1", "missing_key", "booking_ref"),
        ("ticket", None, "not_null", "booking_ref"),
        ("ticket", None, "not_null", "ticket_number"),
        ("ticket", "T1", "not_null", "seat_number"),
        ("ticket", "T2", "domain", "cabin_class"),
        ("ticket", "T2", "range", "baggage_kg"),
        ("ticket", "T3", "repeated_key", "ticket_number"),
    ]


def test_distinct_composite_keys_with_same_concatenation_are_not_duplicates(spark):
    keys = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("a~", "|c"),
        ("a~|", "c"),
        ("~", "~|"),
        ("~", "~|"),
    ]
    ticket_services = [
        make_row("ticket_service", ticket_number=ticket, service_code=service)
        for ticket, service in keys
    ]
    violations_df = find_constraint_violations(
        [TICKET_SERVICE],
        make_table_dfs(spark, {"ticket_service": ticket_services}),
        trusted={},
    )
    assert collect_sorted_rows(
        violations_df.filter("rule_kind = 'repeated_key'"), "row_key", "detail"
    ) == [("~|~|", "2")]


@pytest.mark.parametrize(
    ("gates", "slots", "expected"),
    [
        (
            [-1, *range(130), 2**40],
            [("A", -1), ("A", 63), ("A", 64), ("B", 63), ("B", 2**40)],
            [],
        ),
        ([1, 2, 2, 2, 3], [("A", 1)], [("gates", "repeated_key", "2")]),
        ([62, 64, 127], [("A", 62), ("A", 63)], [("gates", "missing_key", "63")]),
        ([1, 2], [("A", 1), ("A", 2), ("A", 2)], [("slots", "repeated_key", "A|2")]),
    ],
)
def test_adjacent_integer_keys_cause_no_false_positives_or_negatives(
    spark, gates, slots, expected
):
    table_dfs = {
        "gates": create_literal_df(spark, zip(gates), GATES.schema),
        "slots": create_literal_df(spark, slots, SLOTS.schema),
    }
    assert keeps_constraints([GATES, SLOTS], table_dfs, trusted={}) == (not expected)
    violations_df = find_constraint_violations([GATES, SLOTS], table_dfs, trusted={})
    assert (
        collect_sorted_rows(violations_df, "table_name", "rule_kind", "row_key")
        == expected
    )
