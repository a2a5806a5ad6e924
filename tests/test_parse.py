"""Tests for CSV line parsing. Invalid lines are intentionally corrupted."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.model import Field, Table
from skyledger.model.operational import AIRCRAFT, FLIGHT, PASSENGER, TICKET
from skyledger.sources.feed import parse_feed
from tests.building import DAY, parse_utc, make_csv_line, make_feed_df

TEXT_COLUMNS_TABLE = Table(
    "texts", tuple(Field(name, "varchar(100000)", nullable=True) for name in "abc")
)

PARSE_CASES_BY_TYPE = {
    "char(2)": {
        "07": "07",
        "A    ": "A",
        " A": " A",
        "  ": "",
        '""': "",
        "🛫🛬": "🛫🛬",
        "ABC": None,
        "AB\t": None,
    },
    "varchar(2)": {"A ": "A ", '"a,"': "a,", '""""""': '""', "AB ": None},
    "smallint": {
        "+007": 7,
        "-32768": -32768,
        '"5"': 5,
        "32768": None,
        "1.0": None,
        " 1": None,
        "١": None,
        '""': None,
    },
    "boolean": {
        "True": True,
        "t": True,
        "FALSE": False,
        "F": False,
        "yes": None,
        "1": None,
        "true\n": None,
    },
    "decimal(10,2)": {
        "145": Decimal("145.00"),
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "1": Decimal("1.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "9" * 60, "1e3", ".5", "5.", "NaN"]),
    },
    "date": {
        "0001-01-01": date(1, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["0000-01-01", "2026-02-29", "2026-6-9", "2026-06", "2026-06-09 00:00"]
        ),
    },
    "timestamp": {
        "2026-06-09 07:05:00+02": parse_utc("2026-06-09 05:05"),
        "2026-06-09 23:05:00-03:30": parse_utc("2026-06-10 02:35"),
        "2026-06-09 16:00:00+15:59": parse_utc("2026-06-09 00:01"),
        **dict.fromkeys(
            ["2026-06-09 07:05:00", "2026-06-09 07:05:00+16", "2026-06-09 24:00:00+00"]
        ),
        **dict.fromkeys(
            ["2026-06-09 23:59:60+00", "2026-06-09 07:05:00Z", "2026-06-31 07:05:00+00"]
        ),
    },
}


def parse(spark, table: Table, lines) -> list[dict]:
    feed_df = make_feed_df(spark, [(DAY, table.name, line) for line in lines])
    return sorted(
        parse_feed(feed_df, table).toArrow().to_pylist(), key=lambda row: row["line_id"]
    )


def reference_csv_split(line: str) -> list[str | None] | None:
    """Split a line on unquoted commas, one character at a time. Return None if the quoting is malformed."""
    fields = [""]
    for character in line:
        if character == "," and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += character
    for field in fields:
        is_properly_quoted = (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        )
        if '"' in field and not is_properly_quoted:
            return None
    return [
        field[1:-1].replace('""', '"') if '"' in field else field or None
        for field in fields
    ]


@pytest.mark.parametrize("sql_type", PARSE_CASES_BY_TYPE)
def test_accepts_only_valid_literals_for_each_type(spark, sql_type):
    parsed_rows = parse(
        spark, Table("one", (Field("value", sql_type),)), PARSE_CASES_BY_TYPE[sql_type]
    )
    assert [row["value"] for row in parsed_rows] == list(
        PARSE_CASES_BY_TYPE[sql_type].values()
    )
    expected_fault = "too_long:value" if "char" in sql_type else "bad_value:value"
    assert all(
        row["faults"] == (expected_fault if row["value"] is None else "")
        for row in parsed_rows
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\n\\', max_size=3), min_size=3, max_size=3),
        min_size=25,
        max_size=60,
    )
)
def test_csv_split_matches_reference_parser(spark, records):
    lines = [
        template.format(*record)
        for record in records
        for template in ("{},{},{}", '"{}",{},"{}"')
    ]
    for line, row in zip(lines, parse(spark, TEXT_COLUMNS_TABLE, lines), strict=True):
        fields = reference_csv_split(line)
        if fields is None or len(fields) != 3:
            assert row["faults"] == "malformed:*", line
        else:
            assert [row[name] for name in "abc"] == fields and row["faults"] == "", line


def test_many_escaped_quotes_do_not_cause_stack_overflow(spark):
    valid_row, unterminated_row = parse(
        spark,
        TEXT_COLUMNS_TABLE,
        ['a,b,"' + 'x""' * 40_000 + suffix for suffix in ('"', "")],
    )
    assert valid_row["c"] == 'x"' * 40_000
    assert unterminated_row["faults"] == "malformed:*"


def test_empty_field_parses_as_null_instead_of_default(spark):
    (row,) = parse(
        spark, TICKET, [make_csv_line("ticket", baggage_kg=None, fare_basis=None)]
    )
    assert (row["baggage_kg"], row["faults"]) == (None, "not_null:baggage_kg")


def test_validation_rules_skip_unparseable_fields_and_do_not_overflow(spark):
    lines = [
        make_csv_line(
            "aircraft", total_seats=32767, economy_seats=32767, business_seats=32767
        ),
        make_csv_line("aircraft", total_seats=40000, economy_seats=-1),
    ]
    assert [row["faults"] for row in parse(spark, AIRCRAFT, lines)] == [
        "cross:chk_seats",
        "bad_value:total_seats range:economy_seats",
    ]


def test_timestamp_comparison_respects_utc_offsets(spark):
    line = make_csv_line(
        "flight",
        departure_time="2026-03-01 10:00:00+03",
        arrival_time="2026-03-01 09:45:00+02",
    )
    assert parse(spark, FLIGHT, [line])[0]["faults"] == ""


def test_columns_absent_from_csv_use_defaults(spark):
    assert parse(spark, AIRCRAFT, [make_csv_line("aircraft")])[0]["first_seats"] == 0
    assert parse(spark, PASSENGER, [make_csv_line("passenger")])[0][
        "created_at"
    ] == parse_utc(str(DAY))
