"""Tests for the operational CSV load. All rows are synthetic, and invalid rows are intentionally corrupted."""

import csv
import gzip
from datetime import date

import pytest
from skyledger.model.operational import BOOKING
from skyledger.plans.quarantine_load import load_with_quarantine
from skyledger.plans.setup import bootstrap_store, compact_tables, reset_tables
from skyledger.sources.store import TableStore
from tests.building import (
    DAY,
    make_csv_line,
    make_feed_df,
    make_table_dfs,
    make_single_sale,
    write_data_folder,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def tables(store, tmp_path) -> TableStore:
    bootstrap_store(store, write_data_folder(tmp_path / "stored", make_single_sale()))
    return store


def passenger_line_with_email(passport: str, email_local_part: str) -> str:
    return make_csv_line(
        "passenger", passport_number=passport, email=f"{email_local_part}@mail.example"
    )


EDGE_CASE_NAMES = ["a\nb", "\r", "\r\n\n", ' "\n" ', "\ufdd0n", '","', "x\n" * 40, ""]


def test_quarantines_invalid_lines_with_reasons(spark, store):
    invalid_line = make_csv_line("aircraft", total_seats=None)
    valid_line = make_csv_line("aircraft", model="Refit")
    load_with_quarantine(
        make_table_dfs(spark, make_single_sale()),
        make_feed_df(
            spark, [(DAY, "aircraft", valid_line), (DAY, "aircraft", invalid_line)]
        ),
        store,
    )
    assert collect_sorted_rows(store.latest()["quarantine"], "raw_line", "faults") == [
        (invalid_line, "not_null:total_seats")
    ]
    assert collect_sorted_rows(store.latest()["aircraft"], "model", "first_seats") == [
        ("Refit", 8)
    ]
