"""End-to-end CLI tests, from synthetic CSV files to reports."""

import re
from pathlib import Path

import pytest

from skyledger import catalog
from skyledger.cli import main
from tests.building import (
    DAY,
    make_csv_line,
    make_table_dfs,
    make_single_sale,
    make_row,
    write_data_folder,
)
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_stream_processes_only_files_added_since_last_run(spark, store, tmp_path):
    for status in ("PAID", "FAILED"):
        bookings_df = make_table_dfs(
            spark, {"booking": [make_row("booking", payment_status=status)]}
        )["booking"]
        bookings_df.write.parquet(str(tmp_path / "arriving" / status))
        assert (
            main(["stream", "weekly_bookings", str(tmp_path / "arriving"), store.root])
            == 0
        )
    assert (
        collect_sorted_rows(
            store.latest()["weekly_bookings"], "bookings", "failed_bookings"
        )
        == [(2, 1)] * 7
    )


def test_catch_up_output_loads_into_passenger_history(spark, store, tmp_path):
    lines = [(DAY, "passenger", make_csv_line("passenger", email="new@mail.example"))]
    data_dir = write_data_folder(tmp_path / "data", make_single_sale(), lines)
    merged_dir = str(tmp_path / "merged")
    assert main(["catch-up", data_dir, merged_dir]) == 0
    for source_dir, load_date in ((data_dir, "2026-06-01"), (merged_dir, "2026-06-08")):
        assert (
            main(["load-history", source_dir, store.root, "--load-date", load_date])
            == 0
        )
    history = collect_sorted_rows(
        store.latest()["passenger_history"], "version_no", "email", "is_current"
    )
    assert history == [(1, "p1@mail.example", False), (2, "new@mail.example", True)]


def test_all_queries_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == sorted(
        catalog.QUERIES
    )
