"""Tests for the CLI commands, in the order a scheduler would run them."""

from __future__ import annotations

import json

import pytest

from lakemart import cli
from tests.made_up_shop import build_minimal_shop
from tests.support import column


@pytest.fixture
def command(spark, capsys):
    """Return a function that runs a CLI command and returns its exit code and parsed JSON output."""

    def run_cli(*args: object) -> tuple[int, object]:
        return cli.main(list(map(str, args)), spark), json.loads(
            capsys.readouterr().out
        )

    return run_cli


def test_failed_check_or_invalid_header_returns_nonzero_exit_code(command, tmp_path):
    landing_dir = (
        build_minimal_shop()
        .order("a", "2018-01-10 10:00:00", status="lost")
        .land(tmp_path / "landing")
    )
    run_args = [
        "run",
        "--landing",
        landing_dir,
        "--warehouse",
        tmp_path,
        "--start",
        "2018-01-01",
        "--end",
        "2018-02-01",
    ]
    assert command(*run_args) == (
        1,
        {"2018-01-01": {"outcome": "staging_failed", "orders_loaded": 1}},
    )
    assert (
        "no table dq_summary"
        in command("quality-report", "--warehouse", tmp_path)[1]["refused"]
    )

    (tmp_path / "landing" / "sellers.csv").write_text("seller\n")
    exit_code, output = command(*run_args)
    assert exit_code == 1 and "unexpected [seller]" in output["refused"]


def test_list_unused_reports_replaced_versions_without_deleting_them(
    spark, command, warehouse
):
    old_version_df = warehouse.marts.replace("numbers", spark.range(1))
    warehouse.marts.replace("numbers", spark.range(2))
    _, [unused_dir] = command("list-unused", "--warehouse", warehouse.root)
    assert unused_dir in old_version_df.inputFiles()[0]
    assert old_version_df.count() == 1
