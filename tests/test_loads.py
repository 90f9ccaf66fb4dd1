"""Tests for idempotent loading of landed files into the raw layer."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lakemart.sources import audit, inventory
from lakemart.sources.landing import inspect_landing
from lakemart.sources.order_load import (
    Interval,
    IntervalError,
    backfill,
    load_order_batches,
)
from lakemart.sources.reference_load import refresh_reference_tables
from lakemart.storage.tables import Transaction
from tests.made_up_shop import ShopDataBuilder, build_minimal_shop
from tests.support import assert_same_rows, column

WINTER_INTERVAL = Interval(date(2017, 11, 1), date(2018, 2, 1))
NOVEMBER, DECEMBER, JANUARY = WINTER_INTERVAL.months()
EXPECTED_WINTER_COUNTS = [
    ("2017-11-01", DECEMBER.start, 2, 3, 2, 1, 2),
    ("2017-12-01", JANUARY.start, 3, 1, 1, 0, 2),
    ("2018-01-01", JANUARY.end, 0, 0, 0, 0, 0),
]


@pytest.fixture
def shop() -> ShopDataBuilder:
    return (
        build_minimal_shop()
        .order("before", "2017-10-31 23:59:59")
        .order("first", "2017-11-01 00:00:00", status=" Shipped ", prices=["1", "n/a"])
        .order("last", "2017-11-30 23:59:59", status="")
        .order("next", "2017-12-01 00:00:00")
        .order("undated", "soon")
        .add("orders", "again", "c-first", "shipped", "2017-12-02 00:00:00")
        .add("orders", "and-again", "c-first", "shipped", "2017-12-03 00:00:00")
        .add("order_reviews", "r1", "first", "5", None, "a\n🙂", "2018-05-01 00:00:00")
        .add("order_items", "ghost", "1")
    )


@pytest.fixture
def deliver(spark, shop, tmp_path):
    """Return a function that writes the shop's current rows to the landing directory and returns the manifest."""
    return lambda: inspect_landing(spark, shop.land(tmp_path / "landing"))


def test_months_align_to_month_start_and_clip_to_interval_end():
    months = Interval(date(2017, 11, 15), date(2018, 1, 20)).months()
    assert months == [NOVEMBER, DECEMBER, Interval(date(2018, 1, 1), date(2018, 1, 20))]
    assert NOVEMBER == (date(2017, 11, 1), date(2017, 12, 1))


def test_batch_load_is_idempotent_and_audits_each_run(warehouse, deliver):
    manifest = deliver()
    for _ in range(2):
        load_order_batches(warehouse.raw, manifest, [NOVEMBER])
    raw_snapshot = warehouse.raw.snapshot()
    expected = [
        ("first", "2017-11-01", " Shipped ", 2, 1, 1, 1, 3),
        ("last", "2017-11-01", None, 1, 1, 0, 1, 0),
    ]
    assert_same_rows(inventory.order_inventory(raw_snapshot), expected)
    audit_df = (
        audit.read_audit(raw_snapshot)
        .filter("table_name = 'order_items'")
        .select("rows_loaded", "source_sha256")
    )
    assert_same_rows(audit_df, [(3, manifest["order_items"].checksum)] * 2)


def test_reload_applies_source_deletes_only_to_reloaded_batch(warehouse, shop, deliver):
    load_order_batches(warehouse.raw, deliver(), WINTER_INTERVAL.months())
    shop.withdraw("first").withdraw("last").withdraw("next")
    load_order_batches(warehouse.raw, deliver(), [NOVEMBER])
    expected = [
        ("2017-11-01", DECEMBER.start, 0, 0, 0, 0, 0),
        *EXPECTED_WINTER_COUNTS[1:],
    ]
    assert_same_rows(inventory.batch_sizes(warehouse.raw.snapshot()), expected)


def test_malformed_source_leaves_all_tables_unchanged(warehouse, shop, deliver):
    load_order_batches(warehouse.raw, deliver(), [NOVEMBER])
    tables_before = warehouse.raw.snapshot().tables
    shop.withdraw("last").rows["order_payments"].append(("first", "ragged"))
    with pytest.raises(Exception, match="without exactly 5 fields"):
        load_order_batches(warehouse.raw, deliver(), [NOVEMBER])
    assert warehouse.raw.snapshot().tables == tables_before


def test_interrupted_backfill_resumes_from_first_uncommitted_month(
    warehouse, deliver, monkeypatch
):
    manifest = deliver()
    original_commit = Transaction.commit

    def interrupt_after_first_commit(txn: Transaction) -> None:
        if txn.version > 1:
            raise KeyboardInterrupt
        original_commit(txn)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "commit", interrupt_after_first_commit)
        backfill(warehouse.raw, manifest, WINTER_INTERVAL, months_per_commit=1)
    assert {
        load.batch_id for load in backfill(warehouse.raw, manifest, WINTER_INTERVAL)
    } == {"2017-12-01", "2018-01-01"}
    assert backfill(warehouse.raw, manifest, WINTER_INTERVAL) == []
    assert_same_rows(
        inventory.batch_sizes(warehouse.raw.snapshot()), EXPECTED_WINTER_COUNTS
    )


def test_rejects_overlapping_and_empty_intervals(warehouse, deliver):
    manifest = deliver()
    backfill(warehouse.raw, manifest, WINTER_INTERVAL, monthly=False)
    with pytest.raises(IntervalError, match="overlaps"):
        load_order_batches(warehouse.raw, manifest, [DECEMBER])
    with pytest.raises(IntervalError, match="must end after"):
        load_order_batches(
            warehouse.raw,
            manifest,
            [Interval(WINTER_INTERVAL.end, WINTER_INTERVAL.end)],
        )


def test_reference_tables_are_refreshed_only_when_content_changes(
    warehouse, shop, deliver
):
    def run_refresh() -> list[str]:
        return [
            load.table_name
            for load in refresh_reference_tables(warehouse.raw, deliver())
        ]

    assert run_refresh() == [
        "products",
        "sellers",
        "category_translation",
        "geolocation",
    ]
    assert run_refresh() == []
    shop.add("sellers", "south")
    assert run_refresh() == ["sellers"]
    shop.rows["sellers"].pop()
    assert run_refresh() == ["sellers"]
    assert column(warehouse.raw.read("sellers"), "seller_id") == ["north"]
    inventory_df = inventory.reference_inventory(warehouse.raw.snapshot(), []).filter(
        "table_name = 'sellers'"
    )
    assert_same_rows(
        inventory_df,
        [("sellers", "skipped", 1, 21, 3, f"ref-{deliver()['sellers'].checksum[:12]}")],
    )


def test_load_timestamps_increase_when_clock_moves_backward(warehouse, monkeypatch):
    txn = warehouse.raw.begin()
    first_timestamp = audit.next_load_timestamp(txn)
    monkeypatch.setattr(audit, "utc_now", lambda: datetime(2000, 1, 1))
    assert audit.next_load_timestamp(txn) > first_timestamp
