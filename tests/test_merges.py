"""Tests for incremental merges into the order line fact table and customer dimension."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.models.catalog import Catalog
from lakemart.plans import customer_history, line_fact
from lakemart.sources.audit import LOADED_AT
from lakemart.sources.exports import read_line_reloads
from lakemart.storage.contracts import SchemaMismatch
from tests.made_up_shop import AWAY, build_minimal_shop
from tests.support import assert_same_rows


class TestLineFact:
    @pytest.fixture
    def merge(self, spark, warehouse, tmp_path):
        """Return a function that merges loads for the given days in May and returns each line's sequence, price and load day."""
        shop = build_minimal_shop().order("a", "2018-01-01 00:00:00", prices=[])
        loads_by_day = {
            1: [("1", "1"), ("2", "2"), ("3", "3")],
            2: [("1", "20")],
            3: [("2", "30"), ("4", "40")],
        }
        loads_by_day[4] = [("2", None), ("2", None)]
        for day, lines in loads_by_day.items():
            for item_seq, price in lines:
                shop.add(
                    "order_item_reloads",
                    "a",
                    item_seq,
                    "kite",
                    None,
                    None,
                    price,
                    None,
                    datetime(2018, 5, day),
                )
        catalog = Catalog.over_exports(spark, shop.export(tmp_path))

        def merge_loads(*days: int):
            updates_df = read_line_reloads(spark, tmp_path).filter(
                F.day("loaded_at").isin(*days)
            )
            catalog["order_items"] = updates_df.withColumnRenamed(
                "loaded_at", LOADED_AT
            )
            catalog["stg_order_items"] = catalog.build("stg_order_items")
            with warehouse.marts.transaction() as txn:
                line_fact.merge_new_lines(txn, catalog)
            return txn.read(line_fact.TABLE).select(
                "order_item_seq", "item_price", F.day("loaded_at")
            )

        return merge_loads

    def test_merge_applies_only_latest_new_load_per_key(self, merge, warehouse):
        assert_same_rows(merge(1), [(1, 1, 1), (2, 2, 1), (3, 3, 1)])
        assert_same_rows(
            merge(1, 3, 4),
            [(1, 1, 1), (2, None, 4), (2, None, 4), (3, 3, 1), (4, 40, 3)],
        )
        version = warehouse.marts.snapshot().version
        merge(1, 2, 3, 4)
        assert warehouse.marts.snapshot().version == version

    def test_merge_fails_on_target_schema_mismatch(self, merge, warehouse):
        merge(1)
        with warehouse.marts.transaction() as txn:
            line_fact.overwrite_fact(txn, txn.read(line_fact.TABLE).drop("seller_key"))
        with pytest.raises(SchemaMismatch, match="seller_key"):
            merge(1, 2)
        assert warehouse.marts.read(line_fact.TABLE).count() == 3


class TestLateMonth:
    @pytest.fixture
    def data_dir(self, tmp_path) -> str:
        """Export orders whose late-arriving February batch has one permanent and one temporary address change."""
        shop = build_minimal_shop().order("other", "2018-01-01 00:00:00", "cy")
        for customer in ("ana", "bo"):
            shop.order(f"{customer}-1", "2018-01-01 00:00:00", customer)
            shop.order(f"{customer}-2", "2018-02-01 00:00:00", customer, AWAY)
        shop.order("ana-3", "2018-03-01 00:00:00", "ana", AWAY).order(
            "bo-3", "2018-03-01 00:00:00", "bo"
        )
        return shop.export(tmp_path)

    @pytest.fixture
    def complete(self, spark, data_dir) -> Catalog:
        return Catalog.over_exports(spark, data_dir)

    @pytest.fixture
    def incomplete(self, spark, data_dir) -> Catalog:
        catalog = Catalog.over_exports(spark, data_dir)
        catalog["stg_orders"] = catalog["stg_orders"].filter("month(purchased_at) != 2")
        return catalog

    def test_merged_dimension_matches_full_rebuild(
        self, warehouse, complete, incomplete
    ):
        warehouse.marts.replace("dim_customer", incomplete["dim_customer"])
        observations_df = complete["int_customer_address_observations"]
        late_df = observations_df.filter(
            F.col("observed_at") == timestamp_ntz_literal(date(2018, 2, 1))
        )
        changes_df = customer_history.merge_late_observations(
            warehouse.marts, observations_df, late_df
        )
        expected = [(customer, 1, "updated") for customer in ("ana", "bo")]
        expected += [
            ("ana", 2, "inserted"),
            ("ana", 3, "deleted"),
            ("bo", 2, "inserted"),
            ("bo", 3, "inserted"),
        ]
        assert_same_rows(
            changes_df.select("customer_unique_id", F.month("valid_from"), "change"),
            expected,
        )
        assert_same_rows(warehouse.marts.read("dim_customer"), complete["dim_customer"])
        assert customer_history.merge_late_observations(
            warehouse.marts, observations_df, late_df
        ).isEmpty()

    def test_only_stale_customer_keys_are_repaired(
        self, warehouse, complete, incomplete
    ):
        txn = warehouse.marts.begin()
        line_fact.overwrite_fact(txn, incomplete["fct_order_items"])
        assert_same_rows(
            line_fact.repair_customer_keys(txn, complete).select("order_id"),
            zip(["ana-3", "bo-3"]),
        )
        assert_same_rows(
            txn.read(line_fact.TABLE),
            complete["fct_order_items"].filter("month(purchased_at) != 2"),
        )
        assert line_fact.repair_customer_keys(txn, complete).isEmpty()
