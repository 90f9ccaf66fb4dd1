"""Tests for quality-gated builds and monthly runs: failure handling, and incremental parity with a full rebuild."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from lakemart.models.catalog import MART_MODELS, MODELS, Catalog
from lakemart.plans import queries
from lakemart.plans.build import build_marts, build_staging
from lakemart.plans.monthly_run import run_interval
from lakemart.quality.queries import check_fact_reconciles, check_unique_keys
from lakemart.quality.suite import CHECKS, get_checks_for_models, run_checks
from lakemart.sources.landing import LandingError
from lakemart.sources.order_load import Interval
from lakemart.storage.warehouse import Warehouse
from tests.made_up_shop import AWAY, ShopDataBuilder, build_minimal_shop
from tests.support import assert_same_rows, run_sql_definition

JANUARY, FEBRUARY, MARCH = Interval(date(2018, 1, 1), date(2018, 4, 1)).months()
LINE_FACT_DEPENDENTS = [
    "mart_category_monthly",
    "mart_category_share_monthly",
    "mart_category_price_bands",
    "mart_seller_performance",
]


@pytest.fixture
def shop() -> ShopDataBuilder:
    return (
        build_minimal_shop()
        .order("january", "2018-01-10 10:00:00")
        .order("mistake", "2018-01-11 10:00:00", "bo")
        .order("february", "2018-02-10 10:00:00", address=AWAY, paid="1.00")
        .order("march", "2018-03-10 10:00:00", address=AWAY)
    )


@pytest.fixture
def run(shop, warehouse, tmp_path):
    """Return a function that writes the shop's current rows to the landing directory and runs one interval."""
    return lambda interval: run_interval(
        warehouse, shop.land(tmp_path / "landing"), interval
    )


def _assert_matches_full_rebuild(warehouse: Warehouse, data_dir: str) -> None:
    for name in MART_MODELS:
        if MODELS[name].stored and name != "dim_date":
            assert_same_rows(
                warehouse.marts.read(name).drop("loaded_at", "measured_at"),
                run_sql_definition(data_dir, name),
            )


def test_failed_run_preserves_last_good_tables_until_source_is_fixed(
    shop, warehouse, run
):
    run(JANUARY)
    last_good_tables = warehouse.marts.snapshot().tables

    shop.add("order_items", "february", "2", "drum", "north", None, "-5.00")
    failed_report = run(FEBRUARY)
    assert (failed_report.outcome, failed_report.measures) == (
        "staging_failed",
        {"orders_loaded": 1},
    )
    assert warehouse.raw.snapshot().row_count("orders") == 3
    assert warehouse.marts.snapshot().tables == last_good_tables

    shop.rows["order_items"].pop()
    shop.add("order_items", "february", "2", "drum", "north", None, "5.00")
    assert run(FEBRUARY).outcome == "marts_failed"
    unchanged_tables = [
        name
        for name, table in warehouse.marts.snapshot().tables.items()
        if table == last_good_tables[name] and table.parts
    ]
    assert sorted(unchanged_tables) == sorted(
        ["fct_order_items", *LINE_FACT_DEPENDENTS]
    )

    shop.add("products", "drum", "pipas")
    recovery_report = run(MARCH)
    assert (
        recovery_report.outcome,
        recovery_report.measures["fct_order_items_rows"],
    ) == ("succeeded", 5)


def test_initial_run_succeeds_for_month_without_orders(run):
    report = run(Interval(date(2017, 12, 1), JANUARY.start))
    assert (report.outcome, report.measures) == (
        "succeeded",
        {"orders_loaded": 0, "fct_order_items_rows": 0},
    )
    assert run(JANUARY).measures["fct_order_items_rows"] == 2


def test_schema_drift_aborts_run_before_loading(shop, warehouse, tmp_path):
    landing_dir = shop.land(tmp_path / "landing")
    Path(landing_dir, "order_reviews.csv").write_text("review,order\n")
    with pytest.raises(LandingError):
        run_interval(warehouse, landing_dir, JANUARY)
    assert not warehouse.raw.snapshot().tables


def test_failed_model_skips_only_downstream_models(spark, awkward_data, warehouse):
    report = {
        row.model: row
        for row in queries.build_marts_gated(
            spark, awkward_data, warehouse.root
        ).collect()
    }
    expected_statuses = dict.fromkeys(MART_MODELS, "passed") | dict.fromkeys(
        LINE_FACT_DEPENDENTS, "skipped"
    )
    assert {name: row.status for name, row in report.items()} == expected_statuses | {
        "fct_order_items": "failed"
    }
    assert [
        name for name, row in report.items() if row.row_count is None
    ] == LINE_FACT_DEPENDENTS
    assert [name for name, row in report.items() if row.warned] == ["fct_orders"]
    assert [
        report[name].row_count
        for name in ("fct_orders", "int_order_item_totals", "dim_date")
    ] == [14, 13, 1096]
    assert not any(
        Path(warehouse.marts.folder.path, name).exists()
        for name in LINE_FACT_DEPENDENTS
    )


def test_out_of_range_shares_fail_only_category_share_mart(spark, tmp_path):
    shop = (
        build_minimal_shop().order("a", "2018-01-01 00:00:00").add("products", "refund")
    )
    shop.add("order_items", "a", "2", "refund", "north", None, "-4")
    report_df = queries.build_marts_gated(spark, shop.export(tmp_path))
    assert_same_rows(
        report_df.filter("status != 'passed'"),
        [("mart_category_share_monthly", "failed", 2, False)],
    )


def test_staging_models_are_queryable_by_name_when_checks_fail(spark, awkward_data):
    assert not any(
        row.marts_allowed
        for row in queries.build_staging_gated(spark, awkward_data).collect()
    )
    assert_same_rows(
        spark.table("stg_sellers"), run_sql_definition(awkward_data, "stg_sellers")
    )


def test_check_names_are_unique():
    assert len(set(map(str, CHECKS))) == len(CHECKS) == 58


def test_checks_detect_corrupted_dimension_and_fact_tables(spark, shop, tmp_path):
    catalog = Catalog.over_exports(spark, shop.export(tmp_path))
    catalog["fct_order_items"] = catalog["fct_order_items"].filter(
        "order_id != 'mistake'"
    )
    catalog["dim_customer"] = catalog["dim_customer"].selectExpr(
        "* EXCEPT (valid_to, is_current, city)",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "true AS is_current",
        "nullif(city, 'beira azul') AS city",
    )
    results = run_checks(
        catalog, get_checks_for_models("dim_customer", "fct_order_items")
    )
    assert {
        result.check.test: result.failures for result in results if result.blocks
    } == {
        "no_overlapping_ranges": 1,
        "one_current_version": 1,
        "version_has_order_address": 2,
        "reconciles_to_raw": 1,
    }


def test_duplicate_product_fails_order_item_reconciliation_and_uniqueness_checks(
    spark, shop, tmp_path
):
    data_dir = shop.add("products", *shop.rows["products"][0]).export(tmp_path)
    assert_same_rows(
        check_fact_reconciles(spark, data_dir).select(
            "raw_rows", "fact_rows", "passed"
        ),
        [(4, 8, False)],
    )
    assert_same_rows(
        check_unique_keys(spark, data_dir).select("model", "occurrences"),
        [("fct_order_items", 2)] * 4,
    )
