"""Tests for model edge cases, using hand-computed expected results for the edge-case dataset."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from lakemart.models import queries
from lakemart.models.catalog import MODELS, Catalog, sales_catalog
from lakemart.sources.registry import SOURCES
from tests.made_up_shop import build_minimal_shop
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def models(spark, awkward_data) -> Catalog:
    return (
        Catalog.over_exports(spark, awkward_data)
        .computed_once("dim_customer")
        .computed_once("fct_order_items")
    )


def test_models_are_declared_in_dependency_order():
    declared = {"calendar", *SOURCES}
    for name, model in MODELS.items():
        assert declared.issuperset(model.inputs), name
        declared.add(name)


def test_reviews_are_deduplicated_by_latest_answer_then_lowest_id_then_highest_score(
    models,
):
    review_df = (
        models["stg_order_reviews"]
        .filter("order_id = 'first'")
        .select("review_id", "review_score")
    )
    assert_same_rows(review_df, [("r2", 4)])


def test_categories_fall_back_from_english_to_local_to_unknown(models):
    expected = [
        ("kite", "kites", True),
        ("lamp", "lamps", True),
        ("vase", "vasos", True),
        ("rug", "TAPETES", False),
        ("box", "unknown", False),
    ]
    assert_same_rows(
        models["stg_products"].select(
            "product_id", "category_name", "has_category_translation"
        ),
        expected,
    )


def test_missing_or_oversized_volume_is_null(models):
    volumes_df = (
        models["dim_product"].select("product_id", "product_volume_cm3").dropna()
    )
    assert_same_rows(volumes_df, [("kite", 600)])


def test_centroids_include_boundary_points_and_round_half_away_from_zero(models):
    expected = [
        ("00999", Decimal("-14.25"), Decimal("-54.395"), 2),
        ("01001", Decimal("-23.500001"), Decimal("-46.6"), 2),
        ("20040", Decimal("-22.9"), Decimal("-43.2"), 1),
        (None, 0, -50, 1),
    ]
    assert_same_rows(models["stg_geolocation"], expected)
    assert sorted(
        column(models["dim_seller"].filter("latitude IS NULL"), "seller_id")
    ) == ["idle", "lost"]


def test_date_dimension_covers_calendar_range(models):
    assert models["dim_date"].count() == 1096
    sunday = (
        20181230,
        date(2018, 12, 30),
        2018,
        4,
        12,
        "Dec",
        date(2018, 12, 1),
        7,
        True,
    )
    assert_same_rows(models["dim_date"].filter("date_key = 20181230"), [sunday])


@pytest.mark.parametrize(
    ("person", "expected"),
    [
        pytest.param(
            "ana",
            [
                ("RJ", "2017-10-02"),
                ("SP", "2017-10-15 00:30"),
                ("RJ", "2017-11-05 10:00"),
                ("SP", "2017-12-01"),
            ],
            id="a return is a new version",
        ),
        pytest.param(
            "bo",
            [("SP", "2018-07-01 12:00"), ("RJ", "2018-07-01 12:00")],
            id="two addresses at once",
        ),
        pytest.param(
            "cy",
            [("RJ", "2017-11-30 23:59:59"), ("MG", "2018-02-02")],
            id="incomplete addresses are equal",
        ),
    ],
)
def test_customer_scd2_versions(models, person, expected):
    versions = (
        models["dim_customer"]
        .filter(f"customer_unique_id = '{person}'")
        .orderBy("version_number")
        .collect()
    )
    start_times = [datetime.fromisoformat(start) for _, start in expected]
    assert [version.state for version in versions] == [state for state, _ in expected]
    assert [version.valid_from for version in versions] == start_times
    assert [version.valid_to for version in versions] == [*start_times[1:], None]


def test_order_items_use_customer_version_valid_at_purchase(models):
    order_items_df = models["fct_order_items"].join(
        models["dim_customer"], "customer_sk", "left"
    )
    versions = dict(order_items_df.select("order_id", "version_number").collect())
    assert [
        versions[order_id]
        for order_id in ("first", "moved", "back", "next-year", "twin-a")
    ] == [2, 3, 4, 4, 2]
    assert [versions[order_id] for order_id in ("no-address", "undated")] == [
        None,
        None,
    ]
    assert not {"no-row", "ghost"} & versions.keys()


def test_orders_with_quality_issues_are_flagged_not_dropped(models):
    rows = (
        models["fct_orders"]
        .select("order_id", "is_late", "dq_no_items", "dq_payment_mismatch")
        .collect()
    )
    flags_by_order = {order_id: tuple(flags) for order_id, *flags in rows}
    assert flags_by_order["first"] == (False, False, True)
    assert flags_by_order["moved"] == (True, False, True)
    assert flags_by_order["nobody"] == (None, True, False)


def test_payment_mismatch_tolerance_is_inclusive(spark, tmp_path):
    shop = (
        build_minimal_shop()
        .order("near", None, paid="13.00")
        .order("far", None, paid="13.01")
    )
    orders_df = Catalog.over_exports(spark, shop.export(tmp_path))["fct_orders"]
    assert column(orders_df.filter("dq_payment_mismatch"), "order_id") == ["far"]


def test_mom_growth_uses_last_month_with_sales(spark, warehouse, tmp_path):
    shop = (
        build_minimal_shop()
        .order("a", "2018-01-01 00:00:00", prices=["30"])
        .order("c", "2018-03-01 00:00:00")
    )
    shop.order("b", "2018-02-01 00:00:00", status="canceled")
    queries.mart_category_share_monthly(spark, shop.export(tmp_path), warehouse.root)
    mart_df = warehouse.marts.read("mart_category_share_monthly").select(
        "gmv", "prior_month_gmv", "gmv_mom_growth"
    )
    assert_same_rows(mart_df, [(30, None, None), (10, 30, Decimal("-0.6667"))])


@pytest.mark.parametrize(
    "name",
    [name for name, model in MODELS.items() if "fct_order_items" in model.inputs],
)
def test_sales_catalog_marts_match_marts_built_from_fct_order_items(
    spark, awkward_data, models, name
):
    assert_same_rows(sales_catalog(spark, awkward_data)[name], models[name])
