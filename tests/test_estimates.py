"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from lakemart.analytics import estimates, queries
from lakemart.models.catalog import Catalog
from tests.support import run_sql


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_heavy_hitter_estimates(estimates_df, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    estimates_by_product = {row.product_id: row for row in estimates_df.collect()}
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.005 * total
    } <= estimates_by_product.keys()
    for product_id, row in estimates_by_product.items():
        assert exact_counts[product_id] >= 0.004 * total
        assert abs(row.estimated_lines - exact_counts[product_id]) <= 0.001 * total
        assert row.total_lines == total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        "SELECT product_id, count(*) FROM src_order_items WHERE product_id NOTNULL GROUP BY 1",
    )
    _assert_heavy_hitter_estimates(
        queries.approx_top_products(spark, data_dir), dict(exact_counts)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    order_items_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 251 = 1 THEN 'out' ELSE string(id) END AS product_id"
    )
    estimates_df = estimates.notable_products(
        Catalog(spark, {"order_items": lambda: order_items_df})
    )
    _assert_heavy_hitter_estimates(
        estimates_df, dict(order_items_df.groupBy("product_id").count().collect())
    )
