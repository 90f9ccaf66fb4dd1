"""Entry points that compute reports directly from a data folder (see ``lakemart.sources.exports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics import customers, estimates, fulfilment, sales
from lakemart.models.catalog import Catalog, line_fact_catalog, sales_catalog
from lakemart.storage.warehouse import Warehouse


def seller_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by gross merchandise value (GMV) and compute their cumulative share of the total."""
    return sales.seller_concentration(sales_catalog(spark, data_dir))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price band's share of units sold and of GMV."""
    return sales.price_band_shares(sales_catalog(spark, data_dir))


def sales_star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by year, quarter and category, with subtotals and exact distinct counts."""
    return sales.sales_rollup(sales_catalog(spark, data_dir))


def category_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs bought in the same order and compute their lift."""
    return sales.category_pairs(sales_catalog(spark, data_dir))


def state_sales_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the buyer's state at purchase time and their current state."""
    return customers.sales_by_state_then_and_now(line_fact_catalog(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(Catalog.over_exports(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer identities linked by shared review ids."""
    return customers.persons_linked_by_reviews(Catalog.over_exports(spark, data_dir))


def order_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and durations per purchase month and fulfilment step."""
    return fulfilment.stage_funnel(Catalog.over_exports(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders for each calendar day."""
    return fulfilment.daily_backlog(Catalog.over_exports(spark, data_dir))


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average freight and late delivery rate by seller-to-buyer distance band."""
    # Compute the centroids once: sellers and buyers both need them, and they come from the largest table.
    models = sales_catalog(spark, data_dir).computed_once("stg_geolocation")
    return fulfilment.distance_bands(models)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches per category, then estimate monthly, yearly and all-time distinct buyers."""
    sketches = estimates.monthly_buyer_sketches(sales_catalog(spark, data_dir))
    return estimates.estimate_buyers_per_period(
        Warehouse(spark, warehouse).marts.replace("category_buyer_sketches", sketches)
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per buyer state and purchase month."""
    return estimates.delivery_percentiles(Catalog.over_exports(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for roughly 0.5% or more of all order lines, with estimated counts."""
    return estimates.notable_products(Catalog.over_exports(spark, data_dir))
