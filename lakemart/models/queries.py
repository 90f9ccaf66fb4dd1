"""Entry points that compute a single model from a data directory (see ``lakemart.sources.exports``).

Dimensions, facts, marts and data-quality models overwrite their table in ``warehouse``, which defaults
to a new warehouse in the shared directory. To build and test whole layers, use ``lakemart.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.models import data_quality, dimensions
from lakemart.models.catalog import MODELS, Catalog, line_fact_catalog, sales_catalog
from lakemart.storage.warehouse import Warehouse


def _write_model(catalog: Catalog, name: str, warehouse: str | None) -> DataFrame:
    return Warehouse(catalog.spark, warehouse).marts.replace(
        name, catalog[name], MODELS[name].contract
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a normalised status and parsed milestone timestamps."""
    return Catalog.over_exports(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines with a deterministic surrogate key."""
    return Catalog.over_exports(spark, data_dir)["stg_order_items"]


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed and cleaned payments."""
    return Catalog.over_exports(spark, data_dir)["stg_order_payments"]


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently answered review for each order."""
    return Catalog.over_exports(spark, data_dir)["stg_order_reviews"]


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer record with a normalised address."""
    return Catalog.over_exports(spark, data_dir)["stg_customers"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed products with an English category name where available."""
    return Catalog.over_exports(spark, data_dir)["stg_products"]


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with a normalised address."""
    return Catalog.over_exports(spark, data_dir)["stg_sellers"]


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one centroid per zip prefix, ignoring points outside the country's bounding box."""
    return Catalog.over_exports(spark, data_dir)["stg_geolocation"]


def int_customer_address_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address each customer used for each purchase."""
    return Catalog.over_exports(spark, data_dir)["int_customer_address_observations"]


def int_order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, price and freight totals per order."""
    return Catalog.over_exports(spark, data_dir)["int_order_item_totals"]


def int_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a payment summary per order."""
    return Catalog.over_exports(spark, data_dir)["int_order_payments"]


def dim_date_for_orders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return a date dimension that covers every date key in the fact tables."""
    catalog = Catalog.over_exports(spark, data_dir)
    catalog["calendar"] = dimensions.build_order_calendar(catalog["stg_orders"])
    return _write_model(catalog, "dim_date", warehouse)


def dim_product(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the product dimension."""
    return _write_model(Catalog.over_exports(spark, data_dir), "dim_product", warehouse)


def dim_seller(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the seller dimension, with coordinates."""
    return _write_model(Catalog.over_exports(spark, data_dir), "dim_seller", warehouse)


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer dimension, with one version per address change."""
    return _write_model(
        Catalog.over_exports(spark, data_dir), "dim_customer", warehouse
    )


def fct_order_items(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the full order line fact table, referencing the customer version valid at purchase."""
    return _write_model(
        line_fact_catalog(spark, data_dir), "fct_order_items", warehouse
    )


def fct_orders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the order fact table with milestones, totals and data-quality flags."""
    return _write_model(Catalog.over_exports(spark, data_dir), "fct_orders", warehouse)


def dq_issues(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return every order, product and seller that violates a data-quality rule."""
    return _write_model(Catalog.over_exports(spark, data_dir), "dq_issues", warehouse)


def dq_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return failure counts per data-quality rule. Only the stored table includes ``measured_at``."""
    return _write_model(
        Catalog.over_exports(spark, data_dir), "dq_summary", warehouse
    ).drop("measured_at")


def dq_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders that violate each data-quality rule, per purchase month."""
    catalog = Catalog.over_exports(spark, data_dir)
    return data_quality.order_issue_trend(catalog["dq_issues"], catalog["stg_orders"])


def mart_category_monthly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return monthly sales, delivery, review and cancellation metrics per category."""
    return _write_model(
        sales_catalog(spark, data_dir), "mart_category_monthly", warehouse
    )


def mart_category_share_monthly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return each category's monthly GMV share, rank and growth."""
    return _write_model(
        sales_catalog(spark, data_dir), "mart_category_share_monthly", warehouse
    )


def mart_category_price_bands(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return sales, late delivery and review metrics per category and price band."""
    return _write_model(
        sales_catalog(spark, data_dir), "mart_category_price_bands", warehouse
    )


def mart_seller_performance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the seller scorecards."""
    return _write_model(
        sales_catalog(spark, data_dir), "mart_seller_performance", warehouse
    )


def mart_delivery_review_impact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return review scores by delay against the estimated delivery date."""
    return _write_model(
        Catalog.over_exports(spark, data_dir), "mart_delivery_review_impact", warehouse
    )
