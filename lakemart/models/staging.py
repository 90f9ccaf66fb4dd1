"""Staging models that cast, clean and rename raw columns. Only the review and geolocation models drop rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.keys import surrogate_key
from lakemart.functions.measures import exact_ratio
from lakemart.functions.values import (
    blank_to_null,
    clean_lower,
    clean_upper,
    clean_zip,
    is_within,
    to_int,
    to_money,
    to_number,
    to_time,
)
from lakemart.operators.ranking import keep_first
from lakemart.sources.audit import LOADED_AT

ADDRESS_COLUMNS = ["zip_code_prefix", "city", "state"]
UNKNOWN_CATEGORY = "unknown"

# The country's bounding box in degrees, bounds inclusive.
COUNTRY_LATITUDES = (Decimal("-33.8"), Decimal("5.3"))
COUNTRY_LONGITUDES = (Decimal("-73.99"), Decimal("-34.8"))

# Staging column -> source column.
ORDER_TIMES = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "delivered_to_carrier_at": "order_delivered_carrier_date",
    "delivered_to_customer_at": "order_delivered_customer_date",
    "estimated_delivery_at": "order_estimated_delivery_date",
}
PRODUCT_MEASURES = {
    "product_name_length": "product_name_lenght",
    "product_description_length": "product_description_lenght",
    "product_photos_qty": "product_photos_qty",
    "product_weight_g": "product_weight_g",
    "product_length_cm": "product_length_cm",
    "product_height_cm": "product_height_cm",
    "product_width_cm": "product_width_cm",
}


def stg_orders(orders: DataFrame) -> DataFrame:
    """Normalise the order status and parse the milestone timestamps."""
    timestamp_cols = [
        to_time(source_col).alias(name) for name, source_col in ORDER_TIMES.items()
    ]
    return orders.select(
        "order_id",
        "customer_id",
        clean_lower("order_status").alias("order_status"),
        *timestamp_cols,
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Cast order lines and add a surrogate key from order ID and line number. Keep the load timestamp if present."""
    audit_cols = (
        [F.col(LOADED_AT).alias("loaded_at")]
        if LOADED_AT in order_items.columns
        else []
    )
    return order_items.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        to_int("order_item_id").alias("order_item_seq"),
        "product_id",
        "seller_id",
        to_time("shipping_limit_date").alias("shipping_limit_at"),
        to_money("price").alias("item_price"),
        to_money("freight_value").alias("freight_value"),
        *audit_cols,
    )


def stg_order_payments(order_payments: DataFrame) -> DataFrame:
    """Cast payment columns and normalise the payment type."""
    return order_payments.select(
        "order_id",
        to_int("payment_sequential").alias("payment_seq"),
        clean_lower("payment_type").alias("payment_type"),
        to_int("payment_installments").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def stg_order_reviews(order_reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate to the latest answered review per order. Ties break deterministically, last on ``extra_columns``."""
    typed_reviews = order_reviews.select(
        "review_id",
        "order_id",
        to_int("review_score").alias("review_score"),
        to_time("review_creation_date").alias("review_created_at"),
        to_time("review_answer_timestamp").alias("review_answered_at"),
        *extra_columns,
    )
    sort_order = [
        F.desc_nulls_last("review_answered_at"),
        F.asc_nulls_last("review_id"),
        F.desc_nulls_last("review_score"),
        F.desc_nulls_last("review_created_at"),
        *map(F.asc_nulls_last, extra_columns),
    ]
    return keep_first(typed_reviews, ["order_id"], sort_order)


def _clean_address_columns(prefix: str) -> list[Column]:
    cleaners = (clean_zip, clean_lower, clean_upper)
    return [
        clean(f"{prefix}_{name}").alias(name)
        for name, clean in zip(ADDRESS_COLUMNS, cleaners, strict=True)
    ]


def stg_customers(customers: DataFrame) -> DataFrame:
    """Return each order's customer and normalised address; ``customer_unique_id`` identifies them across orders."""
    return customers.select(
        "customer_id", "customer_unique_id", *_clean_address_columns("customer")
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Return sellers with a normalised address."""
    return sellers.select("seller_id", *_clean_address_columns("seller"))


def stg_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Cast product columns and add the English category name, falling back to the local name, then 'unknown'."""
    # Deduplicate translations on the trimmed name so that the join cannot duplicate products.
    translations = category_translation.groupBy(
        F.trim("product_category_name").alias("local_name")
    ).agg(F.min("product_category_name_english").alias("english_name"))
    local_name = blank_to_null("product_category_name")
    return products.join(
        translations, F.trim("product_category_name") == F.col("local_name"), "left"
    ).select(
        "product_id",
        local_name.alias("category_name_pt"),
        F.coalesce("english_name", local_name, F.lit(UNKNOWN_CATEGORY)).alias(
            "category_name"
        ),
        F.col("local_name").isNotNull().alias("has_category_translation"),
        *[
            to_int(source_col).alias(name)
            for name, source_col in PRODUCT_MEASURES.items()
        ],
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """Compute one centroid per zip prefix from the points inside the country's bounding box."""
    coordinates = F.struct(
        to_number("geolocation_lat").alias("latitude"),
        to_number("geolocation_lng").alias("longitude"),
    )
    # The inline generator blocks predicate pushdown, so each coordinate is parsed once rather than per comparison.
    zip_code_prefix = clean_zip("geolocation_zip_code_prefix").alias("zip_code_prefix")
    points = geolocation.select(
        "*", zip_code_prefix, F.inline(F.array(coordinates))
    ).filter(
        is_within("geolocation_lat", F.col("latitude"), *COUNTRY_LATITUDES)
        & is_within("geolocation_lng", F.col("longitude"), *COUNTRY_LONGITUDES)
    )
    return points.groupBy("zip_code_prefix").agg(
        *[
            exact_ratio(F.sum(axis), F.count("*"), 9, 6).alias(axis)
            for axis in ("latitude", "longitude")
        ],
        F.count("*").alias("source_points"),
    )
