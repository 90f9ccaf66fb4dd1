"""Intermediate models between staging and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.models.staging import ADDRESS_COLUMNS


def orders_with_buyer(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Join orders to their customer's unique id and address. Unmatched orders are excluded from the fact tables."""
    return stg_orders.join(stg_customers, "customer_id")


def int_customer_address_observations(
    stg_orders: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Return the customer's address at each purchase."""
    return orders_with_buyer(stg_orders, stg_customers).select(
        "customer_unique_id",
        "customer_id",
        *ADDRESS_COLUMNS,
        F.col("purchased_at").alias("observed_at"),
    )


def int_order_item_totals(stg_order_items: DataFrame) -> DataFrame:
    """Aggregate item count, item value and freight per order."""
    return stg_order_items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("item_price").alias("items_value"),
        F.sum("freight_value").alias("freight_value"),
    )


def int_order_payments(stg_order_payments: DataFrame) -> DataFrame:
    """Aggregate payments per order. ``payment_types`` lists the distinct types in alphabetical order."""
    payment_types = F.array_join(F.sort_array(F.collect_set("payment_type")), ",")
    return stg_order_payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("payment_value").alias("payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.when(F.count("payment_type") > 0, payment_types).alias("payment_types"),
    )
