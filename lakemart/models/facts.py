"""Fact tables at order line grain and order grain."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.keys import date_key, surrogate_key
from lakemart.functions.measures import null_to_zero
from lakemart.functions.times import SECONDS_PER_DAY, month_start, seconds_between
from lakemart.functions.values import MONEY_TYPE
from lakemart.models.intermediate import orders_with_buyer
from lakemart.models.staging import ORDER_TIMES
from lakemart.operators.history import point_in_time_join
from lakemart.storage.contracts import TableContract

# Orders with these statuses generate no revenue.
UNSOLD_STATUSES = ("canceled", "unavailable")
# Payments may differ from items plus freight by this much before the order is flagged.
PAYMENT_TOLERANCE = Decimal("1.00")

LINE_FACT_CONTRACT = TableContract(
    "order_item_key string, order_id string, order_item_seq int, purchase_date_key int, product_key string, "
    "seller_key string, customer_sk string, order_status string, item_price decimal(12,2), "
    "freight_value decimal(12,2), gross_item_value decimal(12,2), purchased_at timestamp_ntz"
)
LOADED_LINE_FACT_CONTRACT = TableContract(
    f"{LINE_FACT_CONTRACT.columns}, loaded_at timestamp_ntz"
)


def is_sale() -> Column:
    """Return whether an order counts as revenue. A null status evaluates to null, so filters exclude it."""
    return ~F.col("order_status").isin(*UNSOLD_STATUSES)


def with_dimension_keys(stg_order_items: DataFrame) -> DataFrame:
    """Add product and seller surrogate keys to order lines without a dimension lookup.

    Queries that inner-join order lines to ``fct_orders`` and the dimensions, as all marts do, get the
    same result as with ``fct_order_items`` while avoiding the cost of building the customer history.
    """
    return stg_order_items.withColumns(
        {
            f"{entity}_key": F.when(
                F.col(f"{entity}_id").isNotNull(), surrogate_key(f"{entity}_id")
            )
            for entity in ("product", "seller")
        }
    )


def join_customer_version(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    dim_customer: DataFrame,
    *columns: str,
) -> DataFrame:
    """Look up ``columns`` from ``dim_customer`` as of purchase time for each order that has a customer row."""
    orders = orders_with_buyer(stg_orders, stg_customers).select(
        "order_id", "order_status", "purchased_at", "customer_unique_id"
    )
    return point_in_time_join(
        orders, dim_customer, "customer_unique_id", "purchased_at", columns
    )


def fct_order_items(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Build the order line fact table with dimension keys, using the customer version valid at purchase time.

    Lines without a matching order or customer row are dropped. Unmatched product, seller and customer dimension
    lookups produce null keys. The point-in-time lookup runs once per order rather than once per line.
    """
    order_lines = (
        stg_order_items.join(
            join_customer_version(
                stg_orders, stg_customers, dim_customer, "customer_sk"
            ),
            "order_id",
        )
        .join(dim_product.select("product_id", "product_key"), "product_id", "left")
        .join(dim_seller.select("seller_id", "seller_key"), "seller_id", "left")
    )
    return order_lines.select(
        "order_item_key",
        "order_id",
        "order_item_seq",
        date_key("purchased_at").alias("purchase_date_key"),
        "product_key",
        "seller_key",
        "customer_sk",
        "order_status",
        "item_price",
        "freight_value",
        (F.col("item_price") + F.col("freight_value"))
        .try_cast(MONEY_TYPE)
        .alias("gross_item_value"),
        "purchased_at",
        *(["loaded_at"] if "loaded_at" in stg_order_items.columns else []),
    )


def delivery_seconds() -> Column:
    """Return the seconds elapsed between purchase and delivery."""
    return seconds_between("purchased_at", "delivered_to_customer_at")


def delivery_delay_days() -> Column:
    """Return the calendar days from estimated to actual delivery, negative for early deliveries."""
    return F.datediff("delivered_to_customer_at", "estimated_delivery_at")


def delivery_metrics() -> dict[str, Column]:
    """Return the ``fct_orders`` delivery columns derived from the order timestamps."""
    return {
        "delivered_date_key": date_key("delivered_to_customer_at"),
        "delivery_days": delivery_seconds() / SECONDS_PER_DAY,
        "is_late": delivery_delay_days() > 0,
    }


def purchase_month() -> Column:
    """Return the fact table partition value: the purchase month, or ``undated`` if it is null."""
    return F.coalesce(month_start("purchased_at").cast("string"), F.lit("undated"))


def collect_purchase_months(df: DataFrame) -> list[str]:
    return [month for (month,) in df.select(purchase_month()).distinct().collect()]


def fct_orders(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    item_totals: DataFrame,
    payment_totals: DataFrame,
    stg_order_reviews: DataFrame,
) -> DataFrame:
    """Build order facts: milestones, totals, review score and delivery metrics. Invalid orders are kept and flagged."""
    orders = orders_with_buyer(stg_orders, stg_customers)
    # The groupBy changes no scores but proves the join key is unique, so Spark can drop the join if scores are unused.
    scores = stg_order_reviews.groupBy("order_id").agg(
        F.max("review_score").alias("review_score")
    )
    # Each aggregate has one row per order and is already partitioned by order_id, so the three joins share one shuffle.
    for order_agg in (item_totals, payment_totals, scores):
        orders = orders.join(order_agg, "order_id", "left")
    payment_diff = (
        null_to_zero("items_value")
        + null_to_zero("freight_value")
        - null_to_zero("payment_value")
    )
    return orders.withColumns(delivery_metrics()).select(
        "order_id",
        date_key("purchased_at").alias("purchase_date_key"),
        "delivered_date_key",
        "customer_unique_id",
        "order_status",
        *ORDER_TIMES,
        *[
            null_to_zero(name).alias(name)
            for name in ("item_count", "items_value", "freight_value")
        ],
        "payment_value",
        "payment_types",
        "review_score",
        "delivery_days",
        "is_late",
        F.col("item_count").isNull().alias("dq_no_items"),
        (F.abs(payment_diff) > PAYMENT_TOLERANCE).alias("dq_payment_mismatch"),
    )
