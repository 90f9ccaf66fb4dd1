"""Data quality rules specific to this warehouse."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero, rounded_rate
from lakemart.functions.values import to_money
from lakemart.models.intermediate import orders_with_buyer
from lakemart.models.staging import ADDRESS_COLUMNS

# Accepted values for order status and review score.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Model -> SQL condition that must not be false for any row.
ROW_CONDITIONS = {
    "stg_order_items": "item_price > 0",
    "mart_category_monthly": "cancel_rate BETWEEN 0 AND 1 AND coalesce(late_delivery_rate, 0) BETWEEN 0 AND 1",
    "mart_category_share_monthly": "gmv_share BETWEEN 0 AND 1",
}

# Allowed deviation from 1 for the sum of a month's rounded shares, and the payment mismatch warning threshold.
SHARE_TOLERANCE = Decimal("0.01")
MAX_MISMATCH_RATE = Decimal("0.01")


def fact_reconciliation(raw_order_items: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Return one row reconciling the line fact's row count and price total with the raw lines, to the cent."""
    raw_df = raw_order_items.select(
        F.lit(True).alias("in_raw"), to_money("price").alias("price")
    )
    fact_df = line_fact.select(
        F.lit(False).alias("in_raw"), F.col("item_price").alias("price")
    )
    agg_exprs = []
    for side, side_filter in (("raw", F.col("in_raw")), ("fact", ~F.col("in_raw"))):
        agg_exprs.append(F.count_if(side_filter).alias(f"{side}_rows"))
        agg_exprs.append(
            null_to_zero(F.sum(F.when(side_filter, F.col("price")))).alias(
                f"{side}_price_total"
            )
        )
    totals_match = F.expr("raw_rows = fact_rows AND raw_price_total = fact_price_total")
    return raw_df.union(fact_df).agg(*agg_exprs).withColumn("passed", totals_match)


def monthly_share_totals(category_shares: DataFrame) -> DataFrame:
    """Sum the category shares per month and check that each total is within ``SHARE_TOLERANCE`` of 1."""
    totals = category_shares.groupBy("month_start").agg(
        F.count("*").alias("categories"),
        F.sum("gmv_share").cast("decimal(22,4)").alias("total_share"),
    )
    return totals.withColumn(
        "passed",
        F.coalesce(F.abs(F.col("total_share") - 1) <= SHARE_TOLERANCE, F.lit(True)),
    )


def orders_at_wrong_address(
    line_fact: DataFrame,
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    dim_customer: DataFrame,
    matched_by: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Return the line fact's (order, customer version) pairs whose address differs from the order's customer row.

    ``matched_by`` builds the join keys. Hashed keys never miss a mismatch, but collisions may add false positives.
    """

    def build_join_keys(*names: str) -> list[Column]:
        return [matched_by(name).alias(name) for name in names]

    def select_address(df: DataFrame, key: str, prefix: str) -> DataFrame:
        return df.select(*build_join_keys(key), *ADDRESS_COLUMNS).toDF(
            key, f"{prefix}_zip", f"{prefix}_city", f"{prefix}_state"
        )

    order_addresses = select_address(
        orders_with_buyer(stg_orders, stg_customers), "order_id", "order"
    )
    version_addresses = select_address(dim_customer, "customer_sk", "version")
    return (
        line_fact.select(*build_join_keys("order_id", "customer_sk"))
        .distinct()
        .join(order_addresses, "order_id")
        .join(version_addresses, "customer_sk")
        .filter(
            "NOT (order_zip <=> version_zip AND order_city <=> version_city AND order_state <=> version_state)"
        )
        .select(
            "order_id",
            "customer_sk",
            *order_addresses.columns[1:],
            *version_addresses.columns[1:],
        )
    )


def find_address_mismatch_lines(
    line_fact: DataFrame, *lookup_dfs: DataFrame
) -> DataFrame:
    """Return the fact lines for the mismatches found by ``orders_at_wrong_address``.

    ``lookup_dfs`` are ``stg_orders``, ``stg_customers`` and ``dim_customer``, in that order.
    """
    mismatches = orders_at_wrong_address(line_fact, *lookup_dfs)
    return line_fact.join(mismatches, ["order_id", "customer_sk"]).select(
        "order_item_key", *mismatches.columns[1:]
    )


def payment_mismatch_rate(fct_orders: DataFrame) -> DataFrame:
    """Return one row with the payment mismatch count, rate and pass/warn status for orders that have lines."""
    counts = fct_orders.filter(~F.col("dq_no_items")).agg(
        F.count("*").alias("orders"),
        F.count_if("dq_payment_mismatch").alias("mismatched_orders"),
    )
    order_count = F.col("orders")
    mismatch_count = F.col("mismatched_orders")
    return counts.withColumns(
        {
            "mismatch_rate": rounded_rate(mismatch_count, order_count),
            "status": F.when(
                mismatch_count > order_count * F.lit(MAX_MISMATCH_RATE), "warn"
            ).otherwise("pass"),
        }
    )
