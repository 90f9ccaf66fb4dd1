"""Data quality log. Records that violate a business rule are reported here but remain in the fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import explode_matching_labels, rounded_rate
from lakemart.functions.times import month_start


def _find_rule_violations(df: DataFrame, entity: str, **rules: Column) -> DataFrame:
    return df.select(
        F.lit(entity).alias("entity"),
        F.col(f"{entity}_id").alias("entity_id"),
        explode_matching_labels(rules).alias("rule"),
    )


def dq_issues(
    stg_orders: DataFrame,
    fct_orders: DataFrame,
    stg_products: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Return one row per record and violated rule. Each input is scanned once for all of its rules."""
    delivered_at = F.col("delivered_to_customer_at")
    has_items = ~F.col("dq_no_items")
    has_category = F.col("category_name_pt").isNotNull()
    timestamp_issues = _find_rule_violations(
        stg_orders,
        "order",
        delivered_before_purchase=delivered_at < F.col("purchased_at"),
        delivered_status_without_delivery_date=(F.col("order_status") == "delivered")
        & delivered_at.isNull(),
        carrier_pickup_before_approval=F.col("delivered_to_carrier_at")
        < F.col("approved_at"),
    )
    amount_issues = _find_rule_violations(
        fct_orders,
        "order",
        order_without_items=~has_items,
        payment_differs_from_items_plus_freight=has_items
        & F.col("dq_payment_mismatch"),
    )
    product_issues = _find_rule_violations(
        stg_products,
        "product",
        product_missing_category=~has_category,
        category_missing_translation=has_category & ~F.col("has_category_translation"),
    )
    seller_issues = _find_rule_violations(
        dim_seller, "seller", seller_zip_not_in_geolocation=F.col("latitude").isNull()
    )
    return (
        timestamp_issues.union(amount_issues).union(product_issues).union(seller_issues)
    )


def dq_summary(issues: DataFrame) -> DataFrame:
    """Count failing records per rule and add the measurement timestamp."""
    counts = issues.groupBy("entity", "rule").agg(F.count("*").alias("failing_rows"))
    return counts.withColumn("measured_at", F.current_timestamp())


def order_issue_trend(issues: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Compute the failing order count and failure rate by purchase month and rule, to show when a defect began.

    Orders without a purchase timestamp are grouped under a null month.
    """
    order_issues = issues.filter(F.col("entity") == "order").selectExpr(
        "entity_id AS order_id", "rule"
    )
    rules_by_order = order_issues.groupBy("order_id").agg(
        F.collect_set("rule").alias("rules")
    )
    # Every order is also counted under a null rule, which yields the monthly order totals in the same pass.
    rules = F.explode_outer(F.array_append("rules", F.lit(None).cast("string"))).alias(
        "rule"
    )
    counts = (
        stg_orders.join(rules_by_order, "order_id", "left")
        .select(month_start("purchased_at").alias("month_start"), rules)
        .groupBy("month_start", "rule")
        .agg(F.count("*").alias("failing_orders"))
        .withColumn(
            "orders", F.max("failing_orders").over(Window.partitionBy("month_start"))
        )
    )
    return counts.dropna(subset=["rule"]).withColumn(
        "failure_rate", rounded_rate(F.col("failing_orders"), F.col("orders"))
    )
