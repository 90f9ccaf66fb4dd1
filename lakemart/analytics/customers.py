"""Customer reports: sales by state, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import sum_money, rounded_rate
from lakemart.functions.times import month_start
from lakemart.models.catalog import Catalog
from lakemart.models.facts import is_sale, join_customer_version
from lakemart.models.intermediate import orders_with_buyer
from lakemart.operators.components import group_by_shared_link

CUSTOMER_KEY = "customer_unique_id"


def sales_by_state_then_and_now(models: Catalog) -> DataFrame:
    """Aggregate sales by the buyer's state at purchase time and their current state."""
    customer_versions = models["dim_customer"]
    orders = join_customer_version(
        models["stg_orders"].filter(is_sale()),
        models["stg_customers"],
        customer_versions,
        "customer_sk",
        "state",
    )
    customer_sales = (
        orders.filter(F.col("customer_sk").isNotNull())
        .join(models["int_order_item_totals"], "order_id")
        .groupBy(CUSTOMER_KEY, F.col("state").alias("state_then"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("item_count").alias("units_sold"),
            sum_money("items_value").alias("gmv"),
        )
    )
    current_states = customer_versions.filter("is_current").select(
        CUSTOMER_KEY, F.col("state").alias("state_now")
    )
    return (
        customer_sales.join(current_states, CUSTOMER_KEY)
        .groupBy("state_then", "state_now")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("units_sold").alias("units_sold"),
            sum_money("gmv").alias("gmv"),
        )
    )


def cohort_retention(models: Catalog) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first purchase month.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    customer_months = (
        models["fct_orders"]
        .filter(is_sale())
        .dropna(subset=[CUSTOMER_KEY, "purchased_at"])
        .groupBy(CUSTOMER_KEY, month_start("purchased_at").alias("month"))
        .agg(
            F.count("*").alias("orders"), sum_money("items_value").alias("items_value")
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_KEY))
        )
    )
    cohort_activity = customer_months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(
        F.count("*").alias("active_buyers"),
        F.sum("orders").alias("orders"),
        sum_money("items_value").alias("items_value"),
    )
    # The whole cohort is active in its first month, so the maximum of active_buyers is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "active_buyers",
        cohort_size.alias("cohort_size"),
        rounded_rate(F.col("active_buyers"), cohort_size).alias("retention_rate"),
        "orders",
        "items_value",
    )


def persons_linked_by_reviews(models: Catalog) -> DataFrame:
    """Group customers whose orders share review ids. Each group is probably one buyer with multiple identities."""
    orders = orders_with_buyer(models["stg_orders"], models["stg_customers"])
    return group_by_shared_link(
        models["order_reviews"].join(orders, "order_id"),
        member=CUSTOMER_KEY,
        link="review_id",
    )
