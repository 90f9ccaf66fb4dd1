"""Approximate dashboard metrics, using fixed-size sketches where exact results would need a full shuffle."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.analytics.sales import aggregate_sales_by_order_category
from lakemart.functions.times import SECONDS_PER_DAY, month_start
from lakemart.models.catalog import Catalog
from lakemart.models.facts import delivery_seconds
from lakemart.models.intermediate import orders_with_buyer

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
BUYER_SKETCH_LG_K = 14

DELIVERY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The rank error is at most 0.1% of a group's row count.
QUANTILE_ACCURACY = 1_000

# Minimum estimated share of order lines for a product to be reported. At this sketch size, the count error
# is under 0.03% of all lines, so all products at 0.5% or more are included and all below 0.4% are excluded.
MIN_TOP_PRODUCT_SHARE = Decimal("0.0045")
MAX_TOP_PRODUCTS = 250
MAX_TRACKED_PRODUCTS = 10_000
SKETCH_GROUPS = 512


def monthly_buyer_sketches(models: Catalog) -> DataFrame:
    """Compute units sold and a HyperLogLog sketch of buyers per category and purchase month."""
    return (
        aggregate_sales_by_order_category(models)
        .dropna(subset=["customer_unique_id", "purchased_at"])
        .groupBy("category_name", month_start("purchased_at").alias("month_start"))
        .agg(
            F.sum("lines").alias("units_sold"),
            # Hash the id first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_unique_id"), BUYER_SKETCH_LG_K).alias(
                "buyer_sketch"
            ),
        )
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per category by merging the monthly sketches."""
    date_str = F.col("month_start").cast("string")
    periods = F.array(
        F.substring(date_str, 1, len("yyyy-MM")),
        F.substring(date_str, 1, len("yyyy")),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category_name", "period")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )


def delivery_percentiles(models: Catalog) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times in days per buyer state and purchase month."""
    delivered_orders = (
        orders_with_buyer(models["stg_orders"], models["stg_customers"])
        .withColumns(
            {
                "month_start": month_start("purchased_at"),
                "days": delivery_seconds() / SECONDS_PER_DAY,
            }
        )
        .filter(F.col("days") >= 0)
    )
    quantiles = F.percentile_approx(
        "days", list(DELIVERY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return delivered_orders.groupBy("state", "month_start").agg(
        F.count("*").alias("orders"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(DELIVERY_QUANTILES)
        ],
    )


def notable_products(models: Catalog) -> DataFrame:
    """Find heavy-hitter products by share of order lines, using frequent-items sketches.

    Each task builds one sketch. They are merged in two stages so that no single task has to merge them all.
    """
    lines = models["order_items"].filter(F.col("product_id").isNotNull())
    partial_sketches = (
        lines.withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {MAX_TRACKED_PRODUCTS}) AS sketch"
            ),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant: otherwise a task with an empty partition would merge zero sketches, which Spark cannot do.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PRODUCTS}) AS sketch"),
        F.sum("lines").alias("lines"),
    )
    top_products = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_TOP_PRODUCTS})) AS (product_id, estimated_lines)",
        "lines AS total_lines",
    )
    return top_products.filter(
        F.col("estimated_lines") >= F.col("total_lines") * F.lit(MIN_TOP_PRODUCT_SHARE)
    )
