"""Fulfilment reports: step durations, order backlog, and freight cost and delays by shipping distance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import (
    assign_band,
    exact_rate,
    great_circle_km,
    rounded_mean,
    sum_money,
    null_to_zero,
)
from lakemart.functions.times import SECONDS_PER_HOUR, month_start, seconds_between
from lakemart.models.catalog import Catalog
from lakemart.models.facts import delivery_delay_days, is_sale
from lakemart.models.intermediate import orders_with_buyer
from lakemart.operators.joins import join_aggregated
from lakemart.operators.ordered import running_sum, with_running_aggregates
from lakemart.operators.ranking import with_quantile_markers

# Step -> (start timestamp column, end timestamp column).
FULFILMENT_STEPS = {
    "approval": ("purchased_at", "approved_at"),
    "handover": ("approved_at", "delivered_to_carrier_at"),
    "delivery": ("delivered_to_carrier_at", "delivered_to_customer_at"),
}
DURATION_QUANTILES = {"median_seconds": Decimal("0.5"), "p90_seconds": Decimal("0.9")}

# Distance band -> exclusive upper bound in kilometres.
DISTANCE_BANDS = {"1: <100": 100, "2: 100-299": 300, "3: 300-999": 1000}
FARTHEST_BAND = "4: 1000+"


def stage_funnel(models: Catalog) -> DataFrame:
    """Compute started and completed order counts and exact duration statistics per purchase month and step."""
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.col(start).isNotNull().alias("began"),
            seconds_between(start, end).alias("seconds"),
        )
        for step, (start, end) in FULFILMENT_STEPS.items()
    ]
    group_keys = ["month_start", "step"]
    seconds = F.col("seconds")
    orders = F.col("orders")
    histogram = (
        models["stg_orders"]
        .select(
            month_start("purchased_at").alias("month_start"), F.inline(F.array(*steps))
        )
        .groupBy(*group_keys, "seconds")
        .agg(
            F.count_if("began").alias("orders"), F.count_if(seconds >= 0).alias("timed")
        )
        .filter(F.col("month_start").isNotNull())
    )
    total_seconds = F.sum(seconds.cast("decimal(12,0)") * F.col("timed")).cast(
        "decimal(28,0)"
    )
    return (
        with_quantile_markers(
            histogram, group_keys, "seconds", "timed", DURATION_QUANTILES
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(orders).alias("started"),
            null_to_zero(F.sum(F.when(seconds.isNotNull(), orders))).alias("completed"),
            null_to_zero(F.sum(F.when(seconds < 0, orders))).alias("out_of_order"),
            *[F.max(name).alias(name) for name in DURATION_QUANTILES],
            rounded_mean(total_seconds, F.sum("timed") * SECONDS_PER_HOUR).alias(
                "avg_hours"
            ),
        )
    )


def daily_backlog(models: Catalog) -> DataFrame:
    """Count purchased, delivered, open and overdue orders for each calendar day.

    An order changes each counter on at most two days, so this takes a running sum of the daily
    deltas instead of joining every order to every day that it was open.
    """
    purchase_date = F.to_date("purchased_at")
    delivery_date = F.to_date("delivered_to_customer_at")
    estimated_delivery = F.col("estimated_delivery_at")
    orders = (
        models["stg_orders"]
        .filter(is_sale() & purchase_date.isNotNull())
        .filter(
            "delivered_to_customer_at IS NULL OR delivered_to_customer_at >= purchased_at"
        )
        .select(
            purchase_date.alias("bought"),
            delivery_date.alias("arrived"),
            F.when(
                estimated_delivery.isNotNull(),
                F.greatest(purchase_date, F.date_add(estimated_delivery, 1)),
            ).alias("due"),
        )
    )
    ever_overdue = F.expr("due IS NOT NULL AND (arrived IS NULL OR arrived > due)")
    event_dates = {
        "purchased": F.col("bought"),
        "delivered": F.col("arrived"),
        "fell_overdue": F.when(ever_overdue, F.col("due")),
        "caught_up": F.when(ever_overdue, F.col("arrived")),
    }
    daily_counts = (
        orders.select(
            F.posexplode(F.array(*event_dates.values())).alias("move", "calendar_date")
        )
        .groupBy("calendar_date")
        .agg(
            *[
                F.count_if(F.col("move") == index).alias(name)
                for index, name in enumerate(event_dates)
            ]
        )
        .dropna()
    )
    # The full join keeps dates before the start of dim_date, since their orders may still be open.
    days = daily_counts.join(
        models["dim_date"].select("calendar_date", "date_key"), "calendar_date", "full"
    )
    deltas = {
        "open_orders": F.expr("purchased - delivered"),
        "overdue_orders": F.expr("fell_overdue - caught_up"),
    }
    running_totals = with_running_aggregates(
        days,
        [],
        ["calendar_date"],
        before={name: running_sum(delta) for name, delta in deltas.items()},
    )
    return running_totals.dropna(subset=["date_key"]).select(
        "calendar_date",
        *[
            null_to_zero(name).alias(f"{name}_orders")
            for name in ("purchased", "delivered")
        ],
        *[
            (F.col(name) + null_to_zero(delta)).alias(name)
            for name, delta in deltas.items()
        ],
    )


def build_shipments(models: Catalog) -> DataFrame:
    """Build one row per order and seller, with order columns, line totals and seller-to-buyer distance (``km``)."""
    shipment_totals = (
        models["fct_order_items"]
        .groupBy("order_id", "seller_key")
        .agg(
            F.count("*").alias("lines"),
            F.count("freight_value").alias("charged_lines"),
            F.sum("freight_value").alias("lines_freight"),
        )
    )
    origins = models["dim_seller"].selectExpr(
        "seller_key", "latitude AS seller_latitude", "longitude AS seller_longitude"
    )
    orders = orders_with_buyer(models["stg_orders"], models["stg_customers"])
    destinations = join_aggregated(orders, models["stg_geolocation"], "zip_code_prefix")
    distance = great_circle_km(
        "seller_latitude", "seller_longitude", "latitude", "longitude"
    )
    return (
        shipment_totals.join(origins, "seller_key", "left")
        .join(destinations, "order_id")
        .withColumn("km", distance)
    )


def distance_bands(models: Catalog) -> DataFrame:
    """Aggregate order lines by seller-to-buyer distance band, with average freight and late delivery rate."""
    km = F.col("km")
    distance_band = F.when(km.isNull(), "unknown").otherwise(
        assign_band(km, DISTANCE_BANDS, FARTHEST_BAND)
    )
    return (
        build_shipments(models)
        .groupBy(distance_band.alias("distance_band"))
        .agg(
            F.sum("lines").alias("lines"),
            (F.sum(km * F.col("lines")) / F.sum("lines")).alias("avg_km"),
            rounded_mean(sum_money("lines_freight"), F.sum("charged_lines")).alias(
                "avg_freight"
            ),
            exact_rate(delivery_delay_days() > 0, weight="lines").alias(
                "late_delivery_rate"
            ),
        )
    )
