"""Predict late delivery risk and delivery time for each order at purchase time."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.analytics.fulfilment import build_shipments
from lakemart.functions.measures import null_to_zero
from lakemart.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from lakemart.models.catalog import Catalog
from lakemart.operators.groups import with_group_aggregates
from lakemart.session import checkpoint, observe_metrics

FEATURES = ["promise", "km", "seller_slowness"]

# Pseudo-count that smooths each seller's mean toward the global mean, so new sellers start neutral.
SELLER_PRIOR_SHIPMENTS = 3
RIDGE_PENALTY = 0.001
# Floating-point sums vary slightly with task order, so round predictions to keep them reproducible.
PREDICTION_DECIMALS = 6


def build_order_features(catalog: Catalog, cutoff: date) -> DataFrame:
    """Build labels and features for orders with a purchase timestamp. ``past`` flags orders before ``cutoff``.

    ``seller_slowness`` is a leave-one-out encoding of the carrier handover times of pre-cutoff orders,
    so an order's own post-purchase milestones do not leak into its features.
    """
    before_cutoff = F.col("purchased_at") < timestamp_ntz_literal(cutoff)
    handover_days = (
        seconds_between("purchased_at", "delivered_to_carrier_at") / SECONDS_PER_DAY
    )
    is_observed = before_cutoff & (handover_days >= 0) & F.col("seller_key").isNotNull()
    handover = F.col("handover")
    shipments, metrics = observe_metrics(
        build_shipments(catalog).select(
            "order_id",
            "seller_key",
            "km",
            F.when(is_observed, F.log1p(handover_days)).alias("handover"),
        ),
        usual=null_to_zero(F.avg(handover)),
    )
    with_seller_stats = with_group_aggregates(
        checkpoint(shipments),
        "seller_key",
        total=F.sum(handover),
        handovers=F.count(handover),
    )
    other_count = F.col("handovers") - handover.isNotNull().cast("int")
    slowness = (
        null_to_zero("total")
        - null_to_zero(handover)
        - other_count * metrics.get["usual"]
    ) / (other_count + SELLER_PRIOR_SHIPMENTS)
    shipment_features = with_seller_stats.groupBy("order_id").agg(
        F.avg("km").alias("km"), F.avg(slowness).alias("seller_slowness")
    )

    promised_days = (
        seconds_between("purchased_at", "estimated_delivery_at") / SECONDS_PER_DAY
    )
    # A signed log transform preserves ordering and stops outliers from mistyped dates dominating a linear model.
    log_promised_days = F.signum(promised_days) * F.log1p(F.abs(promised_days))
    return checkpoint(
        catalog["fct_orders"]
        .filter(F.col("purchased_at").isNotNull())
        .join(shipment_features, "order_id", "left")
        .withColumn("promise", log_promised_days)
        .select(
            "order_id",
            "is_late",
            "delivery_days",
            before_cutoff.alias("past"),
            *FEATURES,
        )
    )


def predict_late_risk(features: DataFrame) -> DataFrame:
    """Fit a logistic regression on pre-cutoff orders and predict the late delivery probability for the rest."""
    train_df = features.filter("past AND is_late IS NOT NULL").withColumn(
        "label", F.col("is_late").cast("double")
    )

    def baseline_log_odds(count: int, mean: float) -> float:
        return math.log((count * mean + 1) / (count * (1 - mean) + 1))

    log_odds = _fit_linear(
        LogisticRegression(regParam=RIDGE_PENALTY), train_df, baseline_log_odds
    )
    risk = F.round(1 / (1 + F.exp(-log_odds)), PREDICTION_DECIMALS)
    return features.filter("NOT past").select(
        "order_id", "is_late", risk.alias("late_risk")
    )


def delivery_days(features: DataFrame) -> DataFrame:
    """Fit a linear regression on pre-cutoff orders and predict days to delivery for the rest.

    Log-transforming the label approximates the median, which is robust to the long tail of slow deliveries.
    """
    train_df = features.filter("past AND delivery_days >= 0").withColumn(
        "label", F.log1p("delivery_days")
    )
    log_days = _fit_linear(
        LinearRegression(regParam=RIDGE_PENALTY, solver="normal"),
        train_df,
        lambda count, mean: mean,
    )
    days = F.round(
        F.least(F.greatest(F.expm1(log_days), F.lit(0)), F.lit(sys.float_info.max)),
        PREDICTION_DECIMALS,
    )
    return features.filter("NOT past").select(
        "order_id", "delivery_days", days.alias("predicted_days")
    )


def _fit_linear(
    estimator: Estimator, train_df: DataFrame, fallback: Callable[[int, float], float]
) -> Column:
    """Fit ``estimator`` and return its linear predictor as a column, imputing null features with the training mean.

    If there are fewer than two distinct labels, skip fitting and return ``fallback(row_count, label_mean)``.
    """
    [summary] = train_df.agg(
        F.count("*").alias("rows"),
        (F.min("label") < F.max("label")).alias("varies"),
        *[null_to_zero(F.avg(name)).alias(name) for name in ("label", *FEATURES)],
    ).collect()
    if not summary.varies:
        return F.lit(fallback(summary.rows, summary.label))
    imputed = {name: F.coalesce(name, F.lit(summary[name])) for name in FEATURES}
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df.withColumns(imputed)
    )
    model = estimator.fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    return sum(
        (
            value * weight
            for value, weight in zip(imputed.values(), weights, strict=True)
        ),
        F.lit(model.intercept),
    )
