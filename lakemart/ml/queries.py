"""Entry points that train and apply the ML models on a data directory (see ``lakemart.sources.exports``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemart.ml import delivery, hubs, recommendations, reviews
from lakemart.models.catalog import Catalog, sales_catalog
from lakemart.sources.exports import read_export

# Models train on records before this date and score records on or after it.
TRAINING_CUTOFF = date(2018, 6, 1)


def _build_delivery_features(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    # Materialize the zip centroids: sellers and customers both need them, and they come from the largest table.
    catalog = sales_catalog(spark, data_dir).computed_once("stg_geolocation")
    return delivery.build_order_features(catalog, cutoff)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each order placed on or after ``cutoff`` misses its estimated delivery date."""
    return delivery.predict_late_risk(_build_delivery_features(spark, data_dir, cutoff))


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to delivery for each order placed on or after ``cutoff``."""
    return delivery.delivery_days(_build_delivery_features(spark, data_dir, cutoff))


def low_review_from_text(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a low score from comment text alone, for reviews created on or after ``cutoff``."""
    features = reviews.build_review_features(
        read_export(spark, data_dir, "order_reviews"), cutoff
    )
    return reviews.predict_low_review_probability(features)


def delivery_hub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest eight hub locations by clustering order destinations."""
    return hubs.place_hubs(
        hubs.build_demand_points(Catalog.over_exports(spark, data_dir))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products to each customer with a purchase history."""
    return recommendations.recommend(
        recommendations.build_purchase_history(Catalog.over_exports(spark, data_dir))
    )
