"""Compute and write report and forecast tables from a built warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame

from lakemart.analytics import customers, estimates, fulfilment, sales
from lakemart.ml import delivery, hubs, recommendations, reviews
from lakemart.models.catalog import Catalog
from lakemart.models.data_quality import order_issue_trend
from lakemart.storage.warehouse import Warehouse

# Table name -> function that builds the report from the model catalog.
REPORTS: dict[str, Callable[[Catalog], DataFrame]] = {
    "seller_gmv_concentration": sales.seller_concentration,
    "price_band_mix": sales.price_band_shares,
    "sales_star_rollup": sales.sales_rollup,
    "category_basket_pairs": sales.category_pairs,
    "state_sales_then_and_now": customers.sales_by_state_then_and_now,
    "customer_cohort_retention": customers.cohort_retention,
    "linked_customer_groups": customers.persons_linked_by_reviews,
    "order_stage_funnel": fulfilment.stage_funnel,
    "open_order_backlog": fulfilment.daily_backlog,
    "shipping_distance_bands": fulfilment.distance_bands,
    "category_buyer_sketches": estimates.monthly_buyer_sketches,
    "approx_delivery_percentiles": estimates.delivery_percentiles,
    "approx_top_products": estimates.notable_products,
    "dq_order_trend": lambda catalog: order_issue_trend(
        catalog["dq_issues"], catalog["stg_orders"]
    ),
    "delivery_hub_clusters": lambda catalog: hubs.place_hubs(
        hubs.build_demand_points(catalog)
    ),
    "product_recommendations": lambda catalog: recommendations.recommend(
        recommendations.build_purchase_history(catalog)
    ),
}


def store_reports(
    warehouse: Warehouse, names: Iterable[str] = REPORTS
) -> dict[str, int]:
    """Overwrite the named reports, all computed from the same warehouse snapshot, and return their row counts."""
    catalog = Catalog.over_warehouse(warehouse)
    with warehouse.reports.transaction() as txn:
        return {name: txn.replace(name, REPORTS[name](catalog)) for name in names}


def store_forecasts(warehouse: Warehouse, cutoff: date) -> dict[str, int]:
    """Train on orders and reviews before ``cutoff``, write predictions for the rest, and return their row counts."""
    catalog = Catalog.over_warehouse(warehouse)
    order_features = delivery.build_order_features(catalog, cutoff)
    review_features = reviews.build_review_features(catalog["order_reviews"], cutoff)
    forecasts = {
        "late_delivery_risk": delivery.predict_late_risk(order_features),
        "delivery_days_estimate": delivery.delivery_days(order_features),
        "low_review_from_text": reviews.predict_low_review_probability(review_features),
    }
    with warehouse.reports.transaction() as txn:
        return {name: txn.replace(name, df) for name, df in forecasts.items()}
