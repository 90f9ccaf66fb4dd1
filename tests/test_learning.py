"""Tests for ML models: holdout performance, data leakage and edge-case inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal
from lakemart.ml import delivery, queries, recommendations, reviews
from lakemart.ml.queries import TRAINING_CUTOFF
from lakemart.models.catalog import Catalog, sales_catalog
from lakemart.session import create_small_dataframe
from lakemart.sources.registry import SOURCES
from tests.made_up_shop import build_minimal_shop
from tests.support import assert_same_rows, column, run_sql_definition

CUTOFF = datetime.combine(TRAINING_CUTOFF, datetime.min.time())


def _compute_auc(rows) -> float:
    """Compute ROC AUC from (id, label, score) rows, ignoring null labels."""
    labels, scores = map(
        pd.Series, zip(*[row[1:] for row in rows if row[1] is not None], strict=True)
    )
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("data", "least"), [("small_data", 0.60), ("large_data", 0.68)]
)
def test_late_delivery_model_meets_minimum_auc(spark, request, data, least):
    assert (
        _compute_auc(
            queries.late_delivery_risk(spark, request.getfixturevalue(data)).collect()
        )
        >= least
    )


@pytest.mark.parametrize(
    ("data", "least"), [("small_data", 0.72), ("large_data", 0.85)]
)
def test_low_review_model_meets_minimum_auc(spark, request, data, least):
    assert (
        _compute_auc(
            queries.low_review_from_text(spark, request.getfixturevalue(data)).collect()
        )
        >= least
    )


def test_post_purchase_columns_do_not_leak_into_risk_scores(spark, small_data):
    def predict_risk(catalog: Catalog):
        return delivery.predict_late_risk(
            delivery.build_order_features(catalog, TRAINING_CUTOFF)
        ).drop("is_late")

    masked_catalog = sales_catalog(spark, small_data)
    before_cutoff = F.col("purchased_at") < timestamp_ntz_literal(TRAINING_CUTOFF)
    masked_columns = [
        "order_status",
        "approved_at",
        "delivered_to_carrier_at",
        "delivered_to_customer_at",
    ]
    masked_catalog["stg_orders"] = masked_catalog["stg_orders"].withColumns(
        {name: F.when(before_cutoff, F.col(name)) for name in masked_columns}
    )
    assert_same_rows(
        predict_risk(masked_catalog), predict_risk(sales_catalog(spark, small_data))
    )


def test_low_review_probability_depends_only_on_distinct_tokens(spark):
    # The review comments are synthetic.
    train_reviews = [
        ("1", "broken and late"),
        ("2", "BROKEN 😡"),
        ("5", "lovely"),
        ("4", "lovely and fast"),
    ]
    holdout_reviews = [
        ("5", "fast, " * 5000 + "broken broken"),
        ("1", "broken fast"),
        (None, "😡"),
        ("1", "lovely"),
        ("3", "?!"),
    ]
    dated_reviews = [(*row, "2018-01-01 00:00:00") for row in train_reviews] + [
        (*row, "2018-06-01 00:00:00") for row in holdout_reviews
    ]
    rows = [
        ("r", f"o{i}", score, None, text, created_at, None)
        for i, (score, text, created_at) in enumerate(dated_reviews)
    ]
    features_df = reviews.build_review_features(
        create_small_dataframe(spark, rows, SOURCES["order_reviews"].schema),
        TRAINING_CUTOFF,
    )
    predictions_df = reviews.predict_low_review_probability(features_df).orderBy(
        "order_id"
    )
    long_prob, short_prob, negative_prob, positive_prob, no_tokens_prob = column(
        predictions_df, "low_probability"
    )
    assert long_prob == short_prob
    assert positive_prob < no_tokens_prob == 0.5 < negative_prob


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_hub_clusters_match_reference_k_means(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customer_counts = Counter(
        row.zip_code_prefix
        for row in run_sql_definition(data_dir, "stg_customers")
        if row.zip_code_prefix
    )
    locations = [
        row
        for row in run_sql_definition(data_dir, "stg_geolocation")
        if customer_counts[row.zip_code_prefix]
    ]
    locations.sort(
        key=lambda row: (-customer_counts[row.zip_code_prefix], row.zip_code_prefix)
    )
    points = np.array([(row.latitude, row.longitude) for row in locations], dtype=float)
    weights = np.array([customer_counts[row.zip_code_prefix] for row in locations])
    centroids = points[:8].copy()
    for _ in range(10):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centroids[cluster] = np.average(
                points[assignments == cluster],
                axis=0,
                weights=weights[assignments == cluster],
            )
    expected = [
        (i + 1, *centroid, (assignments == i).sum(), weights[assignments == i].sum())
        for i, centroid in enumerate(centroids)
    ]
    np.testing.assert_allclose(
        sorted(queries.delivery_hub_clusters(spark, data_dir).collect()),
        expected,
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.delivery_hub_clusters,
        queries.low_review_from_text,
        queries.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


@pytest.mark.usefixtures("either_key_path")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    prior = recommendations.PRIOR_PURCHASES
    customers = ["bulk"] * 15 + [f"person-{i}" for i in range(30)]
    samples = [
        (rng.choice(customers), int(rng.triangular(0, 60, 0))) for _ in range(200)
    ]
    rows = [
        (customer, f"product-{i:02}", f"category-{i % 4}") for customer, i in samples
    ]
    unique_purchases = set(rows)
    buyer_counts = Counter(row[1:] for row in unique_purchases)
    category_totals = Counter(row[2] for row in unique_purchases)
    expected = []
    for customer in {row[0] for row in unique_purchases}:
        category_counts = Counter(
            row[2] for row in unique_purchases if row[0] == customer
        )
        scores = [
            (
                category_counts[category]
                + prior * category_totals[category] / len(unique_purchases)
            )
            * count
            / category_totals[category]
            for (product, category), count in buyer_counts.items()
            if (customer, product, category) not in unique_purchases
        ]
        top_scores = sorted(scores, reverse=True)[:5]
        expected += [
            (customer, rank, score / (category_counts.total() + prior))
            for rank, score in enumerate(top_scores, 1)
        ]
    purchases_df = create_small_dataframe(
        spark, rows, "customer_unique_id string, product_id string, category string"
    )
    assert_same_rows(
        recommendations.recommend(purchases_df).drop("product_id"), expected
    )


def test_recommendations_match_or_beat_popularity_baseline_on_holdout(
    spark, large_data
):
    purchases_df = recommendations.build_purchase_history(
        Catalog.over_exports(spark, large_data)
    ).dropna()
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, _, purchased_at in purchases_df.collect():
        (train if purchased_at < CUTOFF else holdout)[customer].add(product)
    best_sellers = [
        product
        for product, _ in Counter(
            p for purchased in train.values() for p in purchased
        ).most_common(200)
    ]
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [product for product in best_sellers if product not in purchased][:5]
            )
        )
        for customer, purchased in train.items()
    )
    recommended_rows = recommendations.recommend(
        purchases_df.where(F.col("purchased_at") < timestamp_ntz_literal(CUTOFF))
    ).collect()
    assert (
        sum(
            row.product_id in holdout[row.customer_unique_id]
            for row in recommended_rows
        )
        >= baseline_hits
        > 0
    )


def test_predicted_days_increase_for_outlier_promised_lead_times(spark):
    rows = [
        (str(days), days < 20, float(days), True, math.log1p(days), 0.0, 0.0)
        for days in range(5, 45)
    ]
    rows += [
        (f"new {days}", None, None, False, days and math.log1p(days), 0.0, 0.0)
        for days in (None, 121, 200)
    ]
    schema = "order_id string, is_late boolean, delivery_days double, past boolean, "
    features_df = create_small_dataframe(
        spark, rows, schema + ", ".join(f"{name} double" for name in delivery.FEATURES)
    )
    predicted_days = dict(
        delivery.delivery_days(features_df)
        .select("order_id", "predicted_days")
        .collect()
    )
    assert (
        predicted_days["new None"]
        < predicted_days["new 121"]
        < predicted_days["new 200"]
    )


def test_features_preserve_long_and_negative_promised_lead_times(spark, tmp_path):
    shop = build_minimal_shop().order(
        "far",
        "2018-01-01 00:00:00",
        later_times=[None, None, None, "2018-07-20 00:00:00"],
    )
    shop.order(
        "past",
        "2018-01-03 00:00:00",
        later_times=[None, None, None, "2018-01-01 00:00:00"],
    )
    features_df = delivery.build_order_features(
        Catalog.over_exports(spark, shop.export(tmp_path)), date(2018, 1, 1)
    )
    assert_same_rows(
        features_df.select("order_id", "promise"),
        [("far", math.log1p(200)), ("past", -math.log1p(2))],
    )
