"""Recommend products based on each customer's category affinity.

Most customers buy only once or twice, which is too sparse for item-to-item methods, but they do
buy from the same categories again. The probability of a product being bought next is modelled as

    (customer's purchases in the category + prior * category's global share)
    / (customer's total purchases + prior) * product's share of its category

so customers with little history fall back to the best sellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero
from lakemart.functions.values import blank_to_null
from lakemart.models.catalog import Catalog
from lakemart.models.facts import is_sale
from lakemart.models.intermediate import orders_with_buyer
from lakemart.models.staging import UNKNOWN_CATEGORY
from lakemart.operators.ordered import running_sum, with_running_aggregates
from lakemart.session import checkpoint

CUSTOMER_KEY = "customer_unique_id"
NUM_RECOMMENDATIONS = 5
# Pseudo-count for smoothing: global popularity has the same weight as this many of a customer's purchases.
PRIOR_PURCHASES = 6.0
_RANKS_PER_TASK = 10_000


def build_purchase_history(catalog: Catalog) -> DataFrame:
    """Return the customer, product, untranslated category and timestamp for each purchase of a known product."""
    orders = orders_with_buyer(
        catalog["stg_orders"].filter(is_sale()), catalog["stg_customers"]
    ).dropna(subset=[CUSTOMER_KEY])
    category = F.coalesce(
        F.lower(blank_to_null("product_category_name")), F.lit(UNKNOWN_CATEGORY)
    )
    products = catalog["products"].select("product_id", category.alias("category"))
    order_lines = (
        catalog["order_items"].join(orders, "order_id").join(products, "product_id")
    )
    return order_lines.select(CUSTOMER_KEY, "product_id", "category", "purchased_at")


def recommend(
    purchases: DataFrame,
    top_k: int = NUM_RECOMMENDATIONS,
    prior: float = PRIOR_PURCHASES,
) -> DataFrame:
    """Return the ``top_k`` products each customer has not yet bought, with ``rank`` and ``score``.

    The result is exact without scoring every customer-product pair. Within a category, and across
    all categories a customer has never bought from, products rank by popularity alone. Each ranking
    therefore only needs to supply ``top_k`` candidates plus the number the customer already bought from it.
    """
    purchased = checkpoint(
        purchases.select(CUSTOMER_KEY, "product_id", "category").distinct()
    )
    # Rank each product both within its category and globally. The global ranking is keyed by the empty string.
    ranking_keys = F.explode(F.array("category", F.lit(""))).alias("chart")
    popularity = (
        purchased.groupBy("product_id", "category")
        .agg(F.count("*").alias("buyers"))
        .select("*", ranking_keys)
    )
    ranked_products = with_running_aggregates(
        popularity,
        keys=["chart"],
        order=[F.desc("buyers"), "product_id"],
        before={"place": running_sum(F.lit(1))},
        overall={"chart_buyers": running_sum("buyers")},
    )
    purchase_counts = (
        purchased.select(CUSTOMER_KEY, ranking_keys)
        .groupBy(CUSTOMER_KEY, "chart")
        .agg(F.count("*").alias("bought"))
    )
    candidates = (
        _explode_candidate_ranks(purchase_counts, top_k)
        .join(ranked_products, ["chart", "place"])
        .join(purchased, [CUSTOMER_KEY, "product_id"], "left_anti")
    )
    category_affinity = F.when(
        F.col("chart") != "", F.col("bought") / F.col("chart_buyers")
    )
    global_affinity = prior / purchased.agg(F.count("*")).scalar()
    scored = (
        candidates.groupBy(CUSTOMER_KEY, "product_id", "buyers")
        .agg(null_to_zero(F.max(category_affinity)).alias("own_taste"))
        .withColumn("weight", F.col("buyers") * (F.col("own_taste") + global_affinity))
    )
    rank = F.row_number().over(
        Window.partitionBy(CUSTOMER_KEY).orderBy(F.desc("weight"), "product_id")
    )
    top_products = scored.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return top_products.join(
        purchase_counts.filter(F.col("chart") == ""), CUSTOMER_KEY
    ).select(
        CUSTOMER_KEY,
        "rank",
        "product_id",
        (F.col("weight") / (F.col("bought") + prior)).alias("score"),
    )


def _explode_candidate_ranks(purchase_counts: DataFrame, top_k: int) -> DataFrame:
    """Explode to one row per candidate rank, repartitioning in chunks first to avoid skew from bulk buyers."""
    max_rank = F.col("bought") + top_k - 1
    chunks = purchase_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_TASK)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_TASK - 1, max_rank))
    return (
        chunks.repartition(CUSTOMER_KEY, "first")
        .withColumn("place", F.explode(ranks))
        .drop("first")
    )
