"""Reporting marts for categories, prices, sellers and delivery.

``lines`` is the order line fact table or the output of ``facts.with_dimension_keys``. Lines are always
aggregated per order before joining ``fct_orders``. This lets order-level measures count each order once
without a distinct aggregation, and reduces a bulk order to a few rows before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import (
    assign_band,
    exact_mean,
    exact_rate,
    rounded_mean,
    sum_money,
    null_to_zero,
    rounded_share,
)
from lakemart.functions.packed_ids import unpack_ids
from lakemart.functions.times import SECONDS_PER_DAY
from lakemart.models.facts import delivery_delay_days, delivery_seconds, is_sale
from lakemart.operators.ranking import with_global_ntile

# Price band -> exclusive upper bound. Higher and null prices fall in the top band.
PRICE_BANDS = {"1: <25": 25, "2: 25-49": 50, "3: 50-99": 100, "4: 100-249": 250}
TOP_PRICE_BAND = "5: 250+"
# Delivery bucket -> maximum delay in days, inclusive. Anything else falls in the last bucket.
DELIVERY_BUCKETS = {
    "1: 7+ days early": -7,
    "2: early or on time": 0,
    "3: 1-3 days late": 3,
    "4: 4-7 days late": 7,
}
LAST_DELIVERY_BUCKET = "5: 8+ days late"
LOW_REVIEW_SCORE = 2


def price_band() -> Column:
    """Return the price band of an order line."""
    return assign_band("item_price", PRICE_BANDS, TOP_PRICE_BAND).alias("price_band")


def with_category(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``category_name``, dropping lines with no matching product."""
    return lines.join(dim_product.select("product_key", "category_name"), "product_key")


def _aggregate_lines(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    return lines.groupBy("order_id", *group_cols).agg(
        F.count("*").alias("lines"),
        F.count("item_price").alias("priced_lines"),
        F.sum("item_price").alias("lines_price"),
        F.sum("freight_value").alias("lines_freight"),
    )


def order_subtotals(
    lines: DataFrame, fct_orders: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate lines by order and ``group_cols``, then join the order's columns."""
    return _aggregate_lines(lines, *group_cols).join(fct_orders, "order_id")


def sales_subtotals(
    lines: DataFrame, fct_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Aggregate lines by order, seller, category and price band, and join the order's outcome columns.

    This is the shared input of all line-based marts. Unknown products have a null category.
    ``category_order`` is 1 on one row per order and category and 0 on the rest; ``band_order`` does the same
    per category and price band, and ``seller_order`` per seller.
    """
    categorised = lines.join(
        dim_product.select("product_key", "category_name"), "product_key", "left"
    )
    subtotals = _aggregate_lines(
        categorised, "seller_key", "category_name", price_band()
    )
    grains = {
        "category": ["category_name"],
        "band": ["category_name", "price_band"],
        "seller": ["seller_key"],
    }
    windows = {
        name: Window.partitionBy("order_id", *grain).orderBy("price_band")
        for name, grain in grains.items()
    }
    flags = {
        f"{name}_order": (F.row_number().over(window) == 1).cast("int")
        for name, window in windows.items()
    }
    outcome_cols = [
        "purchase_date_key",
        "order_status",
        "is_late",
        "review_score",
        delivery_seconds().alias("seconds"),
    ]
    # Repartition by order so that the windows and the join share one shuffle.
    flagged = subtotals.repartition("order_id").withColumns(flags)
    return flagged.join(fct_orders.select("order_id", *outcome_cols), "order_id").drop(
        "order_id"
    )


def _if_sold(col_name: str) -> Column:
    return F.when(is_sale(), F.col(col_name))


def _order_outcome_aggregates(weight_col: str) -> list[Column]:
    """Return order outcome aggregates, weighting each row by the order count in ``weight_col``."""
    return [
        exact_rate("is_late", weight_col).alias("late_delivery_rate"),
        exact_mean("review_score", weight_col).alias("avg_review_score"),
        exact_rate(F.col("order_status").eqNullSafe("canceled"), weight_col).alias(
            "cancel_rate"
        ),
    ]


def mart_category_monthly(
    lines: DataFrame, fct_orders: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compute sales, delivery, review and cancellation metrics per purchase month and category.

    Units, GMV and freight include only sold lines; the other metrics include all lines.
    """
    months = dim_date.select(
        F.col("date_key").alias("purchase_date_key"), "month_start"
    )
    subtotals = sales_subtotals(lines, fct_orders, dim_product).dropna(
        subset=["category_name"]
    )
    return (
        subtotals.join(months, "purchase_date_key")
        .groupBy("month_start", "category_name")
        .agg(
            F.sum("category_order").alias("orders"),
            null_to_zero(F.sum(_if_sold("lines"))).alias("units_sold"),
            sum_money(_if_sold("lines_price")).alias("gmv"),
            sum_money(_if_sold("lines_freight")).alias("freight_revenue"),
            rounded_mean(sum_money("lines_price"), F.sum("priced_lines")).alias(
                "avg_item_price"
            ),
            *_order_outcome_aggregates("category_order"),
        )
    )


def mart_category_share_monthly(category_monthly: DataFrame) -> DataFrame:
    """Compute each category's monthly GMV share, rank and growth.

    Growth is relative to the category's most recent earlier month with sales, which need not be the
    previous calendar month. The windows run over one row per month and category.
    """
    month_window = Window.partitionBy("month_start")
    gmv = F.col("gmv")
    prior_gmv = F.lag("gmv").over(
        Window.partitionBy("category_name").orderBy("month_start")
    )
    return category_monthly.filter(gmv.isNotNull()).select(
        "month_start",
        "category_name",
        gmv,
        "units_sold",
        "orders",
        rounded_share(gmv, F.sum(gmv).over(month_window)).alias("gmv_share"),
        F.rank().over(month_window.orderBy(gmv.desc())).cast("long").alias("gmv_rank"),
        prior_gmv.alias("prior_month_gmv"),
        rounded_share(gmv - prior_gmv, prior_gmv).alias("gmv_mom_growth"),
    )


def mart_category_price_bands(
    lines: DataFrame, fct_orders: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Aggregate sold lines by category and price band, weighting review score and late rate by line count."""
    subtotals = (
        sales_subtotals(lines, fct_orders, dim_product)
        .dropna(subset=["category_name"])
        .filter(is_sale())
    )
    return subtotals.groupBy("category_name", "price_band").agg(
        F.sum("lines").alias("units_sold"),
        F.sum("band_order").alias("orders"),
        sum_money("lines_price").alias("gmv"),
        rounded_mean(sum_money("lines_price"), F.sum("priced_lines")).alias(
            "avg_item_price"
        ),
        exact_mean("review_score", weight="lines").alias("avg_review_score"),
        exact_rate("is_late", weight="lines").alias("late_delivery_rate"),
    )


def seller_scorecards(
    lines: DataFrame,
    fct_orders: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Compute volume and service metrics for each known seller with at least one line for a known product.

    Units, GMV and categories include only known products; order metrics include all the seller's orders.
    """
    weight = F.col("seller_order")
    is_known_product_sale = is_sale() & F.col("category_name").isNotNull()
    seconds = F.when(weight == 1, F.col("seconds"))
    scorecards = (
        sales_subtotals(lines, fct_orders, dim_product)
        .dropna(subset=["seller_key"])
        .groupBy("seller_key")
        .agg(
            F.sum(weight).alias("orders"),
            null_to_zero(F.sum(F.when(is_known_product_sale, F.col("lines")))).alias(
                "units_sold"
            ),
            sum_money(F.when(is_known_product_sale, F.col("lines_price"))).alias("gmv"),
            F.size(F.collect_set("category_name"))
            .cast("long")
            .alias("categories_sold"),
            rounded_mean(F.sum(seconds), F.count(seconds) * SECONDS_PER_DAY).alias(
                "avg_delivery_days"
            ),
            *_order_outcome_aggregates("seller_order"),
        )
    )
    sellers = dim_seller.select(
        "seller_key", "seller_id", F.col("state").alias("seller_state")
    )
    return sellers.join(
        scorecards.filter(F.col("categories_sold") > 0), "seller_key"
    ).drop("seller_key")


def seller_ranking() -> list[Column]:
    """Return the seller sort order: GMV descending, then seller ID so that quartiles are deterministic."""
    return [F.desc_nulls_last("gmv"), F.asc("seller_id")]


def mart_seller_performance(
    lines: DataFrame,
    fct_orders: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Return the seller scorecards with each seller's GMV quartile (1 is the highest)."""
    # Unpack IDs first so that ties are broken on the seller ID string.
    scorecards = unpack_ids(
        seller_scorecards(lines, fct_orders, dim_product, dim_seller)
    )
    return with_global_ntile(scorecards, "gmv_quartile", seller_ranking(), 4)


def mart_delivery_review_impact(fct_orders: DataFrame) -> DataFrame:
    """Aggregate review scores of delivered, reviewed orders by delay against the estimated delivery date."""
    bucket = assign_band(
        delivery_delay_days(), DELIVERY_BUCKETS, LAST_DELIVERY_BUCKET, inclusive=True
    )
    return (
        fct_orders.filter(
            F.col("delivered_to_customer_at").isNotNull()
            & F.col("review_score").isNotNull()
        )
        .groupBy(bucket.alias("delivery_bucket"))
        .agg(
            F.count("*").alias("orders"),
            exact_mean("review_score").alias("avg_review_score"),
            exact_rate(F.col("review_score") <= LOW_REVIEW_SCORE).alias(
                "low_review_rate"
            ),
        )
    )
