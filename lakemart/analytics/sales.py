"""Sales reports: seller concentration, price band mix, rollups and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import (
    TOTAL_TYPE,
    sum_money,
    null_to_zero,
    rounded_rate,
    rounded_share,
)
from lakemart.models.catalog import Catalog
from lakemart.models.facts import is_sale
from lakemart.models.marts import (
    order_subtotals,
    price_band,
    seller_ranking,
    seller_scorecards,
    with_category,
)
from lakemart.operators.ordered import running_sum, with_running_aggregates
from lakemart.operators.ranking import ntile_from_position
from lakemart.session import checkpoint


def aggregate_sales_by_order_category(models: Catalog) -> DataFrame:
    """Aggregate sold order lines by order and category, excluding unknown products."""
    lines = with_category(models["fct_order_items"], models["dim_product"])
    return order_subtotals(
        lines, models["fct_orders"].filter(is_sale()), "category_name"
    )


def seller_concentration(models: Catalog) -> DataFrame:
    """Rank sellers by descending gross merchandise value (GMV) and compute their cumulative share of the total."""
    inputs = [
        models[name]
        for name in ("fct_order_items", "fct_orders", "dim_product", "dim_seller")
    ]
    running_count = running_sum(F.lit(1))
    running_gmv = running_sum("gmv")
    ranked = with_running_aggregates(
        seller_scorecards(*inputs).select("seller_id", "gmv"),
        keys=[],
        order=seller_ranking(),
        before={"sellers_ahead": running_count, "gmv_ahead": running_gmv},
        overall={"all_sellers": running_count, "all_gmv": running_gmv},
    )
    position = F.col("sellers_ahead") + 1
    cumulative_gmv = (F.col("gmv_ahead") + null_to_zero("gmv")).cast(TOTAL_TYPE)
    return ranked.select(
        "seller_id",
        position.alias("position"),
        "gmv",
        ntile_from_position(F.col("sellers_ahead"), F.col("all_sellers"), 4).alias(
            "gmv_quartile"
        ),
        cumulative_gmv.alias("cumulative_gmv"),
        rounded_share(cumulative_gmv, F.col("all_gmv").cast(TOTAL_TYPE)).alias(
            "cumulative_gmv_share"
        ),
        rounded_rate(position, F.col("all_sellers")).alias("seller_share"),
    )


def price_band_shares(models: Catalog) -> DataFrame:
    """Compute each price band's share of units sold and of GMV."""
    lines = models["fct_order_items"].join(
        models["dim_product"], "product_key", "left_semi"
    )
    bands = (
        order_subtotals(lines, models["fct_orders"].filter(is_sale()), price_band())
        .groupBy("price_band")
        .agg(
            F.sum("lines").alias("units_sold"),
            F.count("*").alias("orders"),
            sum_money("lines_price").alias("gmv"),
        )
    )
    # There are at most five bands, so it is safe to collect them into one row with the grand totals.
    with_totals = bands.agg(
        F.collect_list(F.struct("*")).alias("bands"),
        F.sum("units_sold").alias("all_units"),
        F.sum("gmv").alias("all_gmv"),
    ).select(F.inline("bands"), "all_units", "all_gmv")
    return with_totals.select(
        *bands.columns,
        rounded_rate(F.col("units_sold"), F.col("all_units")).alias("unit_share"),
        rounded_share(F.col("gmv"), F.col("all_gmv")).alias("gmv_share"),
    )


def sales_rollup(models: Catalog) -> DataFrame:
    """Roll up sales by year, quarter and category, with exact distinct counts of orders, buyers and sellers.

    Each id is shuffled once with its set of (year, quarter, category) cells, then counted once per rollup group.
    """
    known_sellers = models["dim_seller"].select(
        "seller_key", F.col("seller_key").alias("known_seller")
    )
    lines = with_category(models["fct_order_items"], models["dim_product"]).join(
        known_sellers, "seller_key", "left"
    )
    dates = models["dim_date"].withColumnRenamed("date_key", "purchase_date_key")
    subtotals = order_subtotals(
        lines, models["fct_orders"].filter(is_sale()), "category_name", "known_seller"
    )
    rollup_columns = ["year", "quarter", "category_name"]
    id_columns = {
        "orders": "order_id",
        "buyers": "customer_unique_id",
        "sellers": "known_seller",
    }
    id_structs = [
        F.struct(F.lit(kind).alias("kind"), F.col(name).alias("id"))
        for kind, name in id_columns.items()
    ]
    df = subtotals.join(dates, "purchase_date_key").select(
        "*", F.struct(*rollup_columns).alias("cell")
    )
    df = df.select("*", F.inline(F.array(*id_structs, F.lit(None))))

    # Rows with a null kind hold the additive measures, which are summed per cell.
    measures = {
        "units_sold": F.col("lines"),
        "gmv": F.col("lines_price"),
        "weekend_gmv": F.when(F.col("is_weekend"), F.col("lines_price")),
    }
    sums = [
        F.sum(F.when(F.isnull("kind"), measure)).alias(name)
        for name, measure in measures.items()
    ]
    df = df.groupBy("kind", "id", F.when(F.isnull("kind"), F.col("cell")))
    df = df.agg(F.collect_set("cell").alias("cells"), *sums)

    def build_rollup_keys(cell: Column) -> Column:
        def build_key(depth: int, level: str) -> Column:
            key_fields = [
                F.when(F.lit(name in rollup_columns[:depth]), cell[name]).alias(name)
                for name in rollup_columns
            ]
            return F.struct(F.lit(level).alias("level"), *key_fields)

        return F.array(
            *[
                build_key(depth, level)
                for depth, level in enumerate(["total", "year", "quarter", "category"])
            ]
        )

    df = df.select(
        "*",
        F.inline(F.array_distinct(F.flatten(F.transform("cells", build_rollup_keys)))),
    )
    return df.groupBy("level", *rollup_columns).agg(
        F.sum("units_sold").alias("units_sold"),
        *[sum_money(name).alias(name) for name in ("gmv", "weekend_gmv")],
        *[
            F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(kind)
            for kind in id_columns
        ],
    )


def category_pairs(models: Catalog) -> DataFrame:
    """Find category pairs bought in the same order and compute their lift.

    To avoid a self-join, each order is reduced to its set of categories, identical sets are
    counted, and only the distinct sets are exploded into pairs. The work after the first shuffle
    therefore depends on the number of categories and not on the number of orders or lines.
    """
    baskets = checkpoint(
        aggregate_sales_by_order_category(models)
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("category_name")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("orders"))
    )
    # Each category is also paired with itself to count the orders that contain it.
    exploded_baskets = baskets.select(
        "orders", "basket", F.posexplode("basket").alias("place", "category_a")
    )
    paired_categories = F.slice("basket", F.col("place") + 1, F.size("basket"))
    pair_counts = (
        exploded_baskets.select(
            "orders", "category_a", F.explode(paired_categories).alias("category_b")
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("orders").alias("orders_both"))
    )
    is_cross_category = F.col("category_a") != F.col("category_b")
    category_orders = F.max(F.when(~is_cross_category, F.col("orders_both")))
    total_orders = baskets.agg(F.sum("orders")).scalar()
    return (
        pair_counts.withColumns(
            {
                f"orders_{side}": category_orders.over(
                    Window.partitionBy(f"category_{side}")
                )
                for side in "ab"
            }
        )
        .filter(is_cross_category)
        .withColumn(
            "lift",
            F.col("orders_both").cast("double")
            * total_orders
            / F.col("orders_a")
            / F.col("orders_b"),
        )
    )
