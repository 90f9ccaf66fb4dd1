"""Reports of data quality violations, computed from a data directory (see ``lakemart.sources.exports``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.models.catalog import Catalog, line_fact_catalog, sales_catalog
from lakemart.quality import assertions, rules


def _union_model_findings(**findings: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.select(F.lit(model).alias("model"), "*") for model, df in findings.items()],
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw reviews, the staging models and the line fact."""
    catalog = line_fact_catalog(spark, data_dir)
    return _union_model_findings(
        src_order_reviews=assertions.find_duplicate_values(
            catalog["order_reviews"], "review_id", "order_id"
        ),
        stg_orders=assertions.find_duplicate_values(catalog["stg_orders"], "order_id"),
        stg_customers=assertions.find_duplicate_values(
            catalog["stg_customers"], "customer_id"
        ),
        stg_order_items=assertions.find_duplicate_values(
            catalog["stg_order_items"], "order_item_key"
        ),
        stg_order_reviews=assertions.find_duplicate_values(
            catalog["stg_order_reviews"], "order_id"
        ),
        fct_order_items=assertions.find_duplicate_values(
            catalog["fct_order_items"], "order_item_key"
        ),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required columns of the staging models and the line fact."""
    catalog = line_fact_catalog(spark, data_dir)
    dimension_keys = ("purchase_date_key", "product_key", "seller_key", "customer_sk")
    return _union_model_findings(
        stg_orders=assertions.find_null_values(
            catalog["stg_orders"], "order_id", "purchased_at"
        ),
        stg_customers=assertions.find_null_values(
            catalog["stg_customers"], "customer_id", "customer_unique_id"
        ),
        stg_order_items=assertions.find_null_values(
            catalog["stg_order_items"], "order_item_key", "item_price"
        ),
        fct_order_items=assertions.find_null_values(
            catalog["fct_order_items"], "order_item_key", *dimension_keys
        ),
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses and review scores that are not among the accepted values."""
    catalog = Catalog.over_exports(spark, data_dir)
    return _union_model_findings(
        stg_orders=assertions.find_unaccepted_values(
            catalog["stg_orders"], "order_status", rules.ORDER_STATUSES
        ),
        stg_order_reviews=assertions.find_unaccepted_values(
            catalog["stg_order_reviews"], "review_score", rules.REVIEW_SCORES
        ),
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the staged order lines and the fact tables."""
    catalog = line_fact_catalog(spark, data_dir)
    date_keys = {"purchase_date_key": catalog["dim_date"].select("date_key")}
    dimension_keys = {
        "product_key": catalog["dim_product"].select("product_key"),
        "seller_key": catalog["dim_seller"].select("seller_key"),
        "customer_sk": catalog["dim_customer"].select("customer_sk"),
    }
    return _union_model_findings(
        stg_order_items=assertions.find_orphan_values(
            catalog["stg_order_items"],
            {"order_id": catalog["stg_orders"].select("order_id")},
        ),
        fct_orders=assertions.find_orphan_values(catalog["fct_orders"], date_keys),
        fct_order_items=assertions.find_orphan_values(
            catalog["fct_order_items"], date_keys | dimension_keys
        ),
    ).withColumnRenamed("occurrences", "orphan_rows")


def check_row_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model with a row condition, count the rows where it is false and where it is null."""
    catalog = sales_catalog(spark, data_dir).computed_once("mart_category_monthly")
    return _union_model_findings(
        **{
            model: assertions.summarize_condition(catalog[model], sql)
            for model, sql in rules.ROW_CONDITIONS.items()
        }
    )


def check_fact_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line fact's row count and price total with the raw order lines."""
    catalog = line_fact_catalog(spark, data_dir)
    return rules.fact_reconciliation(catalog["order_items"], catalog["fct_order_items"])


def check_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each month's category shares sum to 1."""
    return rules.monthly_share_totals(
        sales_catalog(spark, data_dir)["mart_category_share_monthly"]
    )


def check_point_in_time_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact lines where the customer version's address differs from the order's address."""
    catalog = line_fact_catalog(spark, data_dir).computed_once("fct_order_items")
    return rules.find_address_mismatch_lines(
        catalog["fct_order_items"],
        catalog["stg_orders"],
        catalog["stg_customers"],
        catalog["dim_customer"],
    )


def check_payment_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders whose payments differ from items plus freight, with a warning status above 1%."""
    return rules.payment_mismatch_rate(
        Catalog.over_exports(spark, data_dir)["fct_orders"]
    )
