"""Quality-gated builds that read a data directory (see ``lakemart.sources.exports``) and return DataFrames."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.keys import date_key
from lakemart.models.catalog import MODELS, Catalog
from lakemart.models.dimensions import DIM_DATE_CONTRACT
from lakemart.plans.build import (
    SKIPPED,
    ModelOutcome,
    build_models,
    check_staging,
    write_staging,
)
from lakemart.quality.assertions import find_orphan_values
from lakemart.session import run_concurrently, create_small_dataframe
from lakemart.sources.order_load import (
    DEPENDENT_SOURCES,
    Interval,
    assign_order_batches,
    rows_of_orders,
)
from lakemart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# From the shop's first month of trading to the end of its exported history.
ORDER_HISTORY = Interval(date(2016, 9, 1), date(2018, 11, 1))


def dim_date(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate, write and return the fixed-range date dimension. Out-of-range purchases are only logged."""
    catalog = Catalog.over_exports(spark, data_dir)
    dates_df = Warehouse(spark, warehouse).marts.replace(
        "dim_date", catalog["dim_date"], DIM_DATE_CONTRACT
    )
    purchase_dates = catalog["stg_orders"].select(
        date_key("purchased_at").alias("date_key")
    )
    orphan_count = (
        find_orphan_values(purchase_dates, {"date_key": dates_df.select("date_key")})
        .agg(F.sum("occurrences"))
        .first()[0]
        or 0
    )
    logger.log(
        logging.WARNING if orphan_count else logging.INFO,
        "%d orders were purchased outside the calendar",
        orphan_count,
    )
    return dates_df


def build_staging_gated(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the staging layer, register its Spark SQL views, and return one row per check.

    ``marts_allowed`` indicates whether downstream layers can be built.
    """
    catalog = Catalog.over_exports(spark, data_dir)
    target = Warehouse(spark, warehouse)
    with target.staging.transaction() as txn:
        write_staging(txn, catalog)
    target.create_views()
    report = check_staging(catalog)
    rows = [
        (
            result.check.model,
            result.check.column,
            result.check.test,
            result.failures,
            not result.failures,
            report.passed,
        )
        for result in report.results
    ]
    schema = "model string, column_name string, test string, failures bigint, passed boolean, marts_allowed boolean"
    return create_small_dataframe(spark, rows, schema)


def build_marts_gated(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    purchase_interval: Interval = ORDER_HISTORY,
) -> DataFrame:
    """Build and check all models downstream of staging for ``purchase_interval``, and return each model's status.

    Staging is written but not checked, so the report shows how far invalid data would propagate.
    """
    catalog = Catalog.over_exports(spark, data_dir)
    target = Warehouse(spark, warehouse)
    catalog["orders"] = assign_order_batches(catalog["orders"], [purchase_interval])
    # Filter reviews after staging, whose deduplication reduces skew from heavily reviewed orders before any shuffle.
    catalog["stg_order_reviews"] = catalog["stg_order_reviews"].join(
        catalog["orders"], "order_id", "left_semi"
    )
    for source in DEPENDENT_SOURCES:
        catalog[source] = rows_of_orders(catalog[source], source, catalog["orders"])
    with target.staging.transaction() as txn:
        write_staging(txn, catalog)

    def to_report_row(outcome: ModelOutcome) -> tuple:
        use_rows_written = MODELS[outcome.model].stored or outcome.status == SKIPPED
        row_count = (
            outcome.rows_written if use_rows_written else catalog[outcome.model].count()
        )
        return outcome.model, outcome.status, row_count, outcome.warned

    outcomes = build_models(catalog, target.marts).outcomes
    rows = run_concurrently(
        spark, [partial(to_report_row, outcome) for outcome in outcomes]
    )
    return create_small_dataframe(
        spark, rows, "model string, status string, row_count bigint, warned boolean"
    )
