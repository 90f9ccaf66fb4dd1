"""Raw layer inventory reports, with row counts computed from the stored data rather than the audit table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero
from lakemart.operators.joins import join_aggregated
from lakemart.sources.audit import BATCH_ID, LoadRecord, read_audit
from lakemart.sources.registry import ORDER_SOURCES, REFERENCE_SOURCES, SOURCES
from lakemart.storage.tables import Snapshot

ROW_COUNT_COLUMNS = {
    "orders": "order_rows",
    "order_items": "item_rows",
    "order_payments": "payment_rows",
    "order_reviews": "review_rows",
    "customers": "customer_rows",
}


def reference_inventory(
    raw: Snapshot, refresh_loads: Sequence[LoadRecord]
) -> DataFrame:
    """Return each reference table's refresh action, row and character counts, load count and latest batch ID."""

    def get_row_lengths(table: str) -> DataFrame:
        return raw.read(table).select(
            F.lit(table).alias("table_name"),
            F.length(F.concat_ws("", *SOURCES[table].columns)).alias("chars"),
        )

    stored_counts = (
        reduce(DataFrame.unionByName, map(get_row_lengths, REFERENCE_SOURCES))
        .groupBy("table_name")
        .agg(F.count("*").alias("rows_stored"), F.sum("chars").alias("chars_stored"))
    )
    audit_summary = (
        read_audit(raw)
        .filter(F.col("table_name").isin(REFERENCE_SOURCES))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("audit_rows"),
            F.max_by("batch_id", "loaded_at").alias("batch_id"),
        )
    )
    joined = audit_summary.join(stored_counts, "table_name", "left").fillna(0)
    was_loaded = F.col("table_name").isin([load.table_name for load in refresh_loads])
    action = F.when(was_loaded, "loaded").otherwise("skipped").alias("action")
    return joined.select(
        "table_name", action, "rows_stored", "chars_stored", "audit_rows", "batch_id"
    )


def batch_inventory(raw: Snapshot) -> DataFrame:
    """Return the stored row count and load count per order batch and table, including empty batches."""
    dfs = [
        raw.read(name).selectExpr(f"{BATCH_ID} AS batch_id", f"'{name}' AS table_name")
        for name in ORDER_SOURCES
    ]
    stored_counts = (
        reduce(DataFrame.union, dfs)
        .groupBy("batch_id", "table_name")
        .agg(F.count("*").alias("rows_stored"))
    )
    audit_summary = (
        read_audit(raw)
        .filter(F.col("table_name").isin(ORDER_SOURCES))
        .groupBy("batch_id", "table_name")
        .agg(
            F.max_by("interval_end", "loaded_at").alias("interval_end"),
            F.count("*").alias("audit_rows"),
        )
    )
    return audit_summary.join(stored_counts, ["batch_id", "table_name"], "left").fillna(
        0
    )


def batch_sizes(raw: Snapshot) -> DataFrame:
    """Return one row per order batch with its row count in each of the five order tables."""
    row_counts = [
        F.sum(F.when(F.col("table_name") == table, F.col("rows_stored"))).alias(column)
        for table, column in ROW_COUNT_COLUMNS.items()
    ]
    return batch_inventory(raw).groupBy("batch_id", "interval_end").agg(*row_counts)


def order_inventory(raw: Snapshot) -> DataFrame:
    """Return each stored order's row count per dependent table within its batch, and its total comment length."""

    def count_by_key(table: str, join_key: str, *extra_aggs: Column) -> DataFrame:
        return (
            raw.read(table)
            .groupBy(join_key, BATCH_ID)
            .agg(F.count("*").alias(ROW_COUNT_COLUMNS[table]), *extra_aggs)
        )

    comment_chars = F.sum(F.length("review_comment_message")).alias("comment_chars")
    order_keys = ["order_id", BATCH_ID]
    joined = (
        join_aggregated(
            raw.read("orders"),
            count_by_key("customers", "customer_id"),
            ["customer_id", BATCH_ID],
        )
        .join(count_by_key("order_items", "order_id"), order_keys, "left")
        .join(count_by_key("order_payments", "order_id"), order_keys, "left")
        .join(
            count_by_key("order_reviews", "order_id", comment_chars), order_keys, "left"
        )
    )
    counts = [
        "item_rows",
        "payment_rows",
        "review_rows",
        "customer_rows",
        "comment_chars",
    ]
    return joined.select(
        "order_id",
        F.col(BATCH_ID).alias("batch_id"),
        "order_status",
        *[null_to_zero(name).alias(name) for name in counts],
    )
