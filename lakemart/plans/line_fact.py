"""Incremental updates to the order line fact table.

The table is partitioned by purchase month, and each update rewrites only the affected partitions.
All writes use the caller's transaction, so an interrupted run leaves the previous version intact.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.packed_ids import with_packed_ids
from lakemart.functions.times import timestamp_ntz_literal
from lakemart.models.catalog import Catalog
from lakemart.models.facts import (
    LOADED_LINE_FACT_CONTRACT,
    join_customer_version,
    purchase_month,
    collect_purchase_months,
)
from lakemart.operators.joins import prefilter_by_batch_keys
from lakemart.operators.merge import get_latest_rows, upsert_by_key
from lakemart.plans.staged_batches import StagedBatches
from lakemart.session import checkpoint_and_count
from lakemart.storage.tables import Transaction

TABLE = "fct_order_items"
KEY = "order_item_key"
# Metadata committed with the fact table, so its load state is known without a scan.
_NEWEST_LOAD = "line_fact_newest_load"
_MONTH_SOURCES = "line_fact_month_sources"


def overwrite_fact(txn: Transaction, fact_df: DataFrame) -> None:
    """Overwrite the fact table and reset its incremental load metadata."""
    txn.replace_partitioned(TABLE, fact_df, purchase_month())
    txn.notes |= {_NEWEST_LOAD: "", _MONTH_SOURCES: ""}


def merge_new_lines(txn: Transaction, catalog: Catalog) -> None:
    """Upsert the staged lines loaded after the high watermark, or all lines if the fact table is empty.

    Only the latest load of each key is used. Its rows replace all existing rows with that key.
    """
    lines = catalog["stg_order_items"]
    watermark = _get_high_watermark(txn)
    if watermark:
        lines = lines.filter(F.col("loaded_at") > timestamp_ntz_literal(watermark))
    [(new_line_count, has_multiple_loads)] = lines.agg(
        F.count("*"), F.min("loaded_at") < F.max("loaded_at")
    ).collect()
    latest_lines = (
        get_latest_rows(lines, KEY, "loaded_at") if has_multiple_loads else lines
    )
    if not watermark:
        overwrite_fact(txn, _build_fact_rows(catalog, stg_order_items=latest_lines))
    elif new_line_count:
        fact_df = _build_fact_rows(
            catalog,
            stg_order_items=latest_lines,
            **_prefilter_customer_inputs(catalog, lines, new_line_count),
        )
        incoming_df, incoming_count = checkpoint_and_count(fact_df)
        _upsert(txn, incoming_df, incoming_count)
        txn.notes[_NEWEST_LOAD] = (_max_loaded_at(incoming_df) or watermark).isoformat()


def _get_high_watermark(txn: Transaction) -> datetime | None:
    if stored_watermark := txn.notes.get(_NEWEST_LOAD):
        return datetime.fromisoformat(stored_watermark)
    return _max_loaded_at(txn.read(TABLE)) if txn.row_count(TABLE) else None


def _max_loaded_at(lines: DataFrame) -> datetime | None:
    return lines.agg(F.max("loaded_at")).first()[0]


def _prefilter_customer_inputs(
    catalog: Catalog, lines: DataFrame, max_keys: int
) -> dict[str, DataFrame]:
    """Prefilter orders, customers and customer versions for the point-in-time lookup of ``lines``."""
    orders = prefilter_by_batch_keys(catalog["stg_orders"], lines, "order_id", max_keys)
    customers = prefilter_by_batch_keys(
        catalog["stg_customers"], orders, "customer_id", max_keys
    )
    versions = prefilter_by_batch_keys(
        catalog["dim_customer"], customers, "customer_unique_id", max_keys
    )
    return {"stg_orders": orders, "stg_customers": customers, "dim_customer": versions}


def _build_fact_rows(catalog: Catalog, **inputs: DataFrame) -> DataFrame:
    fact_df = catalog.build_packed(TABLE, **inputs)
    LOADED_LINE_FACT_CONTRACT.check_columns(TABLE, fact_df)
    return fact_df


def _upsert(txn: Transaction, incoming_df: DataFrame, incoming_count: int) -> None:
    # A corrected purchase time can move a line to another month, so its old partition is rewritten too.
    matched_df = prefilter_by_batch_keys(
        txn.read(TABLE), incoming_df, KEY, incoming_count
    )
    months = collect_purchase_months(
        matched_df.select("purchased_at").union(incoming_df.select("purchased_at"))
    )
    _upsert_partitions(txn, months, incoming_df, incoming_count)


def _upsert_partitions(
    txn: Transaction, months: list[str], incoming_df: DataFrame, incoming_count: int
) -> None:
    if months:
        txn.require_columns(TABLE, incoming_df)
        merged_df = upsert_by_key(
            txn.read(TABLE, months), incoming_df, KEY, incoming_count
        )
        txn.replace_partitions(
            TABLE, merged_df, purchase_month(), months, gathered=True
        )


def repair_customer_keys(
    txn: Transaction, catalog: Catalog, months: list[str] | None = None
) -> DataFrame:
    """Set ``customer_sk`` to the version valid at purchase time in ``months`` (default: all) and return changed lines.

    The surrogate key depends on a version's start time, so late-arriving orders can change keys that later
    lines already reference. Only lines whose version is missing or had expired by purchase time are looked up.
    """
    existing_df = txn.read(TABLE, months)
    validity_ranges = catalog["dim_customer"].select(
        "customer_sk", "valid_from", "valid_to"
    )
    joined_df = with_packed_ids(
        lambda lines, versions: lines.join(versions, "customer_sk", "left"),
        existing_df,
        validity_ranges,
    )
    candidates_df, candidate_count = checkpoint_and_count(
        joined_df.filter("valid_from IS NULL OR valid_to <= purchased_at")
    )
    valid_versions = join_customer_version(
        *_prefilter_customer_inputs(catalog, candidates_df, candidate_count).values(),
        "customer_sk",
    )
    repaired_df, repaired_count = checkpoint_and_count(
        candidates_df.withColumnRenamed("customer_sk", "old_customer_sk")
        .join(valid_versions.select("order_id", "customer_sk"), "order_id", "left")
        .filter(~F.col("old_customer_sk").eqNullSafe(F.col("customer_sk")))
    )
    _upsert_partitions(
        txn,
        collect_purchase_months(repaired_df),
        repaired_df.select(*existing_df.columns),
        repaired_count,
    )
    return repaired_df.selectExpr(
        KEY,
        "order_id",
        "purchased_at",
        "old_customer_sk",
        "customer_sk AS new_customer_sk",
    )


def refresh(
    txn: Transaction, catalog: Catalog, batches: StagedBatches, *, full: bool = False
) -> None:
    """Rebuild only the months whose batches changed, producing the same result as a full refresh.

    Those months are built from their own staging partitions, which drops deleted lines without reading the rest of
    the fact table. Customer keys are repaired only in later months, if any exist (after a reload or backfill).
    """
    fingerprints = batches.sources_by_month()
    previous_fingerprints: Mapping[str, str] = (
        {} if full else json.loads(txn.notes.get(_MONTH_SOURCES) or "{}")
    )
    changed_months = sorted(
        {month for month, _ in fingerprints.items() ^ previous_fingerprints.items()}
    )
    if not previous_fingerprints or not fingerprints:
        overwrite_fact(txn, _build_fact_rows(catalog))
    elif changed_months:
        staged, customer_count = batches.read(changed_months)
        versions = prefilter_by_batch_keys(
            catalog["dim_customer"],
            staged["stg_customers"],
            "customer_unique_id",
            customer_count,
        )
        fact_df = _build_fact_rows(catalog, **staged, dim_customer=versions).filter(
            purchase_month().isin(changed_months)
        )
        txn.replace_partitions(TABLE, fact_df, purchase_month(), changed_months)
        if later_months := [
            month
            for month in txn.partitions(TABLE)
            if month > changed_months[0] and month not in changed_months
        ]:
            repair_customer_keys(txn, catalog, later_months)
    txn.notes |= {_NEWEST_LOAD: "", _MONTH_SOURCES: json.dumps(fingerprints)}
