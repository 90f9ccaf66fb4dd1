"""Reconcile the raw layer against a newer source export to identify batches that need reloading."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import join_aggregated
from lakemart.session import checkpoint
from lakemart.sources.audit import BATCH_ID, get_current_loads
from lakemart.sources.landing import Manifest
from lakemart.sources.order_load import (
    DEPENDENT_SOURCES,
    Interval,
    get_order_join_key,
    assign_order_batches,
)
from lakemart.sources.registry import SOURCES
from lakemart.storage.tables import Snapshot

logger = logging.getLogger(__name__)


def reconcile(raw_snapshot: Snapshot, manifest: Manifest) -> DataFrame:
    """Count rows that differ between the landed sources and the raw layer, per order table, batch and key.

    A source row is expected in every stored batch that a fresh load would assign it to. The ``finding`` is
    ``no_batch`` for unassigned rows, ``missing`` for rows expected but not stored, and ``surplus`` for the reverse.
    Rows are compared on all raw columns, including duplicates, so a changed row is both missing and surplus.
    """
    order_loads = (
        load for load in get_current_loads(raw_snapshot) if load.table_name == "orders"
    )
    intervals = sorted(
        Interval(load.interval_start, load.interval_end) for load in order_loads
    )
    expected = {
        "orders": checkpoint(
            assign_order_batches(
                manifest["orders"].read(raw_snapshot.spark), intervals, keep_others=True
            )
        )
    }
    for source in DEPENDENT_SOURCES:
        batch_keys_df = (
            expected["orders"]
            .select(get_order_join_key(source), BATCH_ID)
            .dropna()
            .distinct()
        )
        expected[source] = join_aggregated(
            manifest[source].read(raw_snapshot.spark),
            batch_keys_df,
            get_order_join_key(source),
        )
    return reduce(
        DataFrame.union,
        [
            _find_discrepancies(source, df, raw_snapshot.read(source))
            for source, df in expected.items()
        ],
    )


def _find_discrepancies(
    source: str, expected_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    columns = [BATCH_ID, *SOURCES[source].columns]
    signed_df = expected_df.select(*columns, F.lit(1).alias("sign")).union(
        stored_df.select(*columns, F.lit(-1))
    )
    unmatched_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("lacking"))
        .filter("lacking != 0")
    )
    finding = (
        F.when(F.isnull(BATCH_ID), "no_batch")
        .when(F.col("lacking") > 0, "missing")
        .otherwise("surplus")
    )
    return unmatched_df.groupBy(
        F.lit(source).alias("table_name"),
        F.col(BATCH_ID).alias("batch_id"),
        F.col(get_order_join_key(source)).alias("row_key"),
        finding.alias("finding"),
    ).agg(F.sum(F.abs("lacking")).alias("row_count"))


def batches_to_reload(findings_df: DataFrame) -> list[str]:
    """Return the IDs of batches with discrepancies. Reloading them resolves all but the ``no_batch`` findings."""
    batch_ids = sorted(
        batch_id
        for (batch_id,) in findings_df.select("batch_id").dropna().distinct().collect()
    )
    logger.info("batches to reload: %s", batch_ids)
    return batch_ids
