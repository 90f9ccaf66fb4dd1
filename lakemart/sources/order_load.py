"""Batch loading of orders by purchase interval, together with their items, payments, reviews and customers."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.packed_ids import with_packed_ids
from lakemart.functions.values import to_time
from lakemart.operators.joins import MAX_BROADCAST_KEYS, prefilter_by_batch_keys
from lakemart.session import run_concurrently
from lakemart.sources.audit import (
    BATCH_ID,
    LoadRecord,
    get_current_loads,
    record_loads,
    next_load_timestamp,
    with_load_metadata,
)
from lakemart.sources.landing import Manifest
from lakemart.sources.registry import ORDER_SOURCES, SOURCES, LoadClass
from lakemart.storage.tables import TableStore

logger = logging.getLogger(__name__)

DEPENDENT_SOURCES = [
    name for name in ORDER_SOURCES if SOURCES[name].load_class is not LoadClass.ORDERS
]
# Prefiltering before the join pays off once the source has this many times as many orders as are being loaded.
SMALL_LOAD_FACTOR = 4


class IntervalError(ValueError):
    """Raised when an interval is empty or overlaps a batch with a different start date."""


class Interval(NamedTuple):
    """A range of purchase dates from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def batch_id(self) -> str:
        return self.start.isoformat()

    def months(self) -> list[Interval]:
        """Split into calendar months. The first extends back to the start of its month; the last stops at ``end``."""
        if self.start >= self.end:
            raise IntervalError(
                f"the interval starting {self.start} must end after that day"
            )
        boundaries = [self.start.replace(day=1)]
        while boundaries[-1] < self.end:
            boundaries.append(
                min((boundaries[-1] + timedelta(days=31)).replace(day=1), self.end)
            )
        return [Interval(*pair) for pair in pairwise(boundaries)]


def assign_order_batches(
    orders: DataFrame, intervals: Sequence[Interval], *, keep_others: bool = False
) -> DataFrame:
    """Return the orders purchased in any of the intervals, with its batch ID. Unparseable timestamps never match.

    With ``keep_others``, unmatched orders are kept with a null batch ID.
    """
    when_clauses = " ".join(
        f"WHEN _day >= DATE '{interval.start}' AND _day < DATE '{interval.end}' THEN array('{interval.batch_id}')"
        for interval in intervals
    )
    # Use explode rather than a filter, which the optimizer would rewrite to parse the timestamp once per comparison.
    with_date = orders.withColumn(
        "_day", F.to_date(to_time("order_purchase_timestamp"))
    )
    batch_array = F.expr(
        f"CASE {when_clauses} END" if when_clauses else "CAST(NULL AS array<string>)"
    )
    return with_date.select(
        *orders.columns,
        (F.explode_outer if keep_others else F.explode)(batch_array).alias(BATCH_ID),
    )


def get_order_join_key(source: str) -> str:
    """Return the column used to join a source to the orders table."""
    return (
        "customer_id"
        if SOURCES[source].load_class is LoadClass.ORDER_CUSTOMER
        else "order_id"
    )


def rows_of_orders(rows: DataFrame, source: str, batch_orders: DataFrame) -> DataFrame:
    """Return the rows of a dependent source that belong to the given orders, once per matching batch."""
    join_key = get_order_join_key(source)
    batch_keys = batch_orders.select(join_key, BATCH_ID)
    joined = with_packed_ids(
        lambda children, parents: children.join(parents.distinct(), join_key),
        rows,
        batch_keys,
    )
    return joined.select(*rows.columns, BATCH_ID)


def load_order_batches(
    raw: TableStore, manifest: Manifest, intervals: Sequence[Interval]
) -> list[LoadRecord]:
    """Atomically overwrite the intervals' batches in all five order tables and return the audit records.

    Each source is read once, regardless of the number of intervals. The load is idempotent,
    and rows deleted from the source are removed, even if that leaves a batch empty.
    """
    _validate_no_overlaps(intervals, get_current_loads(raw.snapshot()))
    return _replace_batches(raw, manifest, intervals)


def backfill(
    raw: TableStore,
    manifest: Manifest,
    date_range: Interval,
    *,
    monthly: bool = True,
    force: bool = False,
    months_per_commit: int = 24,
) -> list[LoadRecord]:
    """Backfill a date range as monthly batches or as a single batch, and return the new audit records.

    Batches already loaded with the same source checksums are skipped unless ``force`` is set.
    An interrupted backfill can therefore be resumed by rerunning it, and loses at most one
    commit's worth of months.
    """
    current_loads = get_current_loads(raw.snapshot())
    intervals = date_range.months() if monthly else [date_range]
    _validate_no_overlaps(intervals, current_loads)
    loaded_table_counts = Counter(
        Interval(load.interval_start, load.interval_end)
        for load in current_loads
        if load.interval_start
        and load.source_sha256 == manifest[load.table_name].checksum
    )
    pending = [
        interval
        for interval in intervals
        if force or loaded_table_counts[interval] < len(ORDER_SOURCES)
    ]
    logger.info("backfill: %d of %d batches to load", len(pending), len(intervals))
    chunks = [
        pending[offset : offset + months_per_commit]
        for offset in range(0, len(pending), months_per_commit)
    ]
    return [load for chunk in chunks for load in _replace_batches(raw, manifest, chunk)]


def _validate_no_overlaps(
    intervals: Sequence[Interval], stored: Sequence[LoadRecord]
) -> None:
    """Reject empty or overlapping intervals. Batches are keyed by start date, so overlaps would duplicate orders."""
    if invalid := [
        interval for interval in intervals if interval.start >= interval.end
    ]:
        raise IntervalError(
            f"the interval starting {invalid[0].start} must end after that day"
        )
    replaced_starts = {interval.start for interval in intervals}
    retained_intervals = {
        Interval(load.interval_start, load.interval_end)
        for load in stored
        if load.interval_start and load.interval_start not in replaced_starts
    }
    for earlier, later in pairwise(sorted([*retained_intervals, *intervals])):
        if later.start < earlier.end:
            raise IntervalError(
                f"batch {later.batch_id} overlaps batch {earlier.batch_id}, which ends {earlier.end}"
            )


def _replace_batches(
    raw: TableStore, manifest: Manifest, intervals: Sequence[Interval]
) -> list[LoadRecord]:
    spark = raw.spark
    batch_ids = [interval.batch_id for interval in intervals]
    with raw.transaction() as txn:
        loaded_at = next_load_timestamp(txn)

        def write_batches(source: str, df: DataFrame) -> list[LoadRecord]:
            batch_col = F.col(BATCH_ID)
            counts = txn.replace_partitions(
                source,
                with_load_metadata(df, batch_col, loaded_at),
                batch_col,
                batch_ids,
            )
            checksum = manifest[source].checksum
            return [
                LoadRecord(
                    batch.batch_id,
                    source,
                    counts[batch.batch_id],
                    checksum,
                    loaded_at,
                    *batch,
                )
                for batch in intervals
            ]

        def load_dependent(source: str) -> list[LoadRecord]:
            df = manifest[source].read(spark)
            orders = txn.read("orders", batch_ids)
            if order_count <= min(
                manifest["orders"].lines / SMALL_LOAD_FACTOR, MAX_BROADCAST_KEYS
            ):
                df = prefilter_by_batch_keys(
                    df, orders, get_order_join_key(source), order_count
                )
            return write_batches(source, rows_of_orders(df, source, orders))

        loads = write_batches(
            "orders", assign_order_batches(manifest["orders"].read(spark), intervals)
        )
        order_count = sum(load.rows_loaded for load in loads)
        for source_loads in run_concurrently(
            spark, [partial(load_dependent, source) for source in DEPENDENT_SOURCES]
        ):
            loads += source_loads
        record_loads(txn, loads)
    for load in loads:
        logger.info(
            "batch %s: %d rows in %s", load.batch_id, load.rows_loaded, load.table_name
        )
    return loads
