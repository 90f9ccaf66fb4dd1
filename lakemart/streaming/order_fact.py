"""Update the order fact table from events, for orders that were still in progress when they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.models.facts import (
    delivery_metrics,
    purchase_month,
    collect_purchase_months,
)
from lakemart.operators.joins import prefilter_by_batch_keys
from lakemart.operators.keyed import BucketedLookupTable
from lakemart.operators.merge import upsert_by_key
from lakemart.session import checkpoint, checkpoint_and_count
from lakemart.storage.tables import Table, TableStore, Transaction
from lakemart.streaming.event_sink import News
from lakemart.streaming.messages import PURCHASE, STAGES
from lakemart.streaming.order_state import aggregate_order_updates

TABLE = "fct_orders"
# Maps each fact table timestamp column that events can fill to its order state column.
LATER_TIMES = {
    stage.order_column: stage.state_column
    for stage in STAGES
    if stage.event_type != PURCHASE
}


class OrderFactUpdater:
    """Event sink callback that fills each null milestone in the ``marts`` order fact with its first-arriving timestamp.

    Delivery metrics are recomputed, and only purchase month partitions with a changed order are rewritten. Existing
    timestamps are never overwritten and unknown orders are ignored, so reprocessing a micro-batch is idempotent.

    A full scan is only needed to build the lookup of incomplete orders: on the first micro-batch, and after another
    job modifies the table. That lookup determines which partitions a micro-batch has to read.
    """

    def __init__(self, marts: TableStore):
        self._marts = marts
        self._fact_as_left: Table | None = None
        self._unfinished: BucketedLookupTable | None = None

    def __call__(self, _: Transaction, batch: News) -> None:
        updates = aggregate_order_updates(
            batch.events.filter(F.col("event_type") != PURCHASE)
        )
        timestamps = F.struct(*LATER_TIMES.values()).alias("reported")
        updates, num_orders = checkpoint_and_count(
            updates.select("order_id", timestamps)
        )
        with self._marts.transaction() as txn:
            if self._fact_as_left is None or txn.tables[TABLE] != self._fact_as_left:
                incomplete_orders = txn.read(TABLE).filter(
                    " OR ".join(f"{name} IS NULL" for name in LATER_TIMES)
                )
                self._unfinished = BucketedLookupTable(
                    incomplete_orders.select("order_id", "purchased_at"), "order_id"
                )
            if months := collect_purchase_months(
                self._unfinished.rows_for(updates, num_orders)
            ):
                _fill_missing_milestones(txn, months, updates, num_orders)
        self._fact_as_left = txn.tables[TABLE]


def _fill_missing_milestones(
    txn: Transaction, months: list[str], updates: DataFrame, num_orders: int
) -> None:
    """Fill null milestones from ``updates`` (``num_orders`` rows). All affected orders were purchased in ``months``."""
    is_partitioned = txn.partitions(TABLE).keys() >= set(months)
    existing = txn.read(TABLE, months if is_partitioned else None)
    timestamps = {
        name: F.coalesce(name, F.col("reported")[milestone])
        for name, milestone in LATER_TIMES.items()
    }
    matched = prefilter_by_batch_keys(existing, updates, "order_id", num_orders).join(
        updates, "order_id"
    )
    changed_orders = matched.filter(
        F.array(*timestamps) != F.array(*timestamps.values())
    ).withColumns(timestamps)
    changed_orders = checkpoint(
        changed_orders.withColumns(delivery_metrics()).select(*existing.columns)
    )
    if not (changed_months := collect_purchase_months(changed_orders)):
        return
    if is_partitioned:
        merged = upsert_by_key(
            txn.read(TABLE, changed_months), changed_orders, "order_id"
        )
        txn.replace_partitions(TABLE, merged, purchase_month(), changed_months)
    else:
        # A build writes the fact table unpartitioned, so the first update afterwards partitions it by month.
        txn.replace_partitioned(
            TABLE, upsert_by_key(existing, changed_orders, "order_id"), purchase_month()
        )
