"""Audit log and progress tracking for micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakemart.functions.times import utc_now
from lakemart.session import run_concurrently, create_small_dataframe
from lakemart.storage.tables import Snapshot, Transaction

TABLE = "batch_log"
SCHEMA = (
    "query string, query_id string, batch_id bigint, rows_in bigint, rows_valid bigint, "
    "rows_quarantined bigint, rows_new_events bigint, watermark timestamp_ntz, processed_at timestamp_ntz"
)


class MicroBatch(NamedTuple):
    """A micro-batch identifier. If the checkpoint is lost, batch IDs restart at 0 under a new query ID."""

    query: str
    query_id: str
    batch_id: int

    @classmethod
    def current(cls, query_name: str, batch_df: DataFrame, batch_id: int) -> MicroBatch:
        """Return the micro-batch that ``foreachBatch`` is processing on this thread."""
        return cls(
            query_name,
            batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            or "",
            batch_id,
        )


class Progress(NamedTuple):
    """Running totals for a query's batch log, committed with every micro-batch so that they survive failures.

    ``unbroken`` is true if a single query processed every batch in sequence, so its state covers all stored rows.
    """

    query_id: str | None = None
    batch_id: int = -1
    unbroken: bool = True
    batches: int = 0
    rows_in: int = 0
    watermark: datetime | None = None

    @classmethod
    def of(cls, snapshot: Snapshot) -> Progress:
        progress = cls(*json.loads(snapshot.notes.get("progress", "[]")))
        return progress._replace(
            watermark=progress.watermark and datetime.fromisoformat(progress.watermark)
        )

    def ends_with(self, batch: MicroBatch) -> bool:
        """Return whether ``batch`` is a replay. Only the latest batch is ever replayed."""
        return (self.query_id, self.batch_id) == (batch.query_id, batch.batch_id)

    def leads_to(self, batch: MicroBatch) -> bool:
        return (
            self.unbroken
            and self.query_id in (None, batch.query_id)
            and self.batch_id + 1 == batch.batch_id
        )


def log_batch(
    txn: Transaction,
    batch: MicroBatch,
    rows_in: int,
    rows_valid: int | None = None,
    rows_quarantined: int | None = None,
    rows_new_events: int | None = None,
    watermark: datetime | None = None,
    concurrent_writes: Sequence[Callable[[], object]] = (),
) -> None:
    """Log a batch in the same transaction as its data, running ``concurrent_writes`` in parallel with the log write.

    A replayed batch writes nothing, and the watermark never moves backwards.
    """
    previous = Progress.of(txn)
    if previous.ends_with(batch):
        return
    watermark = max(filter(None, [watermark, previous.watermark]), default=None)
    entry = (
        *batch,
        rows_in,
        rows_valid,
        rows_quarantined,
        rows_new_events,
        watermark,
        utc_now(),
    )
    run_concurrently(
        txn.spark,
        [
            *concurrent_writes,
            lambda: txn.append(
                TABLE, create_small_dataframe(txn.spark, [entry], SCHEMA)
            ),
        ],
    )
    totals = (previous.batches + 1, previous.rows_in + rows_in)
    updated = Progress(
        batch.query_id, batch.batch_id, previous.leads_to(batch), *totals, watermark
    )
    txn.notes["progress"] = json.dumps(updated, default=datetime.isoformat)


def read_batch_log(snapshot: Snapshot) -> DataFrame:
    return snapshot.read_or_empty(TABLE, SCHEMA)
