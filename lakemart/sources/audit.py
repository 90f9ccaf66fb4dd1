"""The load audit table and the metadata columns that link each raw row to its load."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.times import timestamp_ntz_literal, utc_now
from lakemart.session import create_small_dataframe
from lakemart.storage.tables import Snapshot, Transaction

BATCH_ID = "_batch_id"
LOADED_AT = "_loaded_at"
AUDIT_TABLE = "load_audit"
AUDIT_SCHEMA = (
    "batch_id string, table_name string, rows_loaded bigint, source_sha256 string, "
    "loaded_at timestamp_ntz, interval_start date, interval_end date"
)


class LoadRecord(NamedTuple):
    """A row of the audit table. Reference table loads have no interval."""

    batch_id: str
    table_name: str
    rows_loaded: int
    source_sha256: str
    loaded_at: datetime
    interval_start: date | None = None
    interval_end: date | None = None


def next_load_timestamp(txn: Transaction) -> datetime:
    """Return the current time as this load's timestamp, kept strictly increasing even if the clock moves back.

    The incremental order item fact table only picks up rows with a later timestamp than those it already has.
    """
    loaded_at = utc_now()
    if previous := txn.notes.get("last_loaded_at"):
        loaded_at = max(
            loaded_at, datetime.fromisoformat(previous) + timedelta(microseconds=1)
        )
    txn.notes["last_loaded_at"] = loaded_at.isoformat()
    return loaded_at


def with_load_metadata(
    rows: DataFrame, batch_id: Column | str, loaded_at: datetime
) -> DataFrame:
    """Add the batch ID and load timestamp columns to source rows."""
    return rows.withColumns(
        {BATCH_ID: F.lit(batch_id), LOADED_AT: timestamp_ntz_literal(loaded_at)}
    )


def record_loads(txn: Transaction, loads: Iterable[LoadRecord]) -> None:
    """Append audit records in the same transaction that writes the loaded rows."""
    txn.append(
        AUDIT_TABLE, create_small_dataframe(txn.spark, loads, AUDIT_SCHEMA).coalesce(1)
    )


def read_audit(raw: Snapshot) -> DataFrame:
    """Read the full load history from the audit table."""
    return raw.read_or_empty(AUDIT_TABLE, AUDIT_SCHEMA)


def get_current_loads(raw: Snapshot) -> list[LoadRecord]:
    """Return the currently stored loads: the latest per reference table, and per order table and batch."""
    if AUDIT_TABLE not in raw.tables:
        return []
    # The audit table grows with the number of loads, not with data volume, so one task is enough.
    batches = read_audit(raw).coalesce(1).groupBy("table_name", "interval_start")
    return [
        LoadRecord(*row.load)
        for row in batches.agg(
            F.max_by(F.struct("*"), "loaded_at").alias("load")
        ).collect()
    ]
