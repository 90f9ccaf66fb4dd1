"""Daily purchase totals by event time, emitted once the watermark passes the end of each day."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero
from lakemart.functions.times import EPOCH, utc_date, utc_instant
from lakemart.operators.ranking import keep_first
from lakemart.storage.files import Folder
from lakemart.storage.tables import Snapshot, TableStore
from lakemart.streaming.batch_log import MicroBatch, log_batch
from lakemart.streaming.messages import parse_purchases

QUERY_NAME = TABLE = "daily_purchases"
SCHEMA = (
    "purchase_date date, orders bigint, items_value decimal(22,2), freight_value decimal(22,2), "
    "batch_id bigint, commit bigint"
)
AMOUNTS = ("items_value", "freight_value")

# Watermark delay: how long a daily window stays open for late-arriving purchases.
DEFAULT_DELAY = timedelta(days=3)


def daily_totals(
    messages_df: DataFrame, watermark_delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Deduplicate purchases and aggregate by UTC day. State for IDs and windows behind the watermark is evicted."""
    purchases_df = _drop_duplicates_in_arrow_batch(
        parse_purchases(messages_df).select("event_id", "event_time", *AMOUNTS)
    )
    return (
        purchases_df.withColumn("instant", utc_instant("event_time"))
        .withWatermark("instant", f"{watermark_delay.total_seconds()} seconds")
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("instant", "1 day"))
        .agg(
            F.count("*").alias("orders"),
            *[null_to_zero(F.sum(name)).alias(name) for name in AMOUNTS],
        )
        .select(utc_date("window.start").alias("purchase_date"), "orders", *AMOUNTS)
    )


def _drop_duplicates_in_arrow_batch(df: DataFrame) -> DataFrame:
    """Keep the first row per event ID and event time within each Arrow batch.

    Streaming deduplication has no map-side step, so a producer repeatedly sending one message would otherwise
    skew a single task with all its duplicates. The watermark treats them identically, so counts are unaffected.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .append_column("row", [np.arange(len(batch))])
                .group_by(["event_id", "event_time"])
            )
            yield batch.take(
                np.sort(grouped.aggregate([("row", "min")])["row_min"].to_numpy())
            )

    return df.mapInArrow(deduplicate, df.schema)


def store_finished_days(
    store: TableStore, checkpoint: Folder, days: DataFrame, batch_id: int
) -> None:
    """Upsert finalized totals by date and log their watermark. This is the daily query's ``foreachBatch`` sink."""
    batch = MicroBatch.current(QUERY_NAME, days, batch_id)
    with store.transaction() as txn:
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("long"),
            "commit": F.lit(txn.version).cast("long"),
        }
        # There is only one row per day, so a single output file is enough.
        row_count = txn.append(TABLE, days.repartition(1).withColumns(metadata_columns))
        log_batch(
            txn,
            batch,
            rows_in=row_count,
            watermark=_read_batch_watermark(checkpoint, batch_id),
        )


def _read_batch_watermark(checkpoint: Folder, batch_id: int) -> datetime | None:
    """Read a micro-batch's watermark from the offset log, which Spark writes before running the batch.

    Return ``None`` while the stored watermark is 0, which it is until the first event.
    """
    _version, metadata, *_ = checkpoint.read_text(f"offsets/{batch_id}").splitlines()
    watermark_millis = json.loads(metadata)["batchWatermarkMs"]
    return (
        EPOCH + timedelta(milliseconds=watermark_millis) if watermark_millis else None
    )


def read_daily_purchases(snapshot: Snapshot) -> DataFrame:
    """Return one row per finalized day, keeping the latest totals if a replay wrote the day again."""
    return keep_first(
        snapshot.read_or_empty(TABLE, SCHEMA), ["purchase_date"], [F.desc("commit")]
    ).drop("commit")
