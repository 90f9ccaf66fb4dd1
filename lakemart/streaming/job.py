"""Order-event streaming job: an event query and a daily totals query over a single source."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.measures import null_to_zero
from lakemart.functions.times import utc_now
from lakemart.session import (
    STATE_STORE_SETTINGS,
    is_local,
    run_concurrently,
    create_small_dataframe,
    temporary_settings,
)
from lakemart.storage.files import Folder
from lakemart.storage.tables import TableStore
from lakemart.streaming import daily_purchases, event_sink, order_state
from lakemart.streaming.batch_log import Progress, read_batch_log
from lakemart.streaming.event_sink import EventSink, Follower, sightings
from lakemart.streaming.messages import parse_messages
from lakemart.streaming.order_state import (
    current_state,
    read_state_updates,
    track_order_state,
)
from lakemart.streaming.overdue import read_shipment_alerts
from lakemart.streaming.revenue import read_revenue_by_state
from lakemart.streaming.transport import MESSAGES_PER_BATCH, replay_archive

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]

# Below this many messages, a task's runtime is dominated by opening and committing its state store and files.
MESSAGES_PER_TASK = 2_500

METRICS_TABLE = "run_metrics"
METRICS_SCHEMA = (
    "run_number int, messages_read bigint, event_batches bigint, daily_batches bigint, "
    "late_rows_dropped bigint, last_watermark timestamp_ntz, finished_at timestamp_ntz"
)


class RunMetrics(NamedTuple):
    run_number: int
    messages_read: int
    event_batches: int
    daily_batches: int
    late_rows_dropped: int
    last_watermark: datetime | None
    finished_at: datetime


class StreamTables:
    """Output tables of a streaming job under ``root``. Each query commits to its own table store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.event_store = TableStore(spark, f"{root}/events")
        self.daily_store = TableStore(spark, f"{root}/daily")

    def events(self) -> DataFrame:
        return event_sink.read_events(self.event_store.snapshot())

    def quarantine(self) -> DataFrame:
        return event_sink.read_quarantine(self.event_store.snapshot())

    def order_state(self) -> DataFrame:
        return current_state(read_state_updates(self.event_store.snapshot()))

    def shipment_alerts(self) -> DataFrame:
        return read_shipment_alerts(self.event_store.snapshot())

    def revenue_by_state(self) -> DataFrame:
        return read_revenue_by_state(self.event_store.snapshot())

    def daily_purchases(self) -> DataFrame:
        return daily_purchases.read_daily_purchases(self.daily_store.snapshot())

    def batch_log(self) -> DataFrame:
        return read_batch_log(self.event_store.snapshot()).union(
            read_batch_log(self.daily_store.snapshot())
        )

    def run_metrics(self) -> DataFrame:
        return self.daily_store.snapshot().read_or_empty(METRICS_TABLE, METRICS_SCHEMA)

    def last_watermark(self) -> datetime | None:
        """Return the watermark committed with the daily table, up to which that table is complete."""
        return Progress.of(self.daily_store.snapshot()).watermark

    def growth(self) -> DataFrame:
        """Return cumulative table row counts and the watermark after each non-empty event micro-batch.

        Batches are identified by batch id, so this is only valid if the stream has never lost its checkpoint.
        """
        first_batches = {
            "events_stored": self.events(),
            "payloads_quarantined": self.quarantine(),
            "orders_tracked": self.events()
            .groupBy("order_id")
            .agg(F.min("batch_id").alias("batch_id")),
        }
        log = read_batch_log(self.event_store.snapshot()).filter("rows_in > 0")
        for name, df in first_batches.items():
            log = log.join(
                df.groupBy("batch_id").agg(F.count("*").alias(name)), "batch_id", "left"
            )
        running_window = Window.partitionBy("query_id").orderBy("batch_id")
        running_counts = [
            null_to_zero(F.sum(name).over(running_window)).alias(name)
            for name in first_batches
        ]
        messages_read = F.col("rows_in").alias("messages_read")
        watermark = F.col("watermark").alias("last_watermark")
        return log.select("batch_id", messages_read, *running_counts, watermark)

    def compact(self) -> list[str]:
        """Compact the event, quarantine and state tables without changing query results. Call between runs.

        The new files replace the old in a single commit. Superseded files written by this instance's runs are then
        deleted; unused folders from earlier runs are returned for a retention job to clean up.
        """
        with self.event_store.transaction() as txn:
            append_only_tables = (event_sink.EVENTS_TABLE, event_sink.QUARANTINE_TABLE)
            rewrites = [partial(txn.compact, name) for name in append_only_tables]
            run_concurrently(
                self.spark,
                [
                    *rewrites,
                    partial(txn.compact, order_state.TABLE, order_state.fold_updates),
                ],
            )
        self.event_store.remove_own_unused()
        return self.event_store.unused_folders()


@dataclass(frozen=True)
class OrderStreamJob:
    """Maintains ``tables`` from a stream of ``messages`` (see ``lakemart.streaming.transport``).

    Each query keeps its own checkpoint under ``checkpoints`` and resumes from it. With a
    ``trigger_interval`` the queries keep running; otherwise they process the available data and stop.
    They are named ``order_events`` and ``daily_purchases``; a second job in one session needs a ``name_prefix``.
    If the source is rate-limited, set ``messages_per_batch`` so a new stream can size its shuffle partitions to match.
    """

    messages: DataFrame
    tables: StreamTables
    checkpoints: str
    delay: timedelta = daily_purchases.DEFAULT_DELAY
    followers: Sequence[Follower] = (track_order_state,)
    trigger_interval: str | None = None
    retention: timedelta | None = None
    name_prefix: str = ""
    messages_per_batch: int | None = None

    @classmethod
    def over_backlog(
        cls, archive: DataFrame, root: str, messages_per_batch: int = MESSAGES_PER_BATCH
    ) -> OrderStreamJob:
        """Create a job that replays archived messages in arrival order, writing all files under a new ``root``."""
        messages = replay_archive(archive, f"{root}/backlog", messages_per_batch)
        tables = StreamTables(archive.sparkSession, root)
        return cls(
            messages,
            tables,
            f"{root}/checkpoints",
            messages_per_batch=messages_per_batch,
        )

    def start_events(self, sink: Sink | None = None) -> StreamingQuery:
        """Start the query that writes events, quarantines invalid payloads and updates the downstream tables."""
        sink = sink or EventSink(
            self.tables.event_store, self.followers, self.delay, self.retention
        )
        return self._start(
            event_sink.QUERY_NAME,
            sightings(parse_messages(self.messages)),
            "update",
            sink,
        )

    def start_daily(self) -> StreamingQuery:
        """Start the query that writes each day's purchase totals once the watermark finalizes the day."""
        checkpoint = Folder(
            self.tables.spark, f"{self.checkpoints}/{daily_purchases.QUERY_NAME}"
        )
        sink = partial(
            daily_purchases.store_finished_days, self.tables.daily_store, checkpoint
        )
        totals = daily_purchases.daily_totals(self.messages, self.delay)
        return self._start(daily_purchases.QUERY_NAME, totals, "append", sink)

    def run(self) -> RunMetrics:
        """Run both queries concurrently until they terminate, then record and return the run metrics."""
        stores = (self.tables.event_store, self.tables.daily_store)
        events_before, daily_before = (
            Progress.of(store.snapshot()) for store in stores
        )
        with stopping(self.start_events()) as event_query, stopping(
            self.start_daily()
        ) as daily_query:
            late_rows = _await_counting_late_rows(event_query, daily_query)
        events_after, daily_after = (Progress.of(store.snapshot()) for store in stores)
        with self.tables.daily_store.transaction() as txn:
            metrics = RunMetrics(
                run_number=txn.row_count(METRICS_TABLE) + 1,
                messages_read=events_after.rows_in - events_before.rows_in,
                event_batches=events_after.batches - events_before.batches,
                daily_batches=daily_after.batches - daily_before.batches,
                late_rows_dropped=late_rows,
                last_watermark=daily_after.watermark,
                finished_at=utc_now(),
            )
            txn.append(
                METRICS_TABLE,
                create_small_dataframe(txn.spark, [metrics], METRICS_SCHEMA),
            )
        logger.info("stream run finished: %s", metrics)
        return metrics

    def _start(
        self, name: str, df: DataFrame, output_mode: str, sink: Sink
    ) -> StreamingQuery:
        spark = df.sparkSession
        checkpoint = f"{self.checkpoints}/{name}"
        limit = self.messages_per_batch
        with temporary_settings(
            spark, _bounded_batch_settings(spark, checkpoint, limit) if limit else {}
        ):
            return start_query(
                df,
                sink,
                checkpoint,
                output_mode,
                self.name_prefix + name,
                self.trigger_interval,
            )


def start_query(
    df: DataFrame,
    sink: Sink,
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query into ``sink``, using ``trigger_interval`` if set and ``availableNow`` if not."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = df.writeStream.foreachBatch(sink).trigger(**trigger)
    with temporary_settings(df.sparkSession, _stream_settings(df.sparkSession)):
        return writer.start(
            outputMode=output_mode, queryName=name, checkpointLocation=checkpoint
        )


def _await_counting_late_rows(
    event_query: StreamingQuery, daily_query: StreamingQuery
) -> int:
    """Await both queries and return the number of rows dropped by the watermark, summed from progress reports."""
    late_rows = 0
    last_batch_id = -1
    terminated = False
    while not terminated:
        # Poll both queries so that a failure in either one ends the run.
        terminated = all(
            [event_query.awaitTermination(1), daily_query.awaitTermination(1)]
        )
        if (
            last_progress := daily_query.lastProgress
        ) and last_progress.batchId > last_batch_id:
            for progress in daily_query.recentProgress:
                if (
                    progress.batchId > last_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    late_rows += sum(
                        operator.numRowsDroppedByWatermark
                        for operator in progress.stateOperators
                    )
                    last_batch_id = progress.batchId
    return late_rows


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query when the block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, int | bool]:
    """Return the Spark settings to apply while starting a query. The query keeps its own copy of them."""
    settings = {
        # Lets AQE coalesce a small cached micro-batch into one file instead of one per shuffle partition.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    }
    if is_local(spark):
        # State partitions are never coalesced, and local mode gains nothing from more partitions than cores.
        partitions_key = "spark.sql.shuffle.partitions"
        settings[partitions_key] = min(
            int(spark.conf.get(partitions_key)), spark.sparkContext.defaultParallelism
        )
    return settings


def _bounded_batch_settings(
    spark: SparkSession, checkpoint: str, batch_size: int
) -> dict[str, str | int | bool]:
    """Return settings that make micro-batch cost scale with ``batch_size`` rather than cluster or history size."""
    defaults = dict(STATE_STORE_SETTINGS)
    if Folder(spark, checkpoint).is_mounted():
        # Renames are atomic on a mounted file system, and the default manager spawns several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    partitions_key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        int(spark.conf.get(partitions_key)), math.ceil(batch_size / MESSAGES_PER_TASK)
    )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()} | {
        partitions_key: num_partitions,
        # Executors would otherwise recompile the same code for each cloned session.
        "spark.sql.artifact.isolation.enabled": False,
        # Each batch's plans embed its id and timestamp, and compiling them takes longer than running them.
        "spark.sql.codegen.wholeStage": False,
    }
