"""Queries over the message archive in a data directory (see ``lakemart.sources.exports``).

The ``stream_`` functions that return one of the job's tables replay the archive through the production
streaming queries, in a new subdirectory of the shared folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakemart.models.catalog import Catalog
from lakemart.models.intermediate import orders_with_buyer
from lakemart.session import checkpoint, run_concurrently, work_folder
from lakemart.sources.deliveries import LANDING_ORDER
from lakemart.sources.exports import read_file_archive, read_message_archive
from lakemart.storage.warehouse import Warehouse
from lakemart.streaming import file_ingest, recount
from lakemart.streaming.job import OrderStreamJob, StreamTables
from lakemart.streaming.messages import (
    EVENT_FIELDS,
    build_lifecycle_events,
    parse_messages,
)
from lakemart.streaming.order_state import track_order_state
from lakemart.streaming.revenue import RevenueByState
from lakemart.streaming.transport import (
    from_archive_rows,
    replay,
    replay_archive,
    write_message_files,
)
from lakemart.streaming.verification import verify_tables

# Each micro-batch has a fixed overhead, so replay history in a few large batches.
REPLAY_BATCHES = 3


def _read_message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_archive_rows(read_message_archive(spark, data_dir))


def _expected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    models = Catalog.over_exports(spark, data_dir)
    return build_lifecycle_events(models["stg_orders"], models["int_order_item_totals"])


def create_replay_job(spark: SparkSession, data_dir: str) -> OrderStreamJob:
    """Create a job with empty tables and the full message archive as its source."""
    root = work_folder(spark, "stream")
    archive = read_message_archive(spark, data_dir)
    messages = replay_archive(
        archive, f"{root}/replay", archive.count() // REPLAY_BATCHES + 1
    )
    prefix = f"{root.rpartition('/')[2]}-"
    return OrderStreamJob(
        messages, StreamTables(spark, root), f"{root}/checkpoints", name_prefix=prefix
    )


def parse_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived message with its parsed event fields and, if invalid, its reject reason."""
    return parse_messages(read_message_archive(spark, data_dir)).select(
        "message_id", *EVENT_FIELDS, "reject_reason"
    )


def order_lifecycle_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert order milestones to events, and write their messages as JSON Lines to a new ``output_dir``."""
    events = checkpoint(_expected_events(spark, data_dir))
    write_message_files(events, output_dir or work_folder(spark, "messages"))
    return events


def daily_purchases_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily purchase totals, including late purchases that arrived behind the watermark."""
    return recount.recount_daily_purchases(_read_message_history(spark, data_dir))


def watermark_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many purchases each candidate watermark delay could drop."""
    return recount.purchases_at_risk(_read_message_history(spark, data_dir))


def stream_source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the milestones that differ between the message history and the exported orders."""
    return recount.diff_milestones(
        _read_message_history(spark, data_dir),
        Catalog.over_exports(spark, data_dir)["stg_orders"],
    )


def stream_daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily query and return purchase totals for every day finalized by the watermark."""
    job = create_replay_job(spark, data_dir)
    job.start_daily().awaitTermination()
    return job.tables.daily_purchases().drop("batch_id")


def stream_verify_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job and reconcile its tables with the orders and message history, returning one row per check."""
    job = create_replay_job(spark, data_dir)
    job.run()
    return verify_tables(
        job.tables,
        _read_message_history(spark, data_dir),
        _expected_events(spark, data_dir),
    ).to_frame(spark)


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive of delivered files into a new raw layer and return the per-file load report."""
    root = work_folder(spark, "ingest")
    archive = read_file_archive(spark, data_dir)
    files = replay(
        archive, LANDING_ORDER, f"{root}/replay", archive.count() // REPLAY_BATCHES + 1
    )
    raw = Warehouse(spark, root).raw
    file_ingest.start_ingest(files, raw, f"{root}/checkpoint").awaitTermination()
    return file_ingest.file_report(raw.snapshot())
