"""Load, build and test the order warehouse, and run its event stream.

Each command is one scheduler task. It prints its result as JSON and exits with status 1 if header
validation, a test or a stream check fails, so that downstream tasks do not start.
"""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakemart.models.catalog import Catalog
from lakemart.models.dimensions import DEFAULT_CALENDAR
from lakemart.plans import build, monthly_run, reports
from lakemart.session import get_session
from lakemart.sources.inventory import batch_sizes
from lakemart.sources.landing import LandingError, inspect_landing
from lakemart.sources.order_load import Interval, IntervalError, backfill
from lakemart.sources.reconciliation import batches_to_reload, reconcile
from lakemart.sources.reference_load import refresh_reference_tables
from lakemart.sources.registry import ORDER_SOURCES, REFERENCE_SOURCES
from lakemart.sources.unloadable import unloadable_rows
from lakemart.sources.unreadable import quarantine_unparseable_rows
from lakemart.storage.tables import MissingTable, TableStore
from lakemart.storage.warehouse import Warehouse
from lakemart.streaming import file_ingest, transport
from lakemart.streaming.daily_purchases import DEFAULT_DELAY
from lakemart.streaming.job import OrderStreamJob, StreamTables
from lakemart.streaming.messages import build_lifecycle_events
from lakemart.streaming.order_fact import OrderFactUpdater
from lakemart.streaming.order_state import track_order_state
from lakemart.streaming.overdue import track_overdue_shipments
from lakemart.streaming.revenue import RevenueByState
from lakemart.streaming.verification import verify_daily_totals, verify_tables


class Result(NamedTuple):
    details: object
    passed: bool = True


def check_files(spark: SparkSession, options: Namespace) -> Result:
    """Validate the header of every landing file and print each source's checksum."""
    return Result(
        {
            name: source.checksum
            for name, source in inspect_landing(spark, options.landing).items()
        }
    )


def audit_files(spark: SparkSession, options: Namespace) -> Result:
    """Quarantine landing rows with unparseable values, and record rows that no interval will load."""
    manifest = inspect_landing(spark, options.landing)
    intake = Warehouse(spark, options.warehouse).intake
    sources = {name: source.read(spark) for name, source in manifest.items()}
    quarantine_unparseable_rows(intake, sources.get)
    intake.replace("unloadable_rows", unloadable_rows(sources.get))
    snapshot = intake.snapshot()
    return Result({name: snapshot.row_count(name) for name in snapshot.tables})


def load_reference(spark: SparkSession, options: Namespace) -> Result:
    """Refresh the raw product, seller, category name and geolocation tables whose source files changed."""
    manifest = inspect_landing(spark, options.landing, REFERENCE_SOURCES)
    loads = refresh_reference_tables(Warehouse(spark, options.warehouse).raw, manifest)
    return Result([load._asdict() for load in loads])


def load_orders(spark: SparkSession, options: Namespace) -> Result:
    """Load a purchase date range into the raw layer, skipping batches already loaded from the same files."""
    manifest = inspect_landing(spark, options.landing, ORDER_SOURCES)
    date_range = Interval(options.start, options.end)
    raw = Warehouse(spark, options.warehouse).raw
    loads = backfill(
        raw, manifest, date_range, monthly=options.monthly, force=options.force
    )
    return Result([load._asdict() for load in loads])


def reconcile_raw(spark: SparkSession, options: Namespace) -> Result:
    """Reconcile the raw order tables with the landing files, store the differences and print the batches to reload."""
    warehouse = Warehouse(spark, options.warehouse)
    manifest = inspect_landing(spark, options.landing, ORDER_SOURCES)
    differences = warehouse.intake.replace(
        "raw_differences", reconcile(warehouse.raw.snapshot(), manifest)
    )
    stale_batches = batches_to_reload(differences)
    return Result({"batches_to_reload": stale_batches}, passed=not stale_batches)


def ingest_files(spark: SparkSession, options: Namespace) -> Result:
    """Ingest newly archived files into separate raw tables, quarantining files with schema drift and malformed records."""
    raw = TableStore(spark, options.tables)
    files = file_ingest.delivery_stream(spark, options.deliveries)
    file_ingest.start_ingest(files, raw, options.checkpoints).awaitTermination()
    snapshot = raw.snapshot()
    return Result({name: snapshot.row_count(name) for name in snapshot.tables})


def list_batches(spark: SparkSession, options: Namespace) -> Result:
    """Print each loaded batch's row counts in the five order tables."""
    sizes = batch_sizes(Warehouse(spark, options.warehouse).raw.snapshot())
    return Result([batch.asDict() for batch in sorted(sizes.collect())])


def build_staging(spark: SparkSession, options: Namespace) -> Result:
    """Load new raw data into typed staging tables and run the staging tests."""
    report = build.build_staging(
        Warehouse(spark, options.warehouse), full_refresh=options.full_refresh
    )
    return Result(
        {str(result.check): result.failures for result in report.results}, report.passed
    )


def build_marts(spark: SparkSession, options: Namespace) -> Result:
    """Build and test the dimensions, facts, marts and data-quality tables."""
    warehouse = Warehouse(spark, options.warehouse)
    calendar = tuple(options.calendar)
    gated = not options.ungated
    report = build.build_marts(
        warehouse, calendar, full_refresh=options.full_refresh, gated=gated
    )
    return Result(
        {outcome.model: outcome.status for outcome in report.outcomes}, report.passed
    )


def run(spark: SparkSession, options: Namespace) -> Result:
    """Run the full pipeline (validate, load, build, test, report) for a purchase interval or each of its months."""
    warehouse = Warehouse(spark, options.warehouse)
    date_range = Interval(options.start, options.end)
    calendar = tuple(options.calendar)
    results = [
        monthly_run.run_interval(
            warehouse, options.landing, interval, calendar, gated=not options.ungated
        )
        for interval in (date_range.months() if options.monthly else [date_range])
    ]
    details = {
        result.interval.batch_id: {"outcome": result.outcome, **result.measures}
        for result in results
    }
    return Result(
        details, all(result.outcome == monthly_run.SUCCEEDED for result in results)
    )


def quality_report(spark: SparkSession, options: Namespace) -> Result:
    """Print the order line fact table's row count and the failures for each data-quality rule."""
    return Result(monthly_run.quality_report(Warehouse(spark, options.warehouse)))


def build_reports(spark: SparkSession, options: Namespace) -> Result:
    """Build and store the sales, customer and fulfilment reports from the marts."""
    return Result(
        reports.store_reports(Warehouse(spark, options.warehouse), options.only)
    )


def forecast(spark: SparkSession, options: Namespace) -> Result:
    """Predict and store delivery time and late delivery risk for recent orders, and sentiment for recent comments."""
    return Result(
        reports.store_forecasts(Warehouse(spark, options.warehouse), options.since)
    )


def list_unused(spark: SparkSession, options: Namespace) -> Result:
    """Print the folders of superseded table versions, which are safe to delete while no job is using the warehouse."""
    stores = Warehouse(spark, options.warehouse).stores
    return Result([folder for store in stores for folder in store.unused_folders()])


def _build_order_events(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    models = Catalog.over_warehouse(Warehouse(spark, warehouse_dir))
    return build_lifecycle_events(models["stg_orders"], models["int_order_item_totals"])


def emit_events(spark: SparkSession, options: Namespace) -> Result:
    """Publish lifecycle events for the staged orders to replay history into the stream."""
    events = _build_order_events(spark, options.warehouse)
    if options.topic:
        transport.publish_to_topic(events, options.servers, options.topic)
    else:
        transport.write_message_files(events, options.folder, options.messages_per_file)
    return Result({"sent_to": options.topic or options.folder})


def stream(spark: SparkSession, options: Namespace) -> Result:
    """Run the streaming job that updates the event, quarantine, order state and daily purchase tables."""
    if options.topic:
        batch_limit = options.batch_limit or transport.MESSAGES_PER_BATCH
        messages = transport.topic_stream(
            spark, options.servers, options.topic, batch_limit
        )
    else:
        batch_limit = None
        messages = transport.text_stream(
            spark, options.folder, options.batch_limit or transport.FILES_PER_BATCH
        )
    consumers = [track_order_state]
    if options.shipment_alerts:
        consumers.append(track_overdue_shipments)
    if options.revenue_by_state:
        marts = Warehouse(spark, options.revenue_by_state).marts
        consumers.append(
            RevenueByState(marts.read("fct_orders"), marts.read("dim_customer"))
        )
    if options.order_fact:
        consumers.append(OrderFactUpdater(Warehouse(spark, options.order_fact).marts))
    tables = StreamTables(spark, options.tables)
    settings = (options.delay, consumers, options.every, options.retention)
    metrics = OrderStreamJob(
        messages, tables, options.checkpoints, *settings, messages_per_batch=batch_limit
    ).run()
    if options.compact:
        tables.compact()
    return Result(metrics._asdict())


def compact_stream(spark: SparkSession, options: Namespace) -> Result:
    """Compact the streaming tables between runs, and print the folders that can now be deleted."""
    return Result(StreamTables(spark, options.tables).compact())


def _read_message_history(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.topic:
        return transport.topic_history(spark, options.servers, options.topic)
    return transport.text_history(spark, options.folder)


def verify_days(spark: SparkSession, options: Namespace) -> Result:
    """Verify the daily purchase table against the message history, and print each finalized day that fails."""
    tables = StreamTables(spark, options.tables)
    messages = _read_message_history(spark, options)
    report = verify_daily_totals(
        tables.last_watermark(), tables.daily_purchases(), messages, options.delay
    )
    failed_days = [
        day.asDict() for day in sorted(report.days.filter("verdict != 'ok'").collect())
    ]
    details = {
        "watermark_missing": report.watermark_missing,
        "days": report.verdicts,
        "faults": failed_days,
    }
    return Result(details, report.passed)


def verify_stream(spark: SparkSession, options: Namespace) -> Result:
    """Verify the streaming tables against the staged orders and the full message history."""
    messages = _read_message_history(spark, options)
    expected = _build_order_events(spark, options.warehouse)
    report = verify_tables(
        StreamTables(spark, options.tables), messages, expected, options.delay
    )
    return Result(
        vars(report)
        | {"comparisons": [comparison._asdict() for comparison in report.comparisons]},
        report.passed,
    )


def duration(text: str) -> timedelta:
    """Parse a duration such as '90 seconds' or '1 day'."""
    amount, unit = text.split()
    if (unit := unit.removesuffix("s")) not in ("second", "minute", "hour", "day"):
        raise ValueError(text)
    return timedelta(**{f"{unit}s": float(amount)})


_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "landing": {
        "required": True,
        "help": "folder holding <source>.csv or <source>/ for each source",
    },
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "start": {"required": True, "help": "first purchase day", **_DATE_ARGUMENT},
    "end": {
        "required": True,
        "help": "the day after the last purchase day",
        **_DATE_ARGUMENT,
    },
    "monthly": {
        "action": "store_true",
        "help": "one batch per calendar month, from the first of the start's month",
    },
    "calendar": {
        "nargs": 2,
        "default": DEFAULT_CALENDAR,
        "help": "first and last day of the date dimension",
        **_DATE_ARGUMENT,
    },
    "full-refresh": {
        "action": "store_true",
        "help": "rebuild instead of extending what is stored",
    },
    "only": {
        "nargs": "+",
        "choices": reports.REPORTS,
        "default": list(reports.REPORTS),
        "help": "reports to build",
    },
    "since": {
        "required": True,
        "help": "score from this day on, and learn from what came before",
        **_DATE_ARGUMENT,
    },
    "tables": {"required": True, "help": "root folder of the stream's tables"},
    "checkpoints": {"required": True, "help": "folder for the stream's saved progress"},
    "batch-limit": {
        "type": int,
        "help": "most files (default 1) or topic messages (default 5000) in a micro-batch",
    },
    "delay": {
        "type": duration,
        "default": DEFAULT_DELAY,
        "help": "how long to wait for late purchases: '3 days'",
    },
    "force": {
        "action": "store_true",
        "help": "reload batches even if their files have not changed",
    },
    "ungated": {
        "action": "store_true",
        "help": "report failed tests, but build and publish all the same",
    },
    "deliveries": {
        "required": True,
        "help": "folder of Parquet files with one delivered CSV file per row",
    },
    "order-fact": {
        "metavar": "WAREHOUSE",
        "help": "also fill in the milestones of this warehouse's order fact",
    },
    "retention": {
        "type": duration,
        "help": "remove this run's files so long after they were superseded: '1 hour'",
    },
    "compact": {
        "action": "store_true",
        "help": "compact the tables afterwards, removing this run's superseded files",
    },
    "every": {"help": "keep running with this trigger interval, such as '5 minutes'"},
    "shipment-alerts": {
        "action": "store_true",
        "help": "also keep the list of overdue shipments",
    },
    "revenue-by-state": {
        "metavar": "WAREHOUSE",
        "help": "also total purchases by buyer state, from this warehouse",
    },
    "messages-per-file": {"type": int, "help": "most messages in one written file"},
}
_STREAM_EXTRAS = ["shipment-alerts", "revenue-by-state", "order-fact"]
_COMMANDS = {
    check_files: ["landing"],
    audit_files: ["landing", "warehouse"],
    load_reference: ["landing", "warehouse"],
    load_orders: ["landing", "warehouse", "start", "end", "monthly", "force"],
    reconcile_raw: ["landing", "warehouse"],
    ingest_files: ["deliveries", "tables", "checkpoints"],
    list_batches: ["warehouse"],
    build_staging: ["warehouse", "full-refresh"],
    build_marts: ["warehouse", "calendar", "full-refresh", "ungated"],
    run: ["landing", "warehouse", "start", "end", "monthly", "calendar", "ungated"],
    quality_report: ["warehouse"],
    build_reports: ["warehouse", "only"],
    forecast: ["warehouse", "since"],
    list_unused: ["warehouse"],
    emit_events: ["warehouse", "messages-per-file"],
    stream: [
        "tables",
        "checkpoints",
        "batch-limit",
        "delay",
        "every",
        "retention",
        "compact",
        *_STREAM_EXTRAS,
    ],
    compact_stream: ["tables"],
    verify_days: ["tables", "delay"],
    verify_stream: ["warehouse", "tables", "delay"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, option_names in _COMMANDS.items():
        summary = action.__doc__
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        for name in option_names:
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
        if action in (emit_events, stream, verify_days, verify_stream):
            transport_group = subparser.add_mutually_exclusive_group(required=True)
            transport_group.add_argument(
                "--folder", help="folder of text files with one message per line"
            )
            transport_group.add_argument("--topic", help="Kafka topic")
            subparser.add_argument(
                "--servers",
                default="localhost:9092",
                help="Kafka bootstrap servers for --topic",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakemart").setLevel(logging.INFO)
    try:
        result = options.action(spark or get_session(), options)
    except (LandingError, IntervalError, MissingTable) as error:
        result = Result({"refused": str(error)}, passed=False)
    print(json.dumps(result.details, indent=2, default=str))
    return 0 if result.passed else 1
