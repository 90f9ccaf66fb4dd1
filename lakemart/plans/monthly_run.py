"""The scheduled pipeline run, from landing files to the data quality report."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.models.dimensions import DEFAULT_CALENDAR
from lakemart.plans.build import build_marts, build_staging
from lakemart.session import create_small_dataframe
from lakemart.sources.landing import inspect_landing
from lakemart.sources.order_load import Interval, load_order_batches
from lakemart.sources.reference_load import refresh_reference_tables
from lakemart.storage.tables import Snapshot
from lakemart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCEEDED = "succeeded"
STAGING_FAILED = "staging_failed"
MARTS_FAILED = "marts_failed"
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class RunReport:
    """The result of a run. ``measures`` always includes ``orders_loaded``, plus the quality report on success."""

    interval: Interval
    outcome: str
    measures: Mapping[str, int]


def run_interval(
    warehouse: Warehouse,
    landing_dir: str,
    interval: Interval,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
    *,
    gated: bool = True,
) -> RunReport:
    """Load or reload one purchase interval, then build and check the warehouse over all loaded data.

    Schema drift in a file header raises before anything is loaded. Failed checks do not raise: the
    batch stays loaded, downstream layers are unchanged, and the outcome records the failure. If
    ``gated`` is false, every layer is built regardless of failed checks.
    """
    manifest = inspect_landing(warehouse.spark, landing_dir)
    refresh_reference_tables(warehouse.raw, manifest)
    loads = load_order_batches(warehouse.raw, manifest, [interval])
    measures = {
        "orders_loaded": sum(
            load.rows_loaded for load in loads if load.table_name == "orders"
        )
    }
    staging_passed = build_staging(warehouse).passed
    marts_passed = (staging_passed or not gated) and build_marts(
        warehouse, calendar, gated=gated
    ).passed
    if not (staging_passed and marts_passed):
        return RunReport(
            interval, MARTS_FAILED if staging_passed else STAGING_FAILED, measures
        )
    return RunReport(interval, SUCCEEDED, measures | quality_report(warehouse))


def diff_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each model's total, added and removed row counts between two snapshots, ignoring audit timestamps.

    Files shared by both snapshots are not read. All other rows are compared by their SHA-256, truncated to 128 bits.
    """

    def hash_rows(
        name: str, snapshot: Snapshot, other_snapshot: Snapshot, sign: int
    ) -> DataFrame:
        other_partitions = set(other_snapshot.partitions(name).values())
        changed_keys = [
            key
            for key, partition in snapshot.partitions(name).items()
            if partition not in other_partitions
        ]
        df = snapshot.read(name, changed_keys).drop("loaded_at", "measured_at")
        row_hash = F.unhex(
            F.substring(
                F.sha2(
                    F.to_json(F.struct(*df.columns), _MICROSECOND_TIMESTAMP_OPTIONS),
                    256,
                ),
                1,
                32,
            )
        )
        return df.select(row_hash.alias("row"), F.lit(sign).alias("sign"))

    def diff_model(name: str) -> DataFrame:
        signed_hashes = hash_rows(name, before, after, -1).union(
            hash_rows(name, after, before, 1)
        )
        net_counts = signed_hashes.groupBy("row").agg(F.sum("sign").alias("gain"))
        return net_counts.selectExpr(
            f"'{name}' AS model",
            f"{before.row_count(name)}L AS rows_before",
            f"{after.row_count(name)}L AS rows_after",
            "ifnull(sum(greatest(-gain, 0)), 0) AS rows_removed",
            "ifnull(sum(greatest(gain, 0)), 0) AS rows_added",
        )

    return reduce(DataFrame.union, map(diff_model, sorted(before.tables)))


def quality_report(warehouse: Warehouse) -> dict[str, int]:
    """Log and return the line fact's row count and the number of failing rows per data quality rule."""
    marts = warehouse.marts.snapshot()
    failures_by_rule = marts.read("dq_summary").select("rule", "failing_rows").collect()
    report = {
        "fct_order_items_rows": marts.row_count("fct_order_items"),
        **dict(sorted(failures_by_rule)),
    }
    logger.info("quality report: %s", report)
    return report


def run_summary(spark: SparkSession, reports: Iterable[RunReport]) -> DataFrame:
    """Flatten the reports into one row per run and measure."""
    rows = [
        (run.interval.start, name, run.outcome, amount)
        for run in reports
        for name, amount in run.measures.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "interval_start date, measure string, outcome string, amount bigint",
    )
