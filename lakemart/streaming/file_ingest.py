"""Exactly-once streaming ingestion of small CSV files into raw tables.

Files with header drift are rejected, and files identical to their source's last loaded file are skipped. Otherwise,
reference files overwrite their table and order files are appended. These tables are not partitioned by
purchase interval, so they need a separate table store.
"""

from __future__ import annotations

import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions import csv_text
from lakemart.functions.measures import null_to_zero
from lakemart.functions.times import timestamp_ntz_literal
from lakemart.session import cached, run_concurrently
from lakemart.sources import deliveries
from lakemart.sources.audit import LOADED_AT, next_load_timestamp
from lakemart.sources.exports import FILE_ARCHIVE_SCHEMA
from lakemart.sources.registry import REFERENCE_SOURCES, SOURCES
from lakemart.storage.tables import Snapshot, TableStore, Transaction
from lakemart.streaming.batch_log import MicroBatch, Progress, log_batch
from lakemart.streaming.job import start_query

QUERY_NAME = "landed_files"
FILE_ID = "_file_id"
AUDIT_TABLE = "file_audit"
QUARANTINE_TABLE = "broken_records"
AUDIT_SCHEMA = (
    "file_id bigint, source_name string, action string, sha256 string, rows_loaded bigint, rows_quarantined bigint, "
    "loaded_at timestamp_ntz"
)


def delivery_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 100
) -> DataFrame:
    """Stream the Parquet files in ``folder``, oldest first. Each row holds one delivered file."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .schema(FILE_ARCHIVE_SCHEMA)
        .parquet(folder)
    )


def start_ingest(files: DataFrame, raw: TableStore, checkpoint: str) -> StreamingQuery:
    """Start loading the available ``files`` into ``raw``, resuming from ``checkpoint``."""
    return start_query(files, partial(load_files, raw), checkpoint)


def load_files(raw: TableStore, files: DataFrame, batch_id: int) -> None:
    """Load a micro-batch in a single commit. Idempotent across batch replays and checkpoint loss."""
    batch = MicroBatch.current(QUERY_NAME, files, batch_id)
    with raw.transaction() as txn:
        if (progress := Progress.of(txn)).ends_with(batch):
            return
        if not progress.leads_to(batch):
            files = files.join(
                txn.read_or_empty(AUDIT_TABLE, AUDIT_SCHEMA), "file_id", "left_anti"
            )
        checksums = F.from_json(
            F.lit(txn.notes.get("checksums", "{}")), "map<string, string>"
        )
        with cached(
            deliveries.decide_load_actions(deliveries.inspect_files(files), checksums)
        ) as decisions:
            files_to_load = files.join(
                decisions.filter("action = 'loaded'"), "file_id", "left_semi"
            )
            num_cols = F.create_map(
                *[
                    F.lit(part)
                    for name in SOURCES
                    for part in (name, len(SOURCES[name].columns))
                ]
            )
            records = deliveries.split_records(files_to_load, "file_id", "source_name")
            with cached(
                records.withColumn(
                    "sound", F.size("fields") == num_cols[F.col("source_name")]
                )
            ) as records:
                log_batch(
                    txn, batch, rows_in=_write_ingest_batch(txn, decisions, records)
                )


def _write_ingest_batch(
    txn: Transaction, decisions: DataFrame, records: DataFrame
) -> int:
    """Write the audit, quarantine and nine source tables concurrently, and return the number of files."""
    latest_file = F.max_by(
        F.struct("file_id", "sha256"), F.struct(*deliveries.LANDING_ORDER)
    )
    latest = dict(
        decisions.filter("action = 'loaded'")
        .groupBy("source_name")
        .agg(latest_file)
        .collect()
    )
    checksums = json.loads(txn.notes.get("checksums", "{}")) | {
        name: file.sha256 for name, file in latest.items()
    }
    txn.notes["checksums"] = json.dumps(checksums)
    loaded_at = timestamp_ntz_literal(next_load_timestamp(txn))

    def write_source_table(name: str) -> int:
        audit_cols = [F.col("file_id").alias(FILE_ID), loaded_at.alias(LOADED_AT)]
        rows = records.filter(f"sound AND source_name = '{name}'")
        rows = rows.select(
            *csv_text.fields_to_columns("fields", SOURCES[name].columns), *audit_cols
        )
        if name in REFERENCE_SOURCES and name in latest:
            return txn.replace(
                name, rows.filter(F.col(FILE_ID) == latest[name].file_id)
            )
        return txn.append(name, rows)

    counts = records.groupBy("file_id").agg(
        F.count_if("sound").alias("rows_loaded"),
        F.count_if(~F.col("sound")).alias("rows_quarantined"),
    )
    audit = (
        decisions.select("file_id", "source_name", "action", "sha256")
        .join(counts, "file_id", "left")
        .fillna(0)
    )
    malformed_records = records.filter("NOT sound").select(
        "file_id", "source_name", "record"
    )
    writes = [
        partial(txn.append, AUDIT_TABLE, audit.withColumn("loaded_at", loaded_at)),
        partial(
            txn.append,
            QUARANTINE_TABLE,
            malformed_records.withColumn("loaded_at", loaded_at),
        ),
        *[
            partial(write_source_table, name)
            for name in SOURCES
            if name in latest or name not in txn.tables
        ],
    ]
    return run_concurrently(txn.spark, writes)[0]


def file_report(raw: Snapshot) -> DataFrame:
    """Return each audited file's load action and record counts, plus the number of rows and characters still stored."""
    row_sizes = [
        raw.read_or_empty(name, f"{source.schema}, {FILE_ID} bigint").select(
            F.col(FILE_ID).alias("file_id"),
            F.length(F.concat_ws("", *source.columns)).alias("chars"),
        )
        for name, source in SOURCES.items()
    ]
    stored = reduce(DataFrame.union, row_sizes).groupBy("file_id")
    stored = stored.agg(
        F.count("*").alias("rows_stored"), F.sum("chars").alias("chars_stored")
    )
    audit = raw.read_or_empty(AUDIT_TABLE, AUDIT_SCHEMA).drop("sha256", "loaded_at")
    return audit.join(stored, "file_id", "left").withColumns(
        {name: null_to_zero(name) for name in stored.columns[1:]}
    )
