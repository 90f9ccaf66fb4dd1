"""Ingestion reports over a data directory (see ``lakemart.sources.exports``)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources import deliveries
from lakemart.sources.exports import read_export, read_file_archive
from lakemart.sources.unloadable import unloadable_rows
from lakemart.sources.unreadable import quarantine_unparseable_rows
from lakemart.storage.warehouse import Warehouse


def extract_and_validate(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each delivered file's header validation result and checksum, and write accepted files to a manifest."""
    results = deliveries.register_files(
        Warehouse(spark, warehouse).intake, read_file_archive(spark, data_dir)
    )
    return results.select(
        "file_id", "source_name", *deliveries.HEADER_VALIDATION_COLUMNS, "sha256"
    )


def detect_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file as loaded (changed), skipped (unchanged) or rejected (invalid header)."""
    return deliveries.decide_load_actions(
        deliveries.inspect_files(read_file_archive(spark, data_dir))
    ).drop("landed_at")


def read_landed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted review files, preserving multi-line comments."""
    return deliveries.read_records(read_file_archive(spark, data_dir), "order_reviews")


def quarantine_unreadable_values(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each unparseable raw value with its frequency, and write the affected rows to a quarantine table."""
    return quarantine_unparseable_rows(
        Warehouse(spark, warehouse).intake, partial(read_export, spark, data_dir)
    )


def unloadable_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order, item, payment, review and customer rows that match no purchase interval, with the reason."""
    return unloadable_rows(partial(read_export, spark, data_dir))
