"""Readers for the Parquet source exports and archives in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.registry import SOURCES

MESSAGE_ARCHIVE_SCHEMA = "message_id bigint, arrived_at timestamp_ntz, value string"
FILE_ARCHIVE_SCHEMA = (
    "file_id bigint, source_name string, landed_at timestamp_ntz, content string"
)


def read_export(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a source's full export, with all columns as strings."""
    return spark.read.schema(SOURCES[source].schema).parquet(
        f"{data_dir}/src_{source}.parquet"
    )


def read_line_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read redelivered order lines with their load timestamps."""
    schema = f"{SOURCES['order_items'].schema}, loaded_at timestamp_ntz"
    return spark.read.schema(schema).parquet(f"{data_dir}/order_item_reloads.parquet")


def read_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived messages of the order event stream with their arrival timestamps."""
    return spark.read.schema(MESSAGE_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/order_messages.parquet"
    )


def read_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of small delivered CSV files, one row per file."""
    return spark.read.schema(FILE_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
