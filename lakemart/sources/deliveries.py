"""Validation and parsing of delivered CSV files stored one per row (``source_name``, ``content``)."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import csv_text
from lakemart.operators.ordered import running_last, with_running_aggregates
from lakemart.sources.registry import SOURCES
from lakemart.storage.tables import TableStore

HEADER_VALIDATION_COLUMNS = ["header_ok", "missing", "unexpected", "same_names"]
LANDING_ORDER = ["landed_at", "file_id"]


def with_header_validation(files: DataFrame) -> DataFrame:
    """Validate the header in ``content`` against the columns declared for ``source_name``.

    ``header_ok`` requires the same names in the same order and case. ``missing`` and ``unexpected`` list the
    mismatched names; ``same_names`` is true if the names match in any order. Unknown sources always fail.
    """
    headers_json = json.dumps(
        {name: source.columns for name, source in SOURCES.items()}
    )
    declared = F.from_json(F.lit(headers_json), "map<string,array<string>>")[
        F.col("source_name")
    ]
    actual = F.col("_found")
    expected = F.col("_expected")
    return files.withColumns(
        {
            "_found": csv_text.parse_header("content"),
            "_expected": F.coalesce(declared, F.array()),
        }
    ).select(
        *files.columns,
        ((actual == expected) & (F.size(expected) > 0)).alias("header_ok"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing"),
        F.array_join(
            F.filter(actual, lambda name: ~F.array_contains(expected, name)), ","
        ).alias("unexpected"),
        (F.sort_array(F.array_distinct(actual)) == F.sort_array(expected)).alias(
            "same_names"
        ),
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Replace each file's content with its header validation result and SHA-256 checksum."""
    return (
        with_header_validation(files)
        .withColumn("sha256", F.sha2("content", 256))
        .drop("content")
    )


def register_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Write every file's validation result and a ``manifest`` of the accepted files, and return the results."""
    with store.transaction() as txn:
        txn.replace("file_verdicts", inspect_files(files))
        validation_results = txn.read("file_verdicts")
        txn.replace(
            "manifest",
            validation_results.filter("header_ok").drop(*HEADER_VALIDATION_COLUMNS),
        )
    return validation_results


def decide_load_actions(
    validation_results: DataFrame, prior_checksums: Column | None = None
) -> DataFrame:
    """Classify each file as ``rejected``, ``skipped`` (identical to its source's last valid file) or ``loaded``.

    ``prior_checksums`` maps each source to the checksum of its last valid file before this batch.
    """
    history = with_running_aggregates(
        validation_results.select(
            "file_id", "source_name", "landed_at", "header_ok", "sha256"
        ),
        keys=["source_name"],
        order=LANDING_ORDER,
        before={
            "previous_sha256": running_last(F.when(F.col("header_ok"), F.col("sha256")))
        },
    )
    if prior_checksums is not None:
        history = history.withColumn(
            "previous_sha256",
            F.coalesce("previous_sha256", prior_checksums[F.col("source_name")]),
        )
    action = (
        F.when(~F.col("header_ok"), "rejected")
        .when(F.col("sha256") == F.col("previous_sha256"), "skipped")
        .otherwise("loaded")
    )
    return history.select(
        "file_id",
        "source_name",
        "landed_at",
        "sha256",
        "previous_sha256",
        action.alias("action"),
    )


def split_records(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``content`` into one row per data ``record``, with its parsed ``fields`` and the ``keep_cols``."""
    records = files.select(
        *keep_cols, F.posexplode(csv_text.records("content")).alias("line", "record")
    )
    return records.filter(F.col("line") > 0).select(
        *keep_cols, "record", csv_text.parse_fields("record").alias("fields")
    )


def read_records(files: DataFrame, source: str) -> DataFrame:
    """Parse the data records in a source's accepted files as raw strings, with empty fields as null.

    A record with the wrong number of fields is kept, with ``well_formed`` set to false and all values null.
    """
    columns = SOURCES[source].columns
    accepted_files = files.filter(
        (F.col("source_name") == source)
        & (csv_text.parse_header("content") == F.lit(columns))
    )
    well_formed = F.size("fields") == len(columns)
    values = csv_text.fields_to_columns(F.when(well_formed, F.col("fields")), columns)
    return split_records(accepted_files, "file_id").select(
        "file_id", well_formed.alias("well_formed"), *values
    )
