"""Tests for streaming file ingestion into raw tables, compared with a sequential reference implementation."""

from __future__ import annotations

import csv
import io
from datetime import datetime

import pytest

from lakemart.session import create_small_dataframe
from lakemart.sources.exports import FILE_ARCHIVE_SCHEMA
from lakemart.sources.registry import REFERENCE_SOURCES, SOURCES
from lakemart.streaming import file_ingest
from lakemart.streaming.queries import ingest_landed_files
from tests.made_up_shop import to_csv_text
from tests.support import assert_same_rows, run_sql_definition, run_sql


def _build_sequential_ingest_report(data_dir: str) -> list[list]:
    actions = {
        row.file_id: row.action
        for row in run_sql_definition(data_dir, "detect_changed_files")
    }
    report, latest_by_source = [], {}
    for file in run_sql(data_dir, "FROM landed_files ORDER BY landed_at, file_id"):
        row = [file.file_id, file.source_name, actions[file.file_id], 0, 0, 0, 0]
        if actions[file.file_id] == "loaded":
            header, *records = filter(
                None, csv.reader(io.StringIO(file.content.lstrip("﻿"), newline=""))
            )
            valid_records = [record for record in records if len(record) == len(header)]
            row[3:] = (
                len(valid_records),
                len(records) - len(valid_records),
                len(valid_records),
                sum(len("".join(record)) for record in valid_records),
            )
            if (
                file.source_name in REFERENCE_SOURCES
                and file.source_name in latest_by_source
            ):
                latest_by_source[file.source_name][5:] = 0, 0
            latest_by_source[file.source_name] = row
        report.append(row)
    return report


@pytest.mark.parametrize("data", ["small_data", "empty_data"])
def test_streaming_ingest_matches_sequential_ingest(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        ingest_landed_files(spark, data_dir), _build_sequential_ingest_report(data_dir)
    )


def test_ingest_is_idempotent_after_batch_replay_or_checkpoint_loss(spark, warehouse):
    # Two synthetic payment files; the second contains a malformed record.
    contents = [
        to_csv_text([SOURCES["order_payments"].columns, *records])
        for records in (["abcde"], ["fghij", "k"])
    ]
    rows = [
        (file_id, "order_payments", datetime(2018, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]
    for batch_id in (0, 0, 7):
        file_ingest.load_files(
            warehouse.raw,
            create_small_dataframe(spark, rows, FILE_ARCHIVE_SCHEMA),
            batch_id,
        )
    tables = ("order_payments", file_ingest.QUARANTINE_TABLE, file_ingest.AUDIT_TABLE)
    assert [warehouse.raw.snapshot().row_count(name) for name in tables] == [2, 1, 2]
