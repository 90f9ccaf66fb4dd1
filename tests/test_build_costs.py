"""Tests that the optimizations reducing rebuild shuffle size preserve results. All IDs and orders are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from lakemart.functions.packed_ids import packed, unpack_ids
from lakemart.models.catalog import Catalog
from lakemart.operators.merge import upsert_by_key
from lakemart.plans.monthly_run import diff_snapshots
from lakemart.quality.suite import run_checks, unique
from lakemart.session import create_small_dataframe
from tests.support import assert_same_rows, column

SAMPLE_HASH = "0123456789abcdef" * 2


def test_id_packing_halves_hash_size_and_round_trips_without_collisions(spark):
    ids = [
        SAMPLE_HASH,
        SAMPLE_HASH.upper(),
        f"{SAMPLE_HASH}\n",
        "61" * 16,
        "a" * 16,
        "\0" + "a" * 16,
        "a" * 15,
        "é" * 8,
        "",
        None,
    ]
    packed_df = packed(
        create_small_dataframe(
            spark, [(order_id,) for order_id in ids], "order_id string"
        )
    )
    packed_ids = column(packed_df, "order_id")
    assert len(packed_ids[0]) == 16 and len(set(map(repr, packed_ids))) == len(ids)
    assert column(unpack_ids(packed_df), "order_id") == ids


def test_passing_precheck_skips_exact_check_and_false_positives_do_not_fail(spark):
    catalog = Catalog(spark, {})
    catalog["rows"] = create_small_dataframe(
        spark, [("a", None), ("b", None), ("c", "x")], "id string, sparse string"
    )
    short_circuited_check = replace(unique("rows", "id"), find=lambda df: df)
    assert [
        result.failures
        for result in run_checks(
            catalog, [short_circuited_check, unique("rows", "sparse")]
        )
    ] == [0, 0]


def test_small_upsert_preserves_unmatched_duplicates_and_null_keys(spark):
    target_df = create_small_dataframe(
        spark,
        [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)],
        "key string, value int",
    )
    updates_df = create_small_dataframe(
        spark, [("a", 5), (None, 6)], "key string, value int"
    )
    assert_same_rows(
        upsert_by_key(target_df, updates_df, "key", 2),
        [("a", 5), ("b", 3), ("b", 3), (None, 4), (None, 6)],
    )


def test_snapshot_diff_skips_shared_files_and_detects_small_changes(spark, warehouse):
    schema = "month string, a string, b string, at timestamp_ntz"
    noon = datetime(2018, 1, 1, 12)
    rows = [("1", "x", None, noon), *[("2", "x", None, noon)] * 3]
    updated_rows = [
        rows[1],
        ("2", None, "x", noon),
        ("2", "x", None, noon.replace(microsecond=1)),
    ]
    with warehouse.marts.transaction() as before:
        before.replace_partitioned(
            "fact", create_small_dataframe(spark, rows, schema), F.col("month")
        )
    with warehouse.marts.transaction() as after:
        after.replace_partition(
            "fact", "2", create_small_dataframe(spark, updated_rows, schema)
        )
    diff_df = diff_snapshots(before, after)
    assert_same_rows(diff_df, [("fact", 4, 4, 2, 2)])
    assert set(diff_df.inputFiles()).isdisjoint(before.read("fact", ["1"]).inputFiles())
