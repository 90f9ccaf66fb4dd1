"""Tests for query plan properties that matter at scale: pruning, no single-partition bottlenecks and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.analytics import queries as analytics
from lakemart.models.catalog import MODELS, Catalog
from lakemart.operators import history, joins, merge
from lakemart.operators.groups import with_group_aggregates
from lakemart.operators.keyed import BucketedLookupTable
from lakemart.operators.ranking import with_global_ntile
from lakemart.session import temporary_settings
from lakemart.streaming.queries import parse_order_messages

ROW_COUNT = 120_000
# Scale the AQE size thresholds down to the test data and disable automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(rows: DataFrame) -> str:
        rows.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def models(spark, awkward_data) -> Catalog:
    return Catalog.over_exports(spark, awkward_data)


@pytest.mark.parametrize("name", MODELS)
def test_model_plan_has_no_cross_join_python_udf_or_single_partition_exchange(
    models, plan_of, name
):
    assert not re.findall(
        "CartesianProduct|NestedLoop|Python|Arrow|Exchange SinglePartition",
        plan_of(models[name]),
    )


def test_report_scans_only_required_tables_and_columns(spark, awkward_data, plan_of):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = plan_of(analytics.price_band_mix(spark, awkward_data))
    scans = dict(
        re.findall(
            r"src_(\w+)\.parquet.*ReadSchema: struct<(.*)>", plan.replace(":string", "")
        )
    )
    assert scans == {
        "order_items": "order_id,product_id,price",
        "orders": "order_id,customer_id,order_status",
        "customers": "customer_id",
        "products": "product_id",
    }


def test_filtering_parsed_messages_does_not_reparse(spark, awkward_data, plan_of):
    plan = plan_of(
        parse_order_messages(spark, awkward_data).where(
            "reject_reason IS NULL AND items_value > 0"
        )
    )
    assert plan.count("StructField(event_time,") == 1


@pytest.mark.parametrize(
    ("batch_rows", "broadcast"), [(10, True), (joins.MAX_BROADCAST_KEYS + 1, False)]
)
def test_prefilter_broadcasts_small_batches_and_shuffles_large_ones(
    spark, plan_of, batch_rows, broadcast
):
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        plan = plan_of(
            joins.prefilter_by_batch_keys(
                spark.range(10**12), spark.range(batch_rows), "id", batch_rows
            )
        )
    assert ("BroadcastExchange" in plan, "hashpartitioning" in plan) == (
        broadcast,
        not broadcast,
    )


@pytest.mark.parametrize("size", [0, 500, 5000])
def test_lookup_reads_one_bucket_per_key_regardless_of_table_size(spark, plan_of, size):
    table = BucketedLookupTable(
        spark.range(size).selectExpr("id DIV 2 AS key", "id"), "key", bucket_rows=100
    )
    batch_df = spark.range(4).selectExpr("nullif(id % 3, 2) AS key")
    assert sorted(row.id for row in table.rows_for(batch_df, 4).collect()) == list(
        range(min(size, 4))
    )
    assert table.buckets_for(batch_df).count() < 400
    assert not size or re.search(
        r"PartitionFilters: \[[^]]*key_bucket", plan_of(table.rows_for(batch_df, 4))
    )


def _versions(rows: DataFrame) -> DataFrame:
    return history.build_scd2_versions(rows, ["key"], "at", "value")


OPERATORS = {
    "type 2 versions": _versions,
    "point-in-time join": lambda rows: history.point_in_time_join(
        rows, _versions(rows), "key", "at", ["is_current"]
    ),
    "table-wide tiles": lambda rows: with_global_ntile(rows, "tile", ["key", "at"], 4),
    "group aggregates": lambda rows: with_group_aggregates(
        rows, "key", total=F.sum("at")
    ),
    "semi join": lambda rows: joins.semi_join(rows, rows, "key"),
    "latest rows": lambda rows: merge.get_latest_rows(
        rows.withColumn("load", F.col("key") % 2), "key", "load"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_split_across_partitions(spark, name):
    skewed_df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS at", "md5(string(id)) AS value"
    )
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        partition_ids = (
            OPERATORS[name](skewed_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert len(partition_ids) == ROW_COUNT
    assert partition_ids.value_counts().max() < ROW_COUNT / 8
