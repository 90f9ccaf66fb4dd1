"""Tests for the streaming job: restarts, crash recovery, watermarks and independence from micro-batch boundaries.

All messages are synthetic.
"""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakemart.models.catalog import Catalog
from lakemart.session import create_small_dataframe, temporary_settings
from lakemart.sources.exports import MESSAGE_ARCHIVE_SCHEMA
from lakemart.storage.files import Folder
from lakemart.storage.tables import Snapshot
from lakemart.streaming import queries
from lakemart.streaming.job import OrderStreamJob, StreamTables, stopping
from lakemart.streaming.order_fact import OrderFactUpdater
from lakemart.streaming.order_state import track_order_state
from lakemart.streaming.transport import (
    replay,
    text_history,
    text_stream,
    topic_options,
)
from lakemart.streaming.verification import verify_daily_totals
from tests.made_up_shop import make_event_message, build_minimal_shop
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a function that writes messages to a new file, which the job reads as one micro-batch."""

    def write_batch(*messages: str) -> None:
        file_number = len(list(inbox.iterdir())) + 1
        path = inbox / f"{file_number}.jsonl"
        path.write_text("".join(f"{message}\n" for message in messages))
        os.utime(path, (file_number, file_number))

    return write_batch


@pytest.fixture
def job(spark, inbox, tmp_path) -> OrderStreamJob:
    messages_df = text_stream(spark, str(inbox))
    return OrderStreamJob(
        messages_df,
        StreamTables(spark, str(tmp_path / "tables")),
        str(tmp_path / "checkpoints"),
    )


@pytest.fixture
def reads(monkeypatch) -> list[tuple[str, int]]:
    """Record each table read as (table name, total rows in the partitions read)."""
    recorded_reads, original_read = [], Snapshot.read

    def record_read(snapshot: Snapshot, name: str, partitions=None):
        metadata = snapshot.partitions(name)
        recorded_reads.append(
            (
                name,
                sum(
                    metadata[key].rows
                    for key in metadata
                    if partitions is None or key in partitions
                ),
            )
        )
        return original_read(snapshot, name, partitions)

    monkeypatch.setattr(Snapshot, "read", record_read)
    return recorded_reads


def _make_purchase_event(event_id: str, day_hour: str) -> str:
    return make_event_message(
        event_id,
        f"order-{event_id}",
        "purchased",
        f"2017-01-{day_hour}:00:00",
        items_value=10.5,
    )


def _get_batch_log_counts(job: OrderStreamJob):
    columns = [
        "batch_id",
        "rows_in",
        "rows_valid",
        "rows_quarantined",
        "rows_new_events",
    ]
    return job.tables.batch_log().filter("query = 'order_events'").select(*columns)


def test_crash_during_write_does_not_commit_partial_batch(job, deliver):
    def crash(txn, new_events):
        raise RuntimeError("power cut")

    deliver(_make_purchase_event("a", "01T10"), "junk")
    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, followers=[crash]).run()
    assert not job.tables.event_store.snapshot().tables
    assert not job.messages.sparkSession.streams.active
    job.start_events().awaitTermination()
    assert_same_rows(
        job.tables.order_state().select("order_id", "last_batch_id"), [("order-a", 0)]
    )


def test_cache_eviction_mid_batch_does_not_lose_events(spark, job, deliver):
    def clear_cache(txn, new_events):
        spark.catalog.clearCache()

    deliver(_make_purchase_event("a", "01T10"))
    deliver(
        _make_purchase_event("a", "01T11"),
        _make_purchase_event("b", "01T12"),
        _make_purchase_event("b", "01T09"),
    )
    replace(
        job, followers=[clear_cache, track_order_state]
    ).start_events().awaitTermination()
    expected = [
        ("order-a", datetime(2017, 1, 1, 10)),
        ("order-b", datetime(2017, 1, 1, 12)),
    ]
    assert_same_rows(job.tables.events().select("order_id", "event_time"), expected)
    assert_same_rows(
        job.tables.order_state().select("order_id", "purchased_at"), expected
    )


def test_daily_totals_are_emitted_after_watermark_passes_across_runs(job, deliver):
    def read_daily_totals():
        return job.tables.daily_purchases().drop("batch_id")

    assert job.run().last_watermark is None

    deliver(
        _make_purchase_event("a", "01T00"),
        _make_purchase_event("b", "01T23"),
        _make_purchase_event("a", "01T00"),
    )
    deliver(_make_purchase_event("c", "06T10"), _make_purchase_event("a", "01T00"))
    first_run = job.run()
    assert (
        first_run.messages_read,
        first_run.event_batches,
        first_run.last_watermark,
    ) == (5, 2, datetime(2017, 1, 3, 10))
    assert_same_rows(read_daily_totals(), [(date(2017, 1, 1), 2, 21, 0)])

    deliver(
        _make_purchase_event("late", "01T12"),
        _make_purchase_event("d", "06T12"),
        _make_purchase_event("e", "10T00"),
    )
    second_run = job.run()
    assert (
        second_run.messages_read,
        second_run.late_rows_dropped,
        second_run.last_watermark,
    ) == (3, 1, datetime(2017, 1, 7))
    assert_same_rows(
        read_daily_totals(),
        [(date(2017, 1, 1), 2, 21, 0), (date(2017, 1, 6), 2, 21, 0)],
    )
    assert job.tables.events().count() == 6

    idle_run = job.run()
    assert (idle_run.run_number, idle_run.messages_read, idle_run.last_watermark) == (
        4,
        0,
        second_run.last_watermark,
    )


def test_duplicates_with_different_event_times_count_once_and_advance_watermark(
    job, deliver
):
    deliver(*[_make_purchase_event("a", f"{day:02}T10") for day in (2, 9, 1, 5)])
    assert job.run().last_watermark == datetime(2017, 1, 6, 10)
    assert_same_rows(
        job.tables.daily_purchases().select("purchase_date", "orders"),
        [(date(2017, 1, 2), 1)],
    )


@pytest.mark.parametrize("arrow_rows", [1, 10_000])
def test_late_duplicate_does_not_suppress_on_time_purchase(
    spark, job, deliver, arrow_rows
):
    deliver(_make_purchase_event("a", "15T10"))
    deliver(_make_purchase_event("b", "16T10"))
    deliver(
        _make_purchase_event("x", "02T10"),
        _make_purchase_event("x", "17T10"),
        _make_purchase_event("y", "17T10"),
        _make_purchase_event("y", "02T10"),
    )
    deliver(_make_purchase_event("c", "30T10"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_rows}
    ):
        query = job.start_daily()
    query.awaitTermination()
    daily_df = job.tables.daily_purchases().selectExpr("day(purchase_date)", "orders")
    assert_same_rows(daily_df, [(15, 1), (16, 1), (17, 2)])


def test_micro_batches_do_not_read_stored_tables_as_history_grows(
    job, deliver, monkeypatch
):
    monkeypatch.setattr(
        Snapshot, "read", lambda *_: pytest.fail("a stored table was read")
    )
    for event_count in (10, 100, 1000):
        deliver(
            *[_make_purchase_event(str(i), "01T10") for i in range(event_count)], "junk"
        )
    job.start_events().awaitTermination()
    monkeypatch.undo()
    assert_same_rows(
        _get_batch_log_counts(job),
        [(0, 11, 10, 1, 10), (1, 101, 100, 1, 90), (2, 1001, 1000, 1, 900)],
    )
    assert job.tables.quarantine().count() == 1


def test_watermark_persists_after_stop_and_verification_detects_mismatched_days(
    spark, job, inbox, deliver
):
    deliver(_make_purchase_event("a", "01T10"), _make_purchase_event("b", "20T10"))
    history_df = text_history(spark, str(inbox))
    job = replace(job, delay=timedelta(minutes=10), trigger_interval="0 seconds")
    assert verify_daily_totals(
        job.tables.last_watermark(), job.tables.daily_purchases(), history_df
    ).watermark_missing
    with stopping(job.start_daily()) as query:
        query.processAllAvailable()
    watermark = job.tables.last_watermark()
    daily_df = job.tables.daily_purchases()
    assert (query.name, watermark) == ("daily_purchases", datetime(2017, 1, 20, 9, 50))
    assert (
        job.tables.run_metrics().isEmpty()
        and verify_daily_totals(watermark, daily_df, history_df).passed
    )

    shifted_result = verify_daily_totals(
        watermark,
        daily_df.selectExpr("purchase_date + 1 AS purchase_date", "orders"),
        history_df,
    )
    assert not shifted_result.passed and shifted_result.verdicts == {
        "missing": 1,
        "surplus": 1,
    }


def test_compaction_preserves_rows_and_deletes_only_files_from_current_run(
    spark, job, deliver, tmp_path
):
    deliver(_make_purchase_event("a", "01T10"), "junk")
    deliver(
        make_event_message("a2", "order-a", "shipped", "2017-01-02T00:00:00"),
        _make_purchase_event("b", "01T11"),
    )
    job.start_events().awaitTermination()
    readers = [job.tables.events, job.tables.quarantine, job.tables.order_state]
    rows_before = [read().collect() for read in readers]
    assert job.tables.event_store.disk_usage("order_state")[0] == 3
    assert job.tables.compact() == [] and job.tables.event_store.disk_usage(
        "order_state"
    ) == (2, 1)

    unreferenced_folders = StreamTables(spark, str(tmp_path / "tables")).compact()
    assert len(unreferenced_folders) == 3 and all(
        map(os.path.isdir, unreferenced_folders)
    )
    deliver(_make_purchase_event("a", "01T12"), "junk")
    job.start_events().awaitTermination()
    for read, expected in zip(readers, rows_before, strict=True):
        assert_same_rows(read(), expected)


@pytest.mark.parametrize(
    ("retention", "copies"), [(timedelta(0), 2), (timedelta(hours=1), 3)]
)
def test_running_stream_deletes_superseded_files_after_retention_period(
    spark, job, deliver, retention, copies
):
    for event_id in "abc":
        deliver(_make_purchase_event(event_id, "01T10"))
    callbacks = [lambda txn, _: txn.replace("rewritten", spark.range(1))]
    replace(
        job, followers=callbacks, retention=retention
    ).start_events().awaitTermination()
    assert (
        job.tables.event_store.disk_usage("rewritten")[0],
        job.tables.events().count(),
    ) == (copies, 3)


def test_events_fill_only_null_milestones_in_order_fact(
    spark, job, deliver, warehouse, tmp_path
):
    shop = build_minimal_shop().order("b", "2016-12-01 00:00:00")
    shop.order(
        "a",
        "2017-01-01 00:00:00",
        later_times=["2017-01-01 01:00:00", None, None, "2017-01-02 00:00:00"],
    )
    warehouse.marts.replace(
        "fct_orders",
        Catalog.over_exports(spark, shop.export(tmp_path / "data"))["fct_orders"],
    )
    deliver(
        make_event_message(1, "a", "approved", "2017-01-09T00:00:00"),
        make_event_message(2, "b", "approved", "2017-01-09T00:00:00"),
    )
    deliver(
        make_event_message(3, "a", "delivered", "2017-01-04T00:00:00"),
        make_event_message(4, "unknown", "shipped", "2017-01-04T00:00:00"),
    )
    deliver(make_event_message(5, "a", "delivered", "2017-01-02T00:00:00"))
    replace(
        job, followers=[OrderFactUpdater(warehouse.marts)]
    ).start_events().awaitTermination()
    updated_df = warehouse.marts.read("fct_orders").selectExpr(
        "order_id", "day(approved_at)", "delivery_days", "is_late"
    )
    assert_same_rows(updated_df, [("a", 1, 3.0, True), ("b", 9, None, None)])
    assert warehouse.marts.snapshot().version == 3


def test_fact_updates_read_only_affected_partitions_and_detect_rebuild(
    spark, job, deliver, warehouse, tmp_path, reads
):
    def build_order_fact(*order_ids: str) -> None:
        shop = build_minimal_shop()
        for month, order_id in enumerate(order_ids, 1):
            shop.order(order_id, f"2017-{month:02}-01 00:00:00")
        data_dir = shop.export(tmp_path / "".join(order_ids))
        warehouse.marts.replace(
            "fct_orders", Catalog.over_exports(spark, data_dir)["fct_orders"]
        )

    def approve_and_get_max_rows_read(order_id: str) -> int:
        deliver(
            make_event_message(order_id, order_id, "approved", "2017-06-09T00:00:00")
        )
        reads.clear()
        job.start_events().awaitTermination()
        return max(row_count for _, row_count in reads)

    job = replace(job, followers=[OrderFactUpdater(warehouse.marts)])
    build_order_fact("a", "b")
    assert [approve_and_get_max_rows_read(order_id) for order_id in "ab"] == [2, 1]
    build_order_fact("a", "b", "c")
    assert approve_and_get_max_rows_read("c") == 3
    assert_same_rows(
        warehouse.marts.read("fct_orders")
        .filter("approved_at IS NOT NULL")
        .select("order_id"),
        [("c",)],
    )


def test_replay_preserves_order_and_batch_size_without_setting_mtimes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "set_modified")
    batches = []
    stream_df = replay(
        spark.range(10).selectExpr("id * 7 % 10 AS n"),
        ["n"],
        str(tmp_path / "replay"),
        4,
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: batches.append(sorted(n for (n,) in df.collect()))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]
    assert topic_options("broker", "orders")["maxOffsetsPerTrigger"] == "5000"


def test_backlog_job_scales_shuffle_partitions_to_batch_size_and_uses_rocksdb(
    spark, tmp_path
):
    rows = [
        (i, datetime(2017, 1, 9), _make_purchase_event(event_id, "01T10"))
        for i, event_id in enumerate("abaca")
    ]
    job = OrderStreamJob.over_backlog(
        create_small_dataframe(spark, rows, MESSAGE_ARCHIVE_SCHEMA), str(tmp_path), 2
    )
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 200, provider_key: ""}
    ):
        spark.conf.unset(provider_key)
        active_queries = [job.start_events(), job.start_daily()]
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get(provider_key, None),
        ) == ("200", None)
    for query in active_queries:
        query.awaitTermination()
        state_operators = query.lastProgress.stateOperators
        assert {
            (op.numShufflePartitions, "rocksdbPutCount" in op.customMetrics)
            for op in state_operators
        } == {(1, True)}
    assert_same_rows(
        _get_batch_log_counts(job), [(0, 2, 2, 0, 2), (1, 2, 2, 0, 1), (2, 1, 1, 0, 0)]
    )


def _make_late_shipment_events(order_id: str, attempt: int = 1) -> list[str]:
    event_times = {
        "approved": "2017-01-01T00:00:00",
        "shipped": f"2017-02-0{attempt}T00:00:00",
    }
    return [
        make_event_message(
            f"{order_id}-{event_type}-{attempt}", order_id, event_type, ts
        )
        for event_type, ts in event_times.items()
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_streamed_daily_totals_are_bounded_by_on_time_and_full_batch_counts(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    streamed = {
        row.purchase_date: row
        for row in queries.stream_daily_purchases(spark, data_dir).collect()
    }
    finalized = {
        row.purchase_date: row
        for row in run_sql_definition(data_dir, "daily_purchases_recount")
        if row.is_final
    }
    assert (
        {day for day in finalized if finalized[day].on_time_orders}
        <= streamed.keys()
        <= finalized.keys()
    )
    for day, totals in streamed.items():
        assert finalized[day].on_time_orders <= totals.orders <= finalized[day].orders
        if totals.orders == finalized[day].orders:
            assert (totals.items_value, totals.freight_value) == (
                finalized[day].items_value,
                finalized[day].freight_value,
            )
