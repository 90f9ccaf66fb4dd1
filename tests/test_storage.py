"""Tests for atomic table commits and table contract enforcement."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakemart.session import create_small_dataframe
from lakemart.storage import tables
from lakemart.storage.contracts import SchemaMismatch, TableContract
from lakemart.storage.tables import ConcurrentWriteError, TableStore
from tests.support import assert_same_rows

CONTRACT = TableContract("id int, name string", required=("name",), key=("id",))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


def _reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.folder.path)


def test_interrupted_transaction_leaves_tables_unchanged(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5))
        raise KeyboardInterrupt
    assert list(_reopen_store(store).snapshot().tables) == ["a"]
    assert _reopen_store(store).read("a").count() == 1


def test_readers_keep_snapshot_when_table_is_overwritten_from_itself(spark, store):
    before_df = store.replace("a", spark.range(3))
    after_df = store.replace("a", before_df.selectExpr("id + 10 AS id"))
    assert_same_rows(before_df, zip([0, 1, 2]))
    assert_same_rows(after_df, zip([10, 11, 12]))
    assert [Path(folder).name for folder in store.unused_folders()] == [
        Path(before_df.inputFiles()[0]).parent.name
    ]


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    stored_df = store.replace(
        "a",
        spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint"),
    )
    assert_same_rows(stored_df, zip(range(100)))
    assert store.snapshot().row_count("a") == 100


def test_overwriting_partition_with_no_rows_empties_it(spark, store):
    partition_col = F.col("id").cast("string")
    with store.transaction() as txn:
        txn.replace_partitioned("a", spark.range(3), partition_col)
        assert txn.replace_partitions(
            "a", spark.range(1, 2), partition_col, ["1", "2"]
        ) == {"1": 1, "2": 0}
    assert_same_rows(store.read("a"), zip([0, 1]))
    assert_same_rows(store.snapshot().read("a", ["1"]), zip([1]))


def test_appends_are_compacted_without_losing_rows(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_PACK", 4)
    for i in range(9):
        with store.transaction() as txn:
            txn.append("a", spark.range(i, i + 1, numPartitions=1))
    snapshot = _reopen_store(store).snapshot()
    assert (
        snapshot.version,
        snapshot.row_count("a"),
        len(snapshot.partitions("a")),
    ) == (9, 9, 3)
    assert_same_rows(snapshot.read("a"), zip(range(9)))


def test_append_rejects_mismatched_column_types(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(SchemaMismatch, match="column id is int, not bigint"):
        store.begin().append("a", spark.range(1).selectExpr("int(id) AS id"))


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    first_txn = store.begin()
    second_txn = _reopen_store(store).begin()
    third_txn = _reopen_store(store).begin()
    for txn, name in ((first_txn, "a"), (second_txn, "b"), (third_txn, "a")):
        txn.replace(name, spark.range(1))
    first_txn.commit()
    second_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        third_txn.commit()
    assert store.snapshot().tables == {
        "a": first_txn.tables["a"],
        "b": second_txn.tables["b"],
    }


@pytest.mark.parametrize(
    ("rows", "schema", "outcome", "violations", "reason"),
    [
        ([(1,)], "id int", "schema_mismatch", None, "column name is missing"),
        (
            [(1, "a", 1)],
            "id int, name string, x int",
            "schema_mismatch",
            None,
            "column x is not declared",
        ),
        (
            [("a", 1)],
            "name string, id int",
            "schema_mismatch",
            None,
            "not in the declared order",
        ),
        (
            [(1, None), (1, None)],
            CONTRACT.columns,
            "null_violation",
            2,
            "required name",
        ),
        (
            [(1, "a"), (1, "b"), (1, "c")],
            CONTRACT.columns,
            "key_violation",
            1,
            "key id",
        ),
    ],
)
def test_rows_violating_contract_are_not_committed(
    spark, store, rows, schema, outcome, violations, reason
):
    assert (
        store.offer(
            "a",
            create_small_dataframe(spark, [(9, "kept")], CONTRACT.columns),
            CONTRACT,
        ).outcome
        == "written"
    )
    result = store.offer("a", create_small_dataframe(spark, rows, schema), CONTRACT)
    assert result[:3] == (outcome, violations, 1)
    assert reason in result.reason
    assert_same_rows(_reopen_store(store).read("a"), [(9, "kept")])


def test_stored_tables_are_queryable_as_views(spark, warehouse):
    warehouse.raw.replace("numbers", spark.range(2))
    warehouse.marts.replace("totals", spark.range(3))
    assert warehouse.create_views() == ["raw_numbers", "totals"]
    assert spark.sql("SELECT * FROM raw_numbers JOIN totals USING (id)").count() == 2


def test_views_support_partition_pruning(spark, warehouse):
    month_col = F.concat(F.lit("month +"), F.col("id").cast("string"))
    with warehouse.marts.transaction() as txn:
        txn.replace_partitioned("sales", spark.range(3), month_col)
        txn.replace_partition("sales", "month +3", spark.range(3, 4))
    warehouse.create_views()
    assert_same_rows(spark.table("sales"), [(i, f"month +{i}") for i in range(4)])

    # Deliberately corrupt this file so that any query that opens it fails.
    folder = warehouse.marts.folder.path_of(txn.partitions("sales")["month +0"].folder)
    next(Path(folder).glob("*.parquet")).write_bytes(b"damaged")
    assert_same_rows(
        spark.sql("SELECT id FROM sales WHERE partition_key >= 'month +2'"), zip([2, 3])
    )
