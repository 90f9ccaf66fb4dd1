"""Tests that monthly loads support compressed files and avoid shuffling other months' rows. All orders are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from lakemart.session import create_small_dataframe
from lakemart.sources import order_load
from lakemart.sources.landing import LandingError, inspect_landing, land
from lakemart.sources.order_load import DEPENDENT_SOURCES, Interval, load_order_batches
from lakemart.sources.registry import SOURCES
from tests.made_up_shop import build_minimal_shop
from tests.support import assert_same_rows


def test_monthly_load_joins_only_target_month_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    shop = build_minimal_shop().order("new", "2018-02-10 10:00:00")
    join_input_counts = {}
    original_join = order_load.rows_of_orders
    for i in range(20):
        shop.order(f"old-{i}", "2018-01-10 10:00:00")

    def count_and_join(df, source, batch_orders):
        join_input_counts[source] = df.count()
        return original_join(df, source, batch_orders)

    monkeypatch.setattr(order_load, "rows_of_orders", count_and_join)
    manifest = inspect_landing(spark, shop.land(tmp_path / "landing"))
    loads = load_order_batches(
        warehouse.raw, manifest, [Interval(date(2018, 2, 1), date(2018, 3, 1))]
    )
    assert join_input_counts == {
        load.table_name: load.rows_loaded
        for load in loads
        if load.table_name in DEPENDENT_SOURCES
    }
    assert join_input_counts["order_items"] == join_input_counts["customers"] == 1


@pytest.mark.parametrize("whole_file_bytes", [1, 1_000_000])
def test_gzip_files_are_validated_and_read_like_uncompressed_files(
    spark, tmp_path, whole_file_bytes
):
    source_name = "category_translation"

    def land_and_inspect(df, subdir: str):
        land(
            df.coalesce(1),
            tmp_path / subdir,
            source_name,
            byte_order_mark=True,
            gzip=True,
        )
        assert list((tmp_path / subdir / source_name).glob("*.csv.gz"))
        return inspect_landing(
            spark, str(tmp_path / subdir), [source_name], whole_file_bytes
        )[source_name]

    checksums = set()
    for i, text in enumerate([" pipás ", 'two\r\n"lines"', "ends in a return\r"]):
        records = [("a", text), ("b", None)]
        df = create_small_dataframe(spark, records, SOURCES[source_name].schema)
        source = land_and_inspect(df, str(i))
        assert_same_rows(source.read(spark), records)
        checksums.add(source.checksum)
    assert (
        len(checksums) == 3
        and land_and_inspect(df, "again").checksum == source.checksum
    )
    with pytest.raises(LandingError, match="unexpected"):
        land_and_inspect(df.toDF("a", "b"), "drifted")
