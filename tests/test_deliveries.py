"""Tests for header validation, checksums and lossless CSV parsing. All file contents are synthetic."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakemart.session import create_small_dataframe, temporary_settings
from lakemart.sources import deliveries, queries
from lakemart.sources.exports import FILE_ARCHIVE_SCHEMA
from lakemart.sources.landing import LandingError, inspect_landing, land
from lakemart.sources.registry import SOURCES
from lakemart.sources.unreadable import QUARANTINE_TABLE
from tests.made_up_shop import ShopDataBuilder, to_csv_text, build_minimal_shop
from tests.support import assert_same_rows, column

LOCAL, ENGLISH = SOURCES["category_translation"].columns
REVIEWS_SOURCE = SOURCES["order_reviews"]


def _create_file_archive_df(spark, contents, source="category_translation"):
    rows = [
        (file_id, source, datetime(2018, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return create_small_dataframe(spark, rows, FILE_ARCHIVE_SCHEMA)


def _generate_edge_case_reviews() -> list[tuple]:
    """Generate random review rows from characters that commonly break CSV parsers."""
    rng = random.Random(3)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        "🙂",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "\u2028",
    ]

    def generate_field() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randrange(4))) or None

    rows = [tuple(generate_field() for _ in REVIEWS_SOURCE.columns) for _ in range(200)]
    return [
        *rows,
        rows[0],
        ("long", "o", "5", None, 'word, "word"\n' * 3000, None, None),
    ]


def test_register_files_validates_headers(spark, warehouse):
    header_cases = {
        f"{LOCAL},{ENGLISH}\na,b,c": (True, "", "", True),
        f'\ufeff"{LOCAL}", {ENGLISH}\t\r\n': (True, "", "", True),
        f"{ENGLISH},{LOCAL}": (False, "", "", True),
        f"{LOCAL},english": (False, ENGLISH, "english", False),
        f'{LOCAL},{ENGLISH},"x,y",z,z': (False, "", "x,y,z,z", False),
        f"{LOCAL.upper()},{ENGLISH}": (False, LOCAL, LOCAL.upper(), False),
        f"\n{LOCAL},{ENGLISH}": (False, f"{LOCAL},{ENGLISH}", "", False),
        "": (False, f"{LOCAL},{ENGLISH}", "", False),
    }
    registered_df = deliveries.register_files(
        warehouse.intake, _create_file_archive_df(spark, header_cases)
    )
    expected = [
        (*result, hashlib.sha256(content.encode()).hexdigest())
        for content, result in header_cases.items()
    ]
    assert_same_rows(
        registered_df.select(*deliveries.HEADER_VALIDATION_COLUMNS, "sha256"), expected
    )
    assert sorted(column(warehouse.intake.read("manifest"), "file_id")) == [0, 1]


@pytest.mark.usefixtures("either_key_path")
def test_skips_file_only_if_it_matches_latest_accepted_file(spark):
    a, b = (f"{LOCAL},{ENGLISH}\n{name},x\n" for name in "ab")
    actions_df = deliveries.decide_load_actions(
        deliveries.inspect_files(
            _create_file_archive_df(spark, [a, "drifted", a, b, a])
        )
    )
    assert column(actions_df.orderBy("file_id"), "action") == [
        "loaded",
        "rejected",
        "skipped",
        "loaded",
        "loaded",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_archived_files_are_parsed_losslessly(spark, tmp_path, line_end):
    rows = _generate_edge_case_reviews()
    content = "\ufeff" + to_csv_text(
        [REVIEWS_SOURCE.columns, [], ["too", "few"], list("toomany!"), *rows], line_end
    )
    shop = ShopDataBuilder().add(
        "landed_files",
        1,
        "order_reviews",
        datetime(2018, 1, 1),
        content.removesuffix(line_end),
    )
    shop.add(
        "landed_files", 2, "order_reviews", datetime(2018, 1, 1), "drifted" + content
    )
    expected = [(1, True, *row) for row in rows] + [(1, False, *[None] * 7)] * 2
    assert_same_rows(
        queries.read_landed_reviews(spark, shop.export(tmp_path)), expected
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 100])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_landed_files_are_parsed_losslessly(
    spark, tmp_path, line_end, whole_file_bytes
):
    rows = _generate_edge_case_reviews()
    (tmp_path / "order_reviews.csv").write_bytes(
        to_csv_text([REVIEWS_SOURCE.columns, *rows, []], line_end).encode("utf-8-sig")
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        source = inspect_landing(spark, tmp_path, ["order_reviews"], whole_file_bytes)[
            "order_reviews"
        ]
        assert_same_rows(source.read(spark), rows)


def test_landing_round_trip_preserves_rows(spark, tmp_path):
    rows = _generate_edge_case_reviews()
    land(
        create_small_dataframe(spark, rows, REVIEWS_SOURCE.schema).repartition(3),
        tmp_path,
        "order_reviews",
        byte_order_mark=True,
    )
    assert_same_rows(
        inspect_landing(spark, tmp_path, ["order_reviews"])["order_reviews"].read(
            spark
        ),
        rows,
    )


def test_large_file_is_hashed_and_read_in_multiple_partitions(spark, tmp_path):
    rows = [(f"name {i}", 'a "quoted", name') for i in range(300)]

    def land_and_inspect(records):
        (tmp_path / "category_translation.csv").write_text(
            to_csv_text([(LOCAL, ENGLISH), *records])
        )
        return inspect_landing(
            spark, tmp_path, ["category_translation"], whole_file_bytes=100
        )["category_translation"]

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert land_and_inspect(rows[1:]).checksum != land_and_inspect(rows).checksum
        source = land_and_inspect(rows)
        assert source.read(spark).select(F.spark_partition_id()).distinct().count() > 3
        assert_same_rows(source.read(spark), rows)
    assert land_and_inspect(rows).checksum == source.checksum


def test_checksum_depends_on_line_order_but_not_split_threshold(spark, tmp_path):
    def compute_checksum(*comments: str) -> str:
        rows = [
            (review_id, "o", 5, None, text, None, None)
            for review_id, text in enumerate(["ok"] * 200 + [*comments])
        ]
        (tmp_path / "order_reviews.csv").write_bytes(
            to_csv_text([REVIEWS_SOURCE.columns, *rows]).encode("utf-8-sig")
        )
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
            whole, split = (
                inspect_landing(spark, tmp_path, ["order_reviews"], threshold)
                for threshold in (10**6, 100)
            )
        assert whole["order_reviews"].checksum == split["order_reviews"].checksum
        return whole["order_reviews"].checksum

    assert compute_checksum("a\ngood\n\nz", "b\nbad\n\nz") != compute_checksum(
        "a\nbad\n\nz", "b\ngood\n\nz"
    )


@pytest.mark.parametrize("whole_file_bytes", [10**6, 10])
def test_handles_mixed_line_endings_and_determines_splitting_per_file(
    spark, tmp_path, whole_file_bytes
):
    contents = [
        '\na,b\r\nc,\r\n\r\nd,"e"\r\nf,g\n',
        "\r\nh,i\r\nj,k\n",
        '\n"l\r\nm",n\r\n',
        '\r\no,"p\r"\r\nq,r\r\n',
    ]
    (source_dir := tmp_path / "category_translation").mkdir()
    for i, content in enumerate(contents):
        (source_dir / f"file {i}.csv").write_bytes(
            f"{LOCAL},{ENGLISH}{content}".encode()
        )
    source = inspect_landing(
        spark, tmp_path, ["category_translation"], whole_file_bytes
    )["category_translation"]
    expected = [
        "ab",
        ("c", None),
        "de",
        "fg",
        "hi",
        "jk",
        ("l\r\nm", "n"),
        ("o", "p\r"),
        "qr",
    ]
    assert_same_rows(source.read(spark), expected)
    assert len(source.split_files) == (2 if whole_file_bytes == 10 else 0)


def test_landing_error_lists_all_invalid_sources(spark, tmp_path):
    landing_dir = build_minimal_shop().land(tmp_path)
    (tmp_path / "sellers.csv").write_text("")
    (tmp_path / "category_translation.csv").write_text(f"{LOCAL},english\n")
    with pytest.raises(
        LandingError,
        match=rf"sellers.csv.*missing \[{ENGLISH}\], unexpected \[english\]",
    ):
        inspect_landing(spark, landing_dir)
    with pytest.raises(LandingError, match="orders.csv"):
        inspect_landing(spark, tmp_path / "nowhere")


def test_field_count_mismatch_fails_read_instead_of_shifting_values(spark, tmp_path):
    (tmp_path / "category_translation.csv").write_text(f"{LOCAL},{ENGLISH}\na,b,c\n")
    source = inspect_landing(spark, tmp_path, ["category_translation"])[
        "category_translation"
    ]
    with pytest.raises(Exception, match="without exactly 2 fields"):
        source.read(spark).select(LOCAL).collect()


def test_unparseable_value_quarantines_full_source_row(spark, warehouse, tmp_path):
    shop = (
        ShopDataBuilder()
        .add("order_payments", "o1", " 1 ", "card", "", " 12,50")
        .add("order_payments", "o2", "2.5")
    )
    report_df = queries.quarantine_unreadable_values(
        spark, shop.export(tmp_path), warehouse.root
    )
    assert_same_rows(
        report_df, [("src_order_payments", "payment_value", " 12,50", "money", 1)]
    )
    [quarantined_row] = warehouse.intake.read(QUARANTINE_TABLE).collect()
    assert (quarantined_row.column_name, quarantined_row.source_row["order_id"]) == (
        "payment_value",
        "o1",
    )
