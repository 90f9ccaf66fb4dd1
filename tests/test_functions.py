"""Tests for string parsing, key generation and exact arithmetic."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lakemart.functions import measures, times, values
from lakemart.functions.keys import date_key, surrogate_key
from lakemart.session import create_small_dataframe
from tests.support import column

PARSING_CASES = {
    values.to_time: {
        " 2018-01-31 23:59:59 ": datetime(2018, 1, 31, 23, 59, 59),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2018-02-30 00:00:00": None,
        "2018-01-01 24:00:00": None,
        "2018-01-01": None,
        "2018-01-01T00:00:00": None,
        "2018-01-01 00:00:00Z": None,
        "2018-01-01 00:00:00\n": None,
    },
    values.to_money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999999": Decimal("1.00"),
        " +.5 ": Decimal("0.50"),
        "1E3": Decimal("1000.00"),
        "1e00002 ": Decimal("100.00"),
        "5e-000000000003": Decimal("0.01"),
        "1e-10000": Decimal("0.00"),
        "-1e-99999999999": Decimal("0.00"),
        "0e50": Decimal("0.00"),
        "1e99999999999": None,
        f"0.{'0' * 20_000}7e20001": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "49,90": None,
        "\t1": None,
        "NaN": None,
        "١٢": None,
    },
    values.to_int: {
        "2.0": 2,
        "2.5": 3,
        "-2.5": -3,
        "7.": 7,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
    },
    values.to_number: {
        "-23.12345678901234": Decimal("-23.12345678901234"),
        "1e-3": Decimal("0.001"),
        "-": None,
    },
}
CLEANING_CASES = {
    values.clean_zip: {"4120": "04120", " 04120-120": "04120", "": "00000"},
    values.clean_lower: {" SÃO  JOSÉ ": "são  josé", "\tA": "\ta", " ": ""},
    values.clean_upper: {" sp": "SP"},
    values.blank_to_null: {" a ": "a", "  ": None},
}


def _apply_column_function(spark, column_fn, inputs) -> dict:
    return dict(
        create_small_dataframe(spark, zip(inputs), "text string")
        .select("text", column_fn("text"))
        .collect()
    )


@pytest.mark.parametrize("reader", PARSING_CASES)
def test_invalid_and_blank_strings_parse_to_null(spark, reader):
    expected = PARSING_CASES[reader] | {"": None, "  ": None, "n/a": None, None: None}
    assert _apply_column_function(spark, reader, expected) == expected


def test_range_check_uses_unrounded_value(spark):
    def is_in_range(column_name: str):
        return values.is_within(
            column_name, values.to_number(column_name), Decimal("-70.5"), Decimal("-30")
        )

    in_range = [
        "-70.5",
        "-3e1",
        "-030.000",
        f"-30.{'0' * 25}1",
        f"-70.4{'9' * 25}",
        "-50",
    ]
    out_of_range = [f"-70.5{'0' * 25}1", f"-29.{'9' * 25}", "30"]
    assert _apply_column_function(
        spark, is_in_range, in_range + out_of_range
    ) == dict.fromkeys(in_range, True) | dict.fromkeys(out_of_range, False)


@pytest.mark.parametrize("cleaner", CLEANING_CASES)
def test_cleaning_trims_only_spaces_and_preserves_nulls(spark, cleaner):
    expected = CLEANING_CASES[cleaner] | {None: None}
    assert _apply_column_function(spark, cleaner, expected) == expected


def test_surrogate_key_hashes_concatenated_column_values(spark):
    df = create_small_dataframe(
        spark,
        [("ana", datetime(2017, 10, 15, 0, 30), None)],
        "a string, b timestamp_ntz, c string",
    )
    expected = hashlib.md5(b"ana|2017-10-15 00:30:00|~null~").hexdigest()
    assert df.select(surrogate_key("a", "b", "c")).collect() == [(expected,)]


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        (24689, 200000),
        (1, 20000),
        (-1, 20000),
        (1, -20000),
        (10**19 // 20000 - 1, 10**19),
        (10**16, 3),
        (5, 0),
    ]
    pairs += [
        (rng.randint(-(10**9), 10**9), rng.randint(1, 10 ** rng.randint(1, 12)))
        for _ in range(300)
    ]

    def round_ratio(numerator: int, denominator: int) -> Decimal | None:
        if not denominator:
            return None
        ratio = Fraction(numerator, denominator)
        return Decimal(
            math.floor(abs(ratio) * 10_000 + Fraction(1, 2)) * (1 if ratio > 0 else -1)
        ).scaleb(-4)

    amounts = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = create_small_dataframe(spark, amounts, "a decimal(22,2), b decimal(32,2)")
    shares_df = df.select(measures.rounded_share(F.col("a"), F.col("b")).alias("share"))
    assert column(shares_df, "share") == [round_ratio(*pair) for pair in pairs]


def test_weighted_means_skip_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(5, True, 3), (1, False, 4), (None, None, 100)],
        "score int, late boolean, lines int",
    )
    means_df = df.agg(
        measures.exact_mean("score", "lines"), measures.exact_rate("late", "lines")
    )
    assert means_df.collect() == [(Decimal("2.71"), Decimal("0.4286"))]
    assert df.filter("lines = 100").agg(measures.exact_mean("score")).collect() == [
        (None,)
    ]


@pytest.mark.parametrize(("inclusive", "expected"), [(False, "lmhhh"), (True, "llmhh")])
def test_assign_band_uses_default_label_for_nulls(spark, inclusive, expected):
    df = create_small_dataframe(spark, zip([9, 10, 20, 21, None]), "value int")
    label = measures.assign_band("value", {"l": 10, "m": 20}, "h", inclusive=inclusive)
    assert "".join(column(df.select(label.alias("band")), "band")) == expected


def test_great_circle_distance(spark):
    df = create_small_dataframe(
        spark,
        [(0, 0, 90, 0), (-23, -46, -23, -46), (0, 0, None, 0)],
        "a int, b int, c int, d int",
    )
    distances = column(
        df.select(measures.great_circle_km("a", "b", "c", "d").alias("km")), "km"
    )
    assert distances == [pytest.approx(math.pi / 2 * 6371), 0, None]


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = times.timestamp_ntz_literal(datetime(2017, 10, 14, 23, 30))
    end = times.timestamp_ntz_literal(datetime(2017, 10, 15, 1, 30))
    result_df = spark.range(1).select(
        times.seconds_between(start, end),
        times.month_start(end),
        date_key(end),
        times.utc_date(times.utc_instant(end)),
    )
    assert result_df.collect() == [
        (7200, date(2017, 10, 1), 20171015, date(2017, 10, 15))
    ]
