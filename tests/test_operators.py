"""Test the generic operators against Python reference implementations on random data with ties, nulls and key skew."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.operators import history, joins, merge, ranking
from lakemart.operators.components import group_by_shared_link
from lakemart.operators.groups import (
    HOT_KEY_ROWS_SETTING,
    transform_with_hot_keys,
    with_group_aggregates,
)
from lakemart.operators.ordered import (
    running_last,
    running_max,
    running_sum,
    with_running_aggregates,
)
from lakemart.session import create_small_dataframe, temporary_settings
from tests.support import assert_same_rows

SKEWED_KEYS = ["hot"] * 20 + [None] * 5 + list("abcdefghijklmno")
VERSION_SCHEMA = "key string, value string, valid_from int, valid_to int, is_current boolean, version_number bigint"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def _generate_observations(rng: random.Random) -> list[tuple]:
    """Generate (key, value, timestamp) rows whose values rarely change, so that versions span multiple slices."""
    timestamps = [rng.choice([*range(60), None]) for _ in range(400)]
    base_values = [None, "A", "A", "B", "A", None]
    return [
        (
            rng.choice(SKEWED_KEYS),
            base_values[(ts or 0) // 10] if rng.random() < 0.93 else "C",
            ts,
        )
        for ts in timestamps
    ]


def _versions(observations: list[tuple]) -> list[tuple]:
    changes = defaultdict(list)
    valid_rows = [
        row for row in observations if row[0] is not None and row[2] is not None
    ]
    for key, value, ts in sorted(
        valid_rows, key=lambda row: (row[2], row[1] is None, row[1] or "")
    ):
        if value != (changes[key][-1][0] if changes[key] else None):
            changes[key].append((value, ts))
    return [
        (key, value, start, end, end is None, version_number)
        for key, key_changes in changes.items()
        for version_number, ((value, start), (_, end)) in enumerate(
            pairwise([*key_changes, (None, None)]), 1
        )
    ]


def test_only_keys_exceeding_per_task_row_share_are_hot(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, NULL, if(id < 1500, 0, id)) AS key"
    )
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: 1}):
        hot_df = transform_with_hot_keys(
            df, ["key"], lambda subset: subset.limit(0), lambda subset: subset
        )
    assert_same_rows(hot_df.groupBy("key").count(), [(None, 1000), (0, 500)])


def test_large_key_with_one_percent_of_rows_is_hot_at_low_parallelism(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 100 = 0, -1, id div 50) AS key")
    hot_df = transform_with_hot_keys(
        df, ["key"], lambda subset: subset.limit(0), lambda subset: subset
    )
    assert_same_rows(hot_df.groupBy("key").count(), [(-1, 30_000)])


@pytest.mark.usefixtures("either_key_path")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(spark, chance, keys):
    rows = [
        (
            chance.choice(SKEWED_KEYS),
            pos,
            chance.choice([None, None, chance.randint(-9, 99)]),
        )
        for pos in range(300)
    ]
    expected = []
    for key, pos, value in rows:
        group = [
            row for row in rows if row[2] is not None and (row[0] == key or not keys)
        ]
        preceding = [row[2] for row in group if row[1] < pos]
        total = sum(row[2] for row in group)
        expected.append(
            (
                key,
                pos,
                value,
                sum(preceding),
                max(preceding, default=None),
                ([None] + preceding)[-1],
                total,
            )
        )
    chance.shuffle(rows)
    aggregates = {
        "sum": running_sum("value"),
        "max": running_max("value"),
        "last": running_last("value"),
    }
    df = create_small_dataframe(spark, rows, "key string, place int, value int")
    assert_same_rows(
        with_running_aggregates(
            df, keys, ["place"], aggregates, {"total": running_sum("value")}
        ),
        expected,
    )


@pytest.mark.usefixtures("either_key_path")
def test_scd2_versions(spark, chance):
    rows = _generate_observations(chance)
    df = create_small_dataframe(spark, rows, "key string, value string, at int")
    assert_same_rows(
        history.build_scd2_versions(df, ["key"], "at", "value"), _versions(rows)
    )


@pytest.mark.usefixtures("either_key_path")
def test_point_in_time_join_with_gaps_and_zero_length_versions(spark, chance):
    versions = [
        version
        for version in _versions(_generate_observations(chance))
        if chance.random() < 0.8
    ]
    rows = [
        (chance.choice(SKEWED_KEYS), chance.choice([*range(-2, 63), None]))
        for _ in range(400)
    ]

    def get_version_as_of(key: str | None, ts: int | None) -> int | None:
        for version_key, _, start, end, _, version_number in versions:
            if (
                version_key == key
                and ts is not None
                and start <= ts < (math.inf if end is None else end)
            ):
                return version_number
        return None

    fact_df = create_small_dataframe(spark, rows, "key string, at int")
    dim_df = create_small_dataframe(spark, versions, VERSION_SCHEMA)
    joined_df = history.point_in_time_join(
        fact_df, dim_df, "key", "at", ["version_number"]
    )
    assert_same_rows(joined_df, [(*row, get_version_as_of(*row)) for row in rows])


@pytest.mark.usefixtures("either_key_path")
def test_overlapping_versions(spark, chance):
    starts = [chance.randrange(30) for _ in range(120)]
    rows = [
        (id_, chance.choice(SKEWED_KEYS), ts, chance.choice([None, ts - 1, ts, ts + 3]))
        for id_, ts in enumerate(starts)
    ]

    def count_overlaps(key: str | None, start: int, end: int | None) -> int:
        end = math.inf if end is None else end
        return sum(
            key is not None and row[1] == key and start < row[2] < end for row in rows
        )

    df = create_small_dataframe(
        spark, rows, "id int, key string, valid_from int, valid_to int"
    )
    expected = [
        (*row, count_overlaps(*row[1:])) for row in rows if count_overlaps(*row[1:])
    ]
    assert_same_rows(history.find_overlapping_versions(df, "key"), expected)


@pytest.mark.usefixtures("either_key_path")
@pytest.mark.parametrize("size", [0, 3, 102])
def test_global_ntile_matches_window_ntile(spark, size):
    df, order_by = spark.range(size), [F.desc("id")]
    expected = df.withColumn("tile", F.ntile(4).over(Window.orderBy(*order_by)))
    assert_same_rows(ranking.with_global_ntile(df, "tile", order_by, 4), expected)


@pytest.mark.usefixtures("either_key_path")
def test_exact_quantiles(spark, chance):
    rows = [
        (chance.choice(SKEWED_KEYS), value, chance.randint(1, 5))
        for value in range(200)
    ]
    samples = defaultdict(list)
    for key, value, weight in rows:
        samples[key] += [value] * weight
    histogram_df = create_small_dataframe(
        spark, rows, "key string, value int, weight int"
    )
    marked_df = ranking.with_quantile_markers(
        histogram_df, ["key"], "value", "weight", {"p90": Decimal("0.9")}
    )
    expected = [
        (key, values[math.ceil(Decimal("0.9") * len(values)) - 1])
        for key, values in samples.items()
    ]
    assert_same_rows(marked_df.groupBy("key").agg(F.max("p90")), expected)


@pytest.mark.usefixtures("either_key_path")
def test_group_aggregates_match_window_aggregates(spark, chance):
    df = create_small_dataframe(
        spark,
        [(chance.choice(SKEWED_KEYS), value) for value in range(200)],
        "key string, value int",
    )
    expected = df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    assert_same_rows(with_group_aggregates(df, "key", total=F.sum("value")), expected)


def test_connected_components_span_long_chains(spark, chance):
    chain = chance.sample(range(60), 60)
    edges = [
        (member, f"chain-{pos}")
        for pos, pair in enumerate(pairwise(chain))
        for member in pair
    ]
    edges += [(member, "star") for member in range(100, 140)] * 2
    edges += [(200, "alone"), (200, "alone"), (201, None), (202, None), (None, "star")]
    expected = [(member, 0, 60) for member in chain] + [
        (member, 100, 40) for member in range(100, 140)
    ]
    assert_same_rows(
        group_by_shared_link(
            create_small_dataframe(spark, edges, "member int, link string"),
            "member",
            "link",
        ),
        expected,
    )


class TestMerging:
    @pytest.fixture
    def old(self, spark):
        return create_small_dataframe(
            spark, [(1, "a"), (2, "b"), (None, "c")], "value int, key string"
        )

    @pytest.fixture
    def new(self, spark):
        return create_small_dataframe(
            spark, [(None, "b"), (None, "c"), (4, "d")], "value int, key string"
        )

    @pytest.mark.parametrize(
        ("arriving", "stored"), [(3, 3), (3, 10**6), (10**9, 10**12)]
    )
    def test_filter_new_rows_is_independent_of_size_hints(
        self, old, new, arriving, stored
    ):
        assert_same_rows(
            merge.filter_new_rows(
                new, old, "key", arriving_rows=arriving, stored_rows=stored
            ),
            [(4, "d")],
        )

    def test_upsert_preserves_duplicates_and_overwrites_with_nulls(self, old, new):
        merged_df = merge.upsert_by_key(old.union(old), new.union(new), "key")
        assert_same_rows(merged_df, [(1, "a"), (None, "b"), (None, "c"), (4, "d")] * 2)

    def test_latest_rows_keep_ties(self, spark):
        df = create_small_dataframe(
            spark, [("a", 1), ("a", 2), ("a", 2), ("b", 1)], "key string, at int"
        )
        assert_same_rows(
            merge.get_latest_rows(df, "key", "at"), [("a", 2), ("a", 2), ("b", 1)]
        )

    def test_diff_uses_null_safe_equality(self, old, new):
        changes_df = merge.diff_by_key(old, new, "key").select("key", "change")
        assert_same_rows(
            changes_df, [("a", "deleted"), ("b", "updated"), ("d", "inserted")]
        )

    def test_null_join_keys_never_match(self, old):
        assert_same_rows(
            joins.semi_join(old, old.union(old), "value"), [(1, "a"), (2, "b")]
        )
        assert_same_rows(joins.anti_join(old, old, "value"), [(None, "c")])
