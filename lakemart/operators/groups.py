"""Per-key transformations for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import checkpoint

Transform = Callable[[DataFrame], DataFrame]

# A key with fewer rows than this setting is never treated as hot, since a single task processes it quickly.
HOT_KEY_ROWS_SETTING = "spark.lakemart.hotKeyMinRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# A key with this many rows is hot even if it is smaller than the average shuffle partition.
ROWS_PER_TASK = 500_000
# Minimum partition count to assume regardless of the session's setting, and maximum number of hot keys.
FEWEST_PARTITIONS, MOST_HOT_KEYS = 128, 20_000


def transform_with_hot_keys(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to keys with more than one task's share of the rows, and ``ordinary`` to the rest.

    Every row goes through exactly one transform. The two must be equivalent, so the split only
    affects performance. Counting reads only the key columns, and only the hot rows are
    checkpointed. With no keys, the whole table is treated as one hot key.
    """
    if not keys:
        return hot(df)
    key_hash = F.xxhash64(*keys)
    hot_hashes = _find_hot_values(df, key_hash)
    if not hot_hashes:
        return ordinary(df)
    is_hot = key_hash.isin(hot_hashes)
    return ordinary(df.filter(~is_hot)).unionByName(hot(checkpoint(df.filter(is_hot))))


def _find_hot_values(df: DataFrame, column: Column) -> list[int]:
    """Return the values whose row count reaches the average shuffle partition size or ``ROWS_PER_TASK``."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")), FEWEST_PARTITIONS
    )
    # Group infrequent values under null so that the same job also gives the total row count.
    candidate = F.when(F.col("count") >= min_rows, F.col("value"))
    counts = (
        df.groupBy(column.alias("value"))
        .count()
        .groupBy(candidate)
        .agg(F.sum("count").alias("size"))
    )
    top_counts = counts.orderBy(F.desc("size")).limit(MOST_HOT_KEYS).collect()
    threshold = min(
        sum(count for _, count in top_counts) / num_partitions, ROWS_PER_TASK
    )
    return [
        value for value, count in top_counts if value is not None and count >= threshold
    ]


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add ``aggregates`` computed per ``key`` to every row. Each aggregate must have a fixed-size result."""

    def aggregate_with_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumns(
            {
                name: expr.over(Window.partitionBy(key))
                for name, expr in aggregates.items()
            }
        )

    def aggregate_with_broadcast(subset_df: DataFrame) -> DataFrame:
        # Broadcast one row per hot key, at most ``MOST_HOT_KEYS``. The hot rows themselves are never shuffled.
        aggregated_df = subset_df.groupBy(F.col(key).alias("_key")).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return subset_df.join(
            F.broadcast(aggregated_df), F.col(key).eqNullSafe(F.col("_key"))
        ).drop("_key")

    return transform_with_hot_keys(
        df, [key], aggregate_with_window, aggregate_with_broadcast
    )
