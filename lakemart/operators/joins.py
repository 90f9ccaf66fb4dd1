"""Joins structured so that adaptive query execution (AQE) can split skewed partitions.

AQE splits a skewed join only if both sides come directly from a shuffle, and never splits the right
side of a semi or anti join. A plain join between two scanned tables does not need these helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of key hashes (eight bytes each) to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated by ``key``.

    Spark would reuse the aggregation's partitioning for the join, which disables skew join optimisation.
    Rebalancing prevents that and gives Spark the aggregate's actual size, so it is broadcast if small.
    """
    return df.join(aggregated_df.hint("rebalance"), key, how)


def semi_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return rows of ``left_df`` whose key occurs in ``right_df``. Both sides may be skewed."""
    return join_aggregated(
        left_df, right_df.select(key).distinct(), key, "left_semi"
    ).select(*left_df.columns)


def anti_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return rows of ``left_df`` whose key is null or absent from ``right_df``. Both sides may be skewed."""
    return join_aggregated(
        left_df, right_df.select(key).distinct(), key, "left_anti"
    ).select(*left_df.columns)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str, batch_rows: int
) -> DataFrame:
    """Filter ``history`` to the keys in ``batch``, which has at most ``batch_rows`` rows.

    A small batch is broadcast as key hashes, so the history is scanned but not shuffled. A rare
    hash collision also returns all rows of a key that is not in the batch.
    """
    if batch_rows > MAX_BROADCAST_KEYS:
        return semi_join(history, batch, key)
    return _join_by_hash(history, batch, key, "left_semi")


def exclude_batch_keys(
    history: DataFrame, batch: DataFrame, key: str, batch_rows: int
) -> DataFrame:
    """Return the same rows as ``anti_join``. For a small batch, only rows with a matching key hash are shuffled."""
    if batch_rows > MAX_BROADCAST_KEYS:
        return anti_join(history, batch, key)
    hash_matched_df, unmatched_df = (
        _join_by_hash(history, batch, key, how) for how in ("left_semi", "left_anti")
    )
    return unmatched_df.union(anti_join(hash_matched_df, batch, key))


def _join_by_hash(
    history: DataFrame, batch: DataFrame, key: str, how: str
) -> DataFrame:
    hashes = batch.select(F.xxhash64(key).alias("_key_hash"))
    return history.join(F.broadcast(hashes), F.xxhash64(key) == F.col("_key_hash"), how)
