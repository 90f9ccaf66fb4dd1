"""Operators for merging incoming rows with existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import (
    join_aggregated,
    prefilter_by_batch_keys,
    exclude_batch_keys,
    anti_join,
)

# Prefiltering the existing keys pays off once they outnumber the incoming keys by this factor.
LONG_HISTORY_FACTOR = 10


def filter_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    *,
    arriving_rows: int,
    stored_rows: int,
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing_df``. Keys must be unique on each side.

    ``arriving_rows`` is an upper bound on the incoming row count. An anti join can only broadcast its right side,
    so without prefiltering it would shuffle a large existing table for a small batch.
    """
    if not stored_rows:
        return incoming_df
    existing_keys = existing_df.select(key)
    if stored_rows > arriving_rows * LONG_HISTORY_FACTOR:
        existing_keys = prefilter_by_batch_keys(
            existing_keys, incoming_df, key, arriving_rows
        )
    return incoming_df.join(existing_keys, key, "left_anti").select(
        *incoming_df.columns
    )


def upsert_by_key(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    arriving_rows: int | None = None,
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df``. A small ``arriving_rows`` avoids shuffling the retained rows."""
    if arriving_rows is None:
        return anti_join(existing_df, incoming_df, key).unionByName(incoming_df)
    return exclude_batch_keys(existing_df, incoming_df, key, arriving_rows).unionByName(
        incoming_df
    )


def get_latest_rows(df: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Return the rows with the latest ``timestamp_col`` for each key, including ties and duplicates."""
    max_timestamps = df.groupBy(key).agg(F.max(timestamp_col).alias("_latest"))
    return (
        join_aggregated(df, max_timestamps, key, "inner")
        .filter(F.col(timestamp_col) == F.col("_latest"))
        .select(*df.columns)
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return changed keys with their ``change`` (inserted, deleted or updated) and ``old`` and ``new`` row structs."""
    row_struct = F.struct(*old_df.columns)
    joined_df = old_df.select(key, row_struct.alias("old")).join(
        new_df.select(key, row_struct.alias("new")), key, "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(~F.col("old").eqNullSafe(F.col("new")), "updated")
    )
    return joined_df.withColumn("change", change_type).filter(
        F.col("change").isNotNull()
    )
