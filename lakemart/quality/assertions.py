"""Generic data quality assertions. Each ``find_*`` function returns violations, so an empty result is a pass.

Only ``find_null_values`` checks for nulls; the other assertions allow them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import explode_matching_labels


def _unpivot_values(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value`` in a single scan, dropping nulls."""
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in columns
    ]
    return df.select(F.inline(F.array(*pairs))).filter(F.col("value").isNotNull())


def _count_values(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def find_duplicate_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the duplicate values in each column, with their ``occurrences``."""
    return _count_values(_unpivot_values(df, columns)).filter(F.col("occurrences") > 1)


def find_duplicate_hashes(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate hashes of ``column``, including the hash of null. An empty result guarantees uniqueness."""
    return df.groupBy(F.xxhash64(column).alias("hash")).count().filter("count > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return the values not in ``accepted_values``, with their ``occurrences``."""
    return _count_values(
        _unpivot_values(df.filter(~F.col(column).isin(*accepted_values)), [column])
    )


def find_orphan_values(
    df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values with no matching parent key, with their ``occurrences``.

    ``parent_keys`` maps each foreign key column to a single-column DataFrame of valid keys. Values
    are aggregated before the join, so a skewed key is looked up only once.
    """
    parent_dfs = [
        keys_df.toDF("key").select(
            F.lit(column).alias("column_name"),
            F.col("key").cast("string").alias("value"),
        )
        for column, keys_df in parent_keys.items()
    ]
    foreign_key_counts = _count_values(_unpivot_values(df, parent_keys))
    return foreign_key_counts.join(
        reduce(DataFrame.union, parent_dfs), ["column_name", "value"], "left_anti"
    )


def find_null_values(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return each ``row_key`` and column that has a null value, with the number of ``failing_rows``."""
    null_column_name = explode_matching_labels(
        {name: F.col(name).isNull() for name in columns}
    )
    return (
        df.select(null_column_name.alias("column_name"), F.col(key).alias("row_key"))
        .groupBy("column_name", "row_key")
        .agg(F.count("*").alias("failing_rows"))
    )


def find_multiple_current_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the keys of an SCD Type 2 table that have more than one current version."""
    counts = (
        versions.filter("is_current")
        .groupBy(key)
        .agg(F.count("*").alias("current_versions"))
    )
    return counts.filter(F.col("current_versions") > 1)


def summarize_condition(df: DataFrame, condition: str) -> DataFrame:
    """Return one row counting where a SQL condition is false and where it is null. Only false counts as a failure."""
    predicate = F.expr(condition)
    return df.agg(
        F.count("*").alias("rows_tested"),
        F.count_if(~predicate).alias("rows_failing"),
        F.count_if(predicate.isNull()).alias("rows_unknown"),
    ).withColumn("passed", F.col("rows_failing") == 0)
