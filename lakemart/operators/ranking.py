"""First rows, table-wide tiles and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import integer_divide
from lakemart.operators.ordered import running_sum, with_running_aggregates


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark optimizes this pattern into a window group limit that runs before the shuffle, so even a
    heavily skewed key contributes only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def ntile_from_position(
    preceding_rows: Column, total_rows: Column, num_buckets: int
) -> Column:
    """Compute SQL ``ntile`` from a row's position. Bucket sizes differ by at most one, larger buckets first."""
    base_size = integer_divide(total_rows, num_buckets)
    num_large_buckets = total_rows % num_buckets
    in_large_bucket = preceding_rows < num_large_buckets * (base_size + 1)
    bucket_index = F.when(
        in_large_bucket, integer_divide(preceding_rows, base_size + 1)
    ).otherwise(integer_divide(preceding_rows - num_large_buckets, base_size))
    return (bucket_index + 1).cast("int")


def with_global_ntile(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], num_buckets: int
) -> DataFrame:
    """Add ``ntile(num_buckets)`` over the whole DataFrame without shuffling it into a single partition."""
    count = running_sum(F.lit(1))
    ranked_df = with_running_aggregates(
        df, [], order_by, before={"_before": count}, overall={"_all": count}
    )
    return ranked_df.withColumn(
        output_col, ntile_from_position(F.col("_before"), F.col("_all"), num_buckets)
    ).drop("_before", "_all")


def with_quantile_markers(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Decimal],
) -> DataFrame:
    """Add one column per quantile, set to ``value_col`` on the row containing that quantile and null elsewhere.

    ``histogram`` has one row per key and value, with its row count in ``weight_col``. Quantile q of n rows
    is the value at position ceil(q * n). Aggregate a marker column with ``max`` per key to get the quantile.
    """
    count = running_sum(weight_col)
    cumulative_df = with_running_aggregates(
        histogram, keys, [value_col], before={"_before": count}, overall={"_all": count}
    )
    first_rank = F.col("_before") + 1
    last_rank = F.col("_before") + F.col(weight_col)
    markers = {
        name: F.when(
            F.ceil(F.col("_all") * F.lit(quantile)).between(first_rank, last_rank),
            F.col(value_col),
        )
        for name, quantile in quantiles.items()
    }
    return cumulative_df.withColumns(markers).drop("_before", "_all")
