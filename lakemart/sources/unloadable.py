"""Find source rows that cannot be assigned to any purchase interval.

These rows never reach the raw layer, so warehouse tests cannot detect them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.values import to_time
from lakemart.sources.order_load import get_order_join_key
from lakemart.sources.registry import ORDER_SOURCES


def unloadable_rows(read_source: Callable[[str], DataFrame]) -> DataFrame:
    """Count unloadable rows per source and join key value, with a reason of ``no_order`` or ``undated_order``."""
    has_purchase_time = F.bool_or(
        to_time("order_purchase_timestamp").isNotNull()
    ).alias("dated")
    reason = F.when(F.col("dated").isNull(), "no_order").when(
        ~F.col("dated"), "undated_order"
    )

    def count_and_classify_rows(join_key: str) -> DataFrame:
        sources = [
            name for name in ORDER_SOURCES if get_order_join_key(name) == join_key
        ]
        key_dfs = [
            read_source(name).select(F.lit(name).alias("table_name"), join_key)
            for name in sources
        ]
        counts_df = (
            reduce(DataFrame.union, key_dfs)
            .groupBy("table_name", join_key)
            .agg(F.count("*").alias("rows_left_behind"))
        )
        return counts_df.join(
            read_source("orders").groupBy(join_key).agg(has_purchase_time),
            join_key,
            "left",
        ).select(
            "table_name",
            F.col(join_key).alias("link_id"),
            reason.alias("reason"),
            "rows_left_behind",
        )

    return (
        count_and_classify_rows("order_id")
        .union(count_and_classify_rows("customer_id"))
        .dropna(subset=["reason"])
    )
