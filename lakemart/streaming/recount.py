"""Batch queries over the full message history, used as the ground truth for validating streaming results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import sum_money, null_to_zero
from lakemart.operators.ordered import running_max, with_running_aggregates
from lakemart.streaming.daily_purchases import AMOUNTS, DEFAULT_DELAY
from lakemart.streaming.event_sink import first_arrivals
from lakemart.streaming.messages import (
    unpivot_milestones,
    parse_messages,
    parse_purchases,
)

# An hour, six hours, a day, three days, a week and three weeks.
CANDIDATE_DELAY_HOURS = (1, 6, 24, 72, 168, 504)


def get_first_purchase_arrivals(messages: DataFrame) -> DataFrame:
    """Deduplicate purchase events, keeping the first arrival of each and its message count in ``copies``.

    ``newest_before`` is the maximum event time among purchase messages that arrived earlier, and ``newest`` is the
    overall maximum. Exact duplicates affect neither, so they are collapsed before the running aggregation.
    """
    versions = (
        parse_purchases(messages)
        .groupBy("event_id", "event_time")
        .agg(
            F.min(F.struct("arrival", *AMOUNTS)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("event_id", "event_time", "first.*", "copies")
    )
    max_ts = running_max("event_time")
    with_max = with_running_aggregates(
        versions,
        [],
        ["arrival"],
        before={"newest_before": max_ts},
        overall={"newest": max_ts},
    )
    first_arrival = F.min(
        F.struct("arrival", "event_time", "newest_before", "newest", *AMOUNTS)
    )
    events = with_max.groupBy("event_id").agg(
        first_arrival.alias("first"), F.sum("copies").alias("copies")
    )
    return events.select(
        "event_id",
        "first.*",
        "copies",
        F.to_date("first.event_time").alias("purchase_date"),
    )


def _is_late(delay: timedelta) -> Column:
    is_behind_watermark = F.col("newest_before") >= F.col("event_time") + F.lit(delay)
    return F.coalesce(is_behind_watermark, F.lit(False))


def recount_daily_purchases(
    messages: DataFrame, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Return exact daily totals, with the on-time purchase count and whether the watermark has finalized the day."""
    day_end = F.date_add("purchase_date", 1).cast("timestamp_ntz")
    return (
        get_first_purchase_arrivals(messages)
        .groupBy("purchase_date")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~_is_late(delay)).alias("on_time_orders"),
            F.sum(F.col("copies") - 1).alias("duplicate_messages"),
            *[null_to_zero(F.sum(name)).alias(name) for name in AMOUNTS],
            (day_end <= F.max("newest") - F.lit(delay)).alias("is_final"),
        )
    )


def purchases_at_risk(
    messages: DataFrame, delays_hours: Sequence[int] = CANDIDATE_DELAY_HOURS
) -> DataFrame:
    """Return the count and value of purchases each watermark delay could drop, and the number of days affected."""
    daily_aggs = [F.count("*").alias("purchases")]
    delay_stats = []
    for hours in delays_hours:
        late = _is_late(timedelta(hours=hours))
        late_count = f"late_{hours}"
        late_value = f"value_{hours}"
        daily_aggs += [
            F.count_if(late).alias(late_count),
            F.sum(F.when(late, F.col("items_value"))).alias(late_value),
        ]
        delay_stats.append(
            F.struct(
                F.lit(hours).alias("delay_hours"),
                null_to_zero(F.sum("purchases")).alias("purchases"),
                null_to_zero(F.sum(late_count)).alias("late_purchases"),
                null_to_zero(sum_money(late_value)).alias("late_items_value"),
                F.count_if(F.col(late_count) > 0).alias("days_affected"),
            )
        )
    daily_totals = (
        get_first_purchase_arrivals(messages).groupBy("purchase_date").agg(*daily_aggs)
    )
    return daily_totals.agg(F.array(*delay_stats).alias("delays")).select(
        F.inline("delays")
    )


def diff_milestones(messages: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Return the milestones that differ between the message history and the exported orders."""
    streamed = first_arrivals(
        parse_messages(messages).filter(F.col("reject_reason").isNull())
    ).select("order_id", "event_type", "event_time", "arrival")
    exported = unpivot_milestones(stg_orders).withColumnRenamed(
        "event_time", "source_time"
    )
    # Aggregating over the union picks the first-arriving event and matches both sides in a single shuffle.
    paired = (
        streamed.unionByName(exported, allowMissingColumns=True)
        .groupBy("order_id", "event_type")
        .agg(
            F.min_by("event_time", "arrival").alias("stream_time"),
            F.max("source_time").alias("source_time"),
        )
    )
    stream_time = F.col("stream_time")
    source_time = F.col("source_time")
    difference = (
        F.when(stream_time.isNull(), "missing_in_stream")
        .when(source_time.isNull(), "missing_in_source")
        .otherwise("time_differs")
    )
    return paired.filter(~stream_time.eqNullSafe(source_time)).select(
        "order_id",
        "event_type",
        difference.alias("difference"),
        stream_time,
        source_time,
    )
