"""Reconcile the streaming job's output tables against a batch recomputation."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero
from lakemart.session import checkpoint, run_concurrently, create_small_dataframe
from lakemart.streaming.daily_purchases import DEFAULT_DELAY
from lakemart.streaming.job import StreamTables
from lakemart.streaming.messages import parse_messages, stage_rank
from lakemart.streaming.order_state import MILESTONES
from lakemart.streaming.recount import recount_daily_purchases

logger = logging.getLogger(__name__)


class Comparison(NamedTuple):
    check_name: str
    actual: int
    expected: int

    @property
    def passed(self) -> bool:
        return self.actual == self.expected


@dataclass(frozen=True)
class DailyCheckResult:
    """The ``verdict`` for each finalized day and the number of days per verdict."""

    days: DataFrame
    verdicts: Counter[str]
    late_purchases: int
    late_purchases_left_out: int
    watermark_missing: bool

    @property
    def passed(self) -> bool:
        return not self.watermark_missing and self.verdicts.keys() <= {"ok"}


@dataclass(frozen=True)
class VerificationReport:
    comparisons: Sequence[Comparison]
    quarantined_by_reason: Mapping[str, int]
    late_purchases: int
    late_purchases_left_out: int
    surplus_days: int
    watermark_missing: bool

    @property
    def passed(self) -> bool:
        return (
            all(check.passed for check in self.comparisons)
            and not self.surplus_days
            and not self.watermark_missing
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(*comparison, comparison.passed) for comparison in self.comparisons]
        return create_small_dataframe(
            spark,
            rows,
            "check_name string, actual bigint, expected bigint, passed boolean",
        )


def verify_tables(
    tables: StreamTables,
    messages: DataFrame,
    expected_events: DataFrame,
    delay: timedelta = DEFAULT_DELAY,
) -> VerificationReport:
    """Reconcile the tables against the full history of ``messages`` and the expected order events.

    Events and stages must match exactly. A finalized day may omit late purchases, but must include
    every on-time purchase, with no double counting (see ``verify_daily_totals``).
    """
    rejected_messages = (
        parse_messages(messages)
        .filter(F.col("reject_reason").isNotNull())
        .select("value")
        .distinct()
    )
    event_counts_df = tables.events().agg(
        F.count("*").alias("rows"), F.count_distinct("event_id").alias("ids")
    )
    [event_counts], stage_counts, daily, reason_counts, rejected_count = (
        run_concurrently(
            tables.spark,
            [
                event_counts_df.collect,
                lambda: _compare_stages(tables.order_state(), expected_events),
                lambda: verify_daily_totals(
                    tables.last_watermark(), tables.daily_purchases(), messages, delay
                ),
                lambda: dict(
                    sorted(tables.quarantine().groupBy("reason").count().collect())
                ),
                rejected_messages.count,
            ],
        )
    )
    comparisons = [
        Comparison("events_stored", event_counts.rows, stage_counts.expected_events),
        Comparison("distinct_event_ids", event_counts.ids, event_counts.rows),
        Comparison("quarantined", sum(reason_counts.values()), rejected_count),
        Comparison(
            "orders_tracked", stage_counts.tracked_orders, stage_counts.expected_orders
        ),
        Comparison("wrong_stages", stage_counts.wrong_stages, 0),
        Comparison(
            "days_undercounted",
            daily.verdicts["undercounted"] + daily.verdicts["missing"],
            0,
        ),
        Comparison("days_overcounted", daily.verdicts["overcounted"], 0),
    ]
    late = daily.late_purchases
    dropped = daily.late_purchases_left_out
    logger.info(
        "quarantined: %s; %d of %d late purchases were left out",
        reason_counts,
        dropped,
        late,
    )
    return VerificationReport(
        comparisons,
        reason_counts,
        late,
        dropped,
        daily.verdicts["surplus"],
        daily.watermark_missing,
    )


def _compare_stages(order_state: DataFrame, expected_events: DataFrame) -> Row:
    expected_state = expected_events.groupBy("order_id").agg(
        F.count("*").alias("events"), F.max(stage_rank()).alias("true_rank")
    )
    expected_rank = F.col("true_rank")
    [counts] = (
        expected_state.join(order_state, "order_id", "full")
        .agg(
            null_to_zero(F.sum("events")).alias("expected_events"),
            F.count(expected_rank).alias("expected_orders"),
            F.count("stage_rank").alias("tracked_orders"),
            F.count_if(expected_rank != null_to_zero("stage_rank")).alias(
                "wrong_stages"
            ),
        )
        .collect()
    )
    return counts


def verify_daily_totals(
    watermark: datetime | None,
    daily_table: DataFrame,
    messages: DataFrame,
    delay: timedelta = DEFAULT_DELAY,
) -> DailyCheckResult:
    """Reconcile the finalized days of a daily table against a batch recount of ``messages``.

    A day is finalized if it is earlier than the day before ``watermark``. Its verdict is ``surplus`` if it had no
    purchases, ``missing`` or ``undercounted`` if on-time purchases are absent, ``overcounted`` if the stored count
    exceeds the recount, and ``ok`` otherwise. If there are purchases but no watermark, nothing can be verified
    and the check fails.
    """
    stored = F.col("stored_orders")
    orders = F.col("orders")
    on_time = F.col("on_time_orders")
    expected_df = recount_daily_purchases(messages, delay).select(
        "purchase_date", on_time, orders
    )
    actual_df = daily_table.select("purchase_date", orders.alias("stored_orders"))
    joined_df = checkpoint(actual_df.join(expected_df, "purchase_date", "full"))
    verdict = (
        F.when(orders.isNull(), "surplus")
        .when(stored.isNull() & (on_time > 0), "missing")
        .when(stored < on_time, "undercounted")
        .when(stored > orders, "overcounted")
        .otherwise("ok")
    )
    is_finalized = F.col("purchase_date") < F.lit(
        watermark and (watermark - timedelta(days=1)).date()
    )
    finalized_days = joined_df.filter(is_finalized).withColumn("verdict", verdict)
    late = null_to_zero(F.sum(orders - on_time))
    dropped = null_to_zero(F.sum(orders - null_to_zero(stored)))
    agg_exprs = [
        F.count("*").alias("days"),
        late.alias("late"),
        dropped.alias("left_out"),
    ]
    verdict_totals = finalized_days.groupBy("verdict").agg(*agg_exprs).collect()
    result = DailyCheckResult(
        finalized_days,
        verdicts=Counter({row.verdict: row.days for row in verdict_totals}),
        late_purchases=sum(row.late for row in verdict_totals),
        late_purchases_left_out=sum(row.left_out for row in verdict_totals),
        watermark_missing=watermark is None and not joined_df.isEmpty(),
    )
    if not result.passed:
        logger.error(
            "the daily table fails its check at watermark %s: %s",
            watermark,
            dict(result.verdicts),
        )
    return result


def control_totals(tables: StreamTables) -> DataFrame:
    """Return one row of current counts and sums for the tables. Replaying or re-reading input must not change them."""
    milestones_set = sum(F.count(name) for name in MILESTONES)
    table_totals = [
        tables.events().agg(
            F.count("*").alias("event_rows"),
            null_to_zero(F.sum("items_value")).alias("items_value"),
        ),
        tables.quarantine().agg(F.count("*").alias("quarantine_rows")),
        tables.order_state().agg(
            F.count("*").alias("state_rows"),
            null_to_zero(F.sum("stage_rank")).alias("stage_rank_total"),
            milestones_set.alias("milestones_set"),
        ),
        tables.daily_purchases().agg(F.count("*").alias("daily_rows")),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_totals
    )
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])
