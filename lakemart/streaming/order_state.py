"""Track each order's current stage and milestone timestamps from events that may arrive out of order.

Upserts are merge-on-read: a micro-batch appends one row per updated order, and readers merge
each order's rows into one. Write cost therefore scales with batch size, not with the number of orders
tracked. Rows are also merged on disk during small-file compaction and full table compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.storage.tables import Snapshot, Transaction
from lakemart.streaming.event_sink import News
from lakemart.streaming.messages import EVENT_TYPES, STAGES, stage_rank

TABLE = "order_state"
MILESTONES = [stage.state_column for stage in STAGES]
# Values are tagged with their commit version, which makes merging rows associative and commutative.
SCHEMA = ", ".join(
    [
        "order_id string, stage_rank int",
        *[f"{name} struct<commit: bigint, time: timestamp_ntz>" for name in MILESTONES],
        "latest struct<commit: bigint, batch_id: bigint>",
    ]
)


def aggregate_order_updates(new_events: DataFrame) -> DataFrame:
    """Return each order's highest ``stage_rank`` and first-arriving timestamp per milestone in a micro-batch."""
    first_timestamps = [
        F.expr(
            f"min_by(event_time, if(event_type = '{event_type}', arrival, NULL)) AS {milestone}"
        )
        for event_type, milestone in zip(EVENT_TYPES, MILESTONES, strict=True)
    ]
    return new_events.groupBy("order_id").agg(
        F.max(stage_rank()).alias("stage_rank"),
        *first_timestamps,
        F.max("batch_id").alias("batch_id"),
    )


def track_order_state(change: Transaction, news: News) -> None:
    """Upsert the state of each order with new events in the micro-batch. Used as an event sink callback."""
    # Unlike batch ids, commit versions keep increasing after a checkpoint reset.
    commit = f"{change.version}L AS commit"
    timestamps = [
        f"if({name} IS NOT NULL, struct({commit}, {name} AS time), NULL) AS {name}"
        for name in MILESTONES
    ]
    latest = f"struct({commit}, batch_id) AS latest"
    updates = aggregate_order_updates(news.events).selectExpr(
        "order_id", "stage_rank", *timestamps, latest
    )
    change.append(TABLE, updates, fold_updates)


def read_state_updates(snapshot: Snapshot) -> DataFrame:
    return snapshot.read_or_empty(TABLE, SCHEMA)


def fold_updates(updates: DataFrame) -> DataFrame:
    """Merge updates into one row per order, keeping each milestone's first committed value and the highest stage."""
    first_milestones = [F.min(name).alias(name) for name in MILESTONES]
    max_rank, latest = (F.max(name).alias(name) for name in ("stage_rank", "latest"))
    return updates.groupBy("order_id").agg(max_rank, *first_milestones, latest)


def current_state(updates: DataFrame) -> DataFrame:
    """Return each order's current stage, milestone timestamps and last batch id."""
    return fold_updates(updates).select(
        "order_id",
        F.element_at(F.lit(EVENT_TYPES), F.col("stage_rank")).alias("current_stage"),
        "stage_rank",
        *[F.col(name)["time"].alias(name) for name in MILESTONES],
        F.col("latest.batch_id").alias("last_batch_id"),
    )
