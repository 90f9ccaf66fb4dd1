"""Parse and validate order-event messages, and generate them from historical orders."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.keys import surrogate_key
from lakemart.functions.measures import null_to_zero
from lakemart.functions.values import cast_if_matches, to_money


class Stage(NamedTuple):
    event_type: str
    state_column: str
    order_column: str


# Order stages in ascending rank: event type, then its timestamp column in the state table and in ``stg_orders``.
STAGES = (
    Stage("order_purchased", "purchased_at", "purchased_at"),
    Stage("order_approved", "approved_at", "approved_at"),
    Stage("order_shipped", "shipped_at", "delivered_to_carrier_at"),
    Stage("order_delivered", "delivered_at", "delivered_to_customer_at"),
)
EVENT_TYPES = [stage.event_type for stage in STAGES]
PURCHASE = STAGES[0].event_type

REQUIRED_FIELDS = ["event_id", "order_id", "event_type", "event_time"]
PURCHASE_TOTALS = ["item_count", "items_value", "freight_value"]
EVENT_FIELDS = REQUIRED_FIELDS + PURCHASE_TOTALS
EVENT_SCHEMA = (
    "event_id string, order_id string, event_type string, event_time timestamp_ntz, "
    "item_count int, items_value decimal(12,2), freight_value decimal(12,2)"
)

_CORRUPT_RECORD = "_broken_message"
# These types accept any JSON value, so only a syntax error marks a message as corrupt. Variants keep amounts exact.
_UNTYPED_SCHEMA = (
    "event_id string, order_id string, event_type string, event_time string, item_count string, "
    f"items_value variant, freight_value variant, {_CORRUPT_RECORD} string"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?Z?\z"
)
_INTEGER_PATTERN = r"\A-?\d++\z"
_NON_TEXT_JSON_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?\d++[.eE][-+.eE\d]++)\z)'


def stage_rank() -> Column:
    """Return the rank of ``event_type``, from 1 for a purchase to 4 for a delivery."""
    return F.array_position(F.lit(EVENT_TYPES), F.col("event_type")).cast("int")


def _parse_text_field(field: str) -> Column:
    """Return ``field`` as text if it is a JSON string or integer, otherwise null.

    Spark coerces other JSON types to strings too. Only the rare ambiguous values
    are parsed a second time to check their type.
    """
    is_string = (
        F.schema_of_variant(
            F.from_json("value", f"{field} variant", _STRICT_JSON)[field]
        )
        == "STRING"
    )
    return F.when(~F.col(field).rlike(_NON_TEXT_JSON_PATTERN), F.col(field)).when(
        is_string, F.col(field)
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields parsed from each message's ``value``, and a ``reject_reason`` that is null if valid.

    Supports batch and streaming DataFrames. A field that cannot be cast becomes null without affecting the others.
    Reject reasons, in order of precedence: ``malformed_json`` (not a complete JSON object, or both
    ids missing), ``missing_required_field``, ``unknown_event_type`` and ``negative_amount``.
    """
    fields = messages.withColumn(
        "_json", F.from_json("value", _UNTYPED_SCHEMA, _STRICT_JSON)
    ).select("*", "_json.*")
    event = F.struct(
        *[
            _parse_text_field(name).alias(name)
            for name in ("event_id", "order_id", "event_type")
        ],
        cast_if_matches("event_time", _UTC_TIMESTAMP_PATTERN, "timestamp_ntz").alias(
            "event_time"
        ),
        cast_if_matches("item_count", _INTEGER_PATTERN, "int").alias("item_count"),
        *[
            to_money(F.col(name).try_cast("string")).alias(name)
            for name in ("items_value", "freight_value")
        ],
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the JSON for each filtered field.
    typed = fields.withColumn(
        "_event", F.when(F.col(_CORRUPT_RECORD).isNull(), event)
    ).select(*messages.columns, F.inline(F.array("_event")))
    has_id = F.coalesce("event_id", "order_id").isNotNull()
    reject_reason = (
        F.when(~has_id, "malformed_json")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)),
            "missing_required_field",
        )
        .when(~F.col("event_type").isin(EVENT_TYPES), "unknown_event_type")
        .when(F.col("items_value") < 0, "negative_amount")
    )
    return typed.select(
        *messages.columns,
        *[F.when(has_id, F.col(name)).alias(name) for name in EVENT_FIELDS],
        reject_reason.alias("reject_reason"),
    )


def parse_purchases(messages: DataFrame) -> DataFrame:
    """Parse and return the valid purchase messages, including duplicates."""
    # The event type must appear literally or with Unicode escapes, so this prefilter skips parsing most other messages.
    parsed = parse_messages(
        messages.filter(
            F.col("value").contains(PURCHASE) | F.col("value").contains("\\u")
        )
    )
    return parsed.filter(
        F.col("reject_reason").isNull() & (F.col("event_type") == PURCHASE)
    )


def unpivot_milestones(stg_orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per order and stage reached: ``order_id``, ``event_type``, ``event_time`` and ``extra_cols``."""
    stages = [
        F.struct(
            F.lit(stage.event_type).alias("event_type"),
            F.col(stage.order_column).alias("event_time"),
        )
        for stage in STAGES
    ]
    return stg_orders.select(
        "order_id", F.inline(F.array(*stages)), *extra_cols
    ).filter(F.col("event_time").isNotNull())


def build_lifecycle_events(stg_orders: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Build lifecycle events from historical orders, each also serialized as a JSON ``message``.

    Event ids are derived only from the order id and event type, so replaying history is idempotent.
    """
    totals = item_totals.withColumn("item_count", F.col("item_count").try_cast("int"))
    milestones = unpivot_milestones(
        stg_orders.join(totals, "order_id", "left"), *PURCHASE_TOTALS
    )
    events = milestones.select(
        surrogate_key("order_id", "event_type").alias("event_id"),
        "order_id",
        "event_type",
        "event_time",
        *[
            F.when(F.col("event_type") == PURCHASE, null_to_zero(name)).alias(name)
            for name in PURCHASE_TOTALS
        ],
    )
    options = {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
        "ignoreNullFields": "true",
    }
    return events.withColumn("message", F.to_json(F.struct(*EVENT_FIELDS), options))
