"""Tests for stream message parsing, validation and transport. All messages are synthetic; many are deliberately invalid."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from lakemart.session import create_small_dataframe
from lakemart.streaming import transport
from lakemart.streaming.messages import EVENT_FIELDS, parse_messages, parse_purchases
from tests.made_up_shop import make_event_message
from tests.support import assert_same_rows, column

NOON = "2018-01-01T12:00:00"
VALID_MESSAGE = make_event_message("e", "o", "purchased", NOON)
ESCAPED_MESSAGE = VALID_MESSAGE.replace("purchased", "purch\\u0061sed")
NULL_EVENT_FIELDS = dict.fromkeys(EVENT_FIELDS)

# Maps each message to its expected reject reason and the field values to assert.
VALIDATION_CASES = {
    VALID_MESSAGE: (
        None,
        {"event_id": "e", "event_time": datetime(2018, 1, 1, 12), "items_value": None},
    ),
    ESCAPED_MESSAGE: (None, {"event_type": "order_purchased"}),
    VALID_MESSAGE + ' {"event_id": "trailing"}': (None, {"event_id": "e"}),
    make_event_message(7, " o ", "purchased", NOON, note={"event_id": "inner"}): (
        None,
        {"event_id": "7", "order_id": " o "},
    ),
    make_event_message("1.5", "true", "shipped", NOON): (
        None,
        {"event_id": "1.5", "order_id": "true"},
    ),
    make_event_message("", "o", "shipped", NOON): (None, {"event_id": ""}),
    make_event_message("e", "o", "shipped", NOON, items_value=10.555): (
        None,
        {"items_value": Decimal("10.56")},
    ),
    make_event_message(
        "e", "o", "shipped", NOON, items_value="abc", freight_value=-1
    ): (None, {"freight_value": -1}),
    make_event_message("e", "o", "shipped", NOON, item_count=1.5, items_value=[1]): (
        None,
        {"item_count": None},
    ),
    make_event_message(
        "e", "o", "shipped", NOON, item_count=2**31, items_value=-(10**10)
    ): (None, {"items_value": None}),
    make_event_message("e", "o", "shipped", NOON, items_value=-0.004): (
        None,
        {"items_value": 0},
    ),
    VALID_MESSAGE[:-1]: ("malformed_json", NULL_EVENT_FIELDS),
    VALID_MESSAGE.replace('"', "'"): ("malformed_json", NULL_EVENT_FIELDS),
    f"[{VALID_MESSAGE}]": ("malformed_json", NULL_EVENT_FIELDS),
    "": ("malformed_json", NULL_EVENT_FIELDS),
    "null": ("malformed_json", NULL_EVENT_FIELDS),
    VALID_MESSAGE.upper(): ("malformed_json", NULL_EVENT_FIELDS),
    make_event_message(None, None, "shipped", NOON): (
        "malformed_json",
        NULL_EVENT_FIELDS,
    ),
    make_event_message(1.5, ["o"], "shipped", NOON): (
        "malformed_json",
        NULL_EVENT_FIELDS,
    ),
    make_event_message("e", True, "teleported", NOON): (
        "missing_required_field",
        {"event_id": "e", "order_id": None},
    ),
    make_event_message("e", "o", "shipped", "soon"): (
        "missing_required_field",
        {"event_time": None},
    ),
    '{"event_id": "e", "order_id": "o", "event_time": "2018-01-01T12:00:00"}': (
        "missing_required_field",
        {},
    ),
    make_event_message("e", "o", "Shipped", NOON, items_value=-1): (
        "unknown_event_type",
        {"items_value": -1},
    ),
    make_event_message("e", "o", "purchased", NOON, items_value=-0.005): (
        "negative_amount",
        {"items_value": Decimal("-0.01")},
    ),
}


@pytest.fixture(scope="module")
def messages(spark):
    return create_small_dataframe(spark, zip(VALIDATION_CASES), "value string")


@pytest.fixture(scope="module")
def parsed(messages):
    return {row.value: row for row in parse_messages(messages).collect()}


@pytest.mark.parametrize("message", VALIDATION_CASES)
def test_parse_messages_returns_expected_reject_reason_and_fields(parsed, message):
    reason, fields = VALIDATION_CASES[message]
    assert (
        parsed[message].reject_reason,
        {name: parsed[message][name] for name in fields},
    ) == (reason, fields)


def test_parse_purchases_matches_filtering_all_parsed_messages(messages):
    assert_same_rows(
        parse_purchases(messages),
        parse_messages(messages).filter(
            "reject_reason IS NULL AND event_type = 'order_purchased'"
        ),
    )


def test_kafka_options_start_at_earliest_offset_and_limit_batch_size():
    assert transport.topic_options("broker:9092", "orders", 500) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_preserve_offset_order_and_tombstones_become_empty_strings(spark):
    records_df = create_small_dataframe(
        spark,
        [("é".encode(), 0, 9), (None, 0, 8)],
        "value binary, partition int, offset bigint",
    )
    assert column(
        transport.from_topic_records(records_df).orderBy("arrival"), "value"
    ) == ["", "é"]
