"""Small shop datasets for tests. All people, addresses, comments and messages (including corrupt ones) are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakemart.sources.registry import SOURCES

HOME = ("1001", "Alto Verde", "sp")
AWAY = ("20040", "Beira Azul", "RJ")
FIRST_ARRIVAL_TIME = datetime(2017, 12, 31, 12)

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_COLUMN_TYPES = {
    name: dict.fromkeys(source.columns, _TEXT) for name, source in SOURCES.items()
} | {
    "order_item_reloads": dict.fromkeys(SOURCES["order_items"].columns, _TEXT)
    | {"loaded_at": _TIME},
    "order_messages": {"message_id": pa.int64(), "arrived_at": _TIME, "value": _TEXT},
    "landed_files": {
        "file_id": pa.int64(),
        "source_name": _TEXT,
        "landed_at": _TIME,
        "content": _TEXT,
    },
}


def to_csv_text(records: Iterable[Sequence], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def make_event_message(
    event_id: object, order_id: object, stage: str, event_time: str, **totals: object
) -> str:
    """Serialize an order event as JSON. ``stage`` is the event type without the ``order_`` prefix."""
    fields = {
        "event_id": event_id,
        "order_id": order_id,
        "event_type": f"order_{stage}",
        "event_time": event_time,
    }
    return json.dumps(fields | totals)


class ShopDataBuilder:
    """Collects rows per source table and writes them as landing CSV files or a Parquet data directory."""

    def __init__(self):
        self.rows: dict[str, list[tuple]] = {name: [] for name in _COLUMN_TYPES}

    def add(self, table: str, *values: object) -> ShopDataBuilder:
        """Add a row, padding omitted trailing columns with nulls."""
        self.rows[table].append(
            values + (None,) * (len(_COLUMN_TYPES[table]) - len(values))
        )
        return self

    def order(
        self,
        order_id: str,
        purchased_at: str | None,
        customer_unique_id: str | None = "ana",
        address: Sequence[str | None] = HOME,
        status: str | None = "shipped",
        later_times: Sequence[str | None] = (),
        prices: Sequence[str | None] = ("10.00",),
        paid: str | None = "12.00",
    ) -> ShopDataBuilder:
        """Add an order with its own customer row, one line item per price and one payment."""
        self.add(
            "orders", order_id, f"c-{order_id}", status, purchased_at, *later_times
        )
        self.add("customers", f"c-{order_id}", customer_unique_id, *address)
        for line_number, price in enumerate(prices, 1):
            self.add(
                "order_items",
                order_id,
                str(line_number),
                "kite",
                "north",
                purchased_at,
                price,
                "2.00",
            )
        return self.add("order_payments", order_id, "1", "voucher", "1", paid)

    def withdraw(self, order_id: str) -> ShopDataBuilder:
        self.rows["orders"] = [row for row in self.rows["orders"] if row[0] != order_id]
        return self

    def send(self, *messages: str) -> ShopDataBuilder:
        """Add messages with arrival times one hour apart and decreasing message IDs."""
        for message in messages:
            message_count = len(self.rows["order_messages"])
            self.add(
                "order_messages",
                -message_count,
                FIRST_ARRIVAL_TIME + timedelta(hours=message_count),
                message,
            )
        return self

    def land(self, landing_dir: Path) -> str:
        landing_dir.mkdir(exist_ok=True)
        for name, source in SOURCES.items():
            (landing_dir / f"{name}.csv").write_bytes(
                to_csv_text([source.columns, *self.rows[name]]).encode()
            )
        return str(landing_dir)

    def export(self, data_dir: Path) -> str:
        data_dir.mkdir(exist_ok=True)
        for name, column_types in _COLUMN_TYPES.items():
            records = [
                dict(zip(column_types, row, strict=True)) for row in self.rows[name]
            ]
            prefix = "src_" if name in SOURCES else ""
            pq.write_table(
                pa.Table.from_pylist(records, pa.schema(column_types)),
                data_dir / f"{prefix}{name}.parquet",
            )
        return str(data_dir)


def build_minimal_shop() -> ShopDataBuilder:
    """Build a valid dataset with one product, one seller and no orders."""
    return (
        ShopDataBuilder()
        .add("products", "kite", "pipas", "4", "40", "1", "200", "10", "2", "30")
        .add("category_translation", "pipas", "kites")
        .add("sellers", "north", *HOME)
        .add("geolocation", "01001", "-23.5", "-46.6")
        .add("geolocation", "20040", "-22.9", "-43.2")
    )


def build_edge_case_shop() -> ShopDataBuilder:
    """Build a dataset with nulls, duplicates, ties, orphaned foreign keys and boundary values for every rule."""
    shop = build_minimal_shop()
    for add_rows in (
        _add_edge_case_reference_data,
        _add_edge_case_orders,
        _add_edge_case_child_records,
        _add_edge_case_messages,
        _add_edge_case_files,
    ):
        add_rows(shop)
    return shop


def _add_edge_case_reference_data(shop: ShopDataBuilder) -> None:
    shop.add(
        "products",
        "lamp",
        " luzes ",
        "2.5",
        "-2.5",
        "n/a",
        "1e2",
        "2147483647",
        "2147483647",
        "2147483647",
    )
    shop.add("products", "rug", "TAPETES", "", " ", None, "2147483648", "1", None, "1")
    shop.add("products", "box", "  ").add("products", "vase", "vasos")
    shop.add("category_translation", "luzes", "lights").add(
        "category_translation", "luzes ", "lamps"
    )
    shop.add("category_translation", "vasos", None).add(
        "category_translation", "tapetes", "rugs"
    )
    shop.add("sellers", "south", " 20040-120 ", ' SÃO "Zé" ', " rj").add(
        "sellers", "lost", "77", "", None
    )
    shop.add("sellers", "idle")
    for coordinates in (
        ("-33.8", "-73.99"),
        ("5.3", "-34.8"),
        ("5.30000000000001", "-40"),
        ("-1,5", "-40"),
        ("", None),
    ):
        shop.add("geolocation", " 999", *coordinates)
    shop.add("geolocation", "1001", "-23.500001", "-4.66e1").add(
        "geolocation", None, "0", "-50"
    )


def _add_edge_case_orders(shop: ShopDataBuilder) -> None:
    on_time = (
        "2017-10-15 00:45:00",
        "2017-10-16 08:00:00",
        "2017-10-20 23:59:59",
        "2017-10-20 00:00:00",
    )
    late = (
        "2017-11-09 00:00:00",
        "2017-11-08 00:00:00",
        "2017-11-24 00:00:00",
        "2017-11-21 12:00:00",
    )
    out_of_order = ("", "soon", "2017-11-30 00:00:00", None)
    shop.order(
        "first",
        "2017-10-15 00:30:00",
        status=" Delivered",
        later_times=on_time,
        prices=["24.995", "1.005"],
    )
    shop.order(
        "moved",
        "2017-11-05 10:00:00",
        address=AWAY,
        status="delivered",
        later_times=late,
        paid="13.00",
    )
    shop.order(
        "back",
        "2017-12-01 00:00:00",
        status="delivered",
        later_times=out_of_order,
        paid="13.01",
    )
    shop.order(
        "next-year", " 2018-03-04 09:00:00 ", status="CANCELED", prices=["250", None]
    )
    shop.order("twin-a", "2018-07-01 12:00:00", "bo", HOME, "delivered")
    shop.order("twin-b", "2018-07-01 12:00:00", "bo", AWAY, prices=["-10"])
    shop.order("no-address", "2016-12-31 23:59:59", "cy", (None, "x", "SP"), None)
    shop.order("some-address", "2017-11-30 23:59:59", "cy", AWAY, "unavailable")
    shop.order(
        "same-address",
        "2018-01-02 00:00:00",
        "cy",
        AWAY,
        prices=["9999999999.99", "49,90"],
    )
    shop.order("half-address", "2018-02-02 00:00:00", "cy", ("1", None, "MG"), "lost")
    shop.order("other-half", "2018-09-02 00:00:00", "cy", (None, "y", None))
    shop.order("nobody", "2017-11-11 11:11:11", None, prices=[], paid=None)
    shop.order("undated", "2018-02-30 00:00:00", "di").order(
        "too-early", "2015-06-01 00:00:00", "di", AWAY
    )
    shop.order("last", "2018-10-02 00:00:00", "ed", ("", "", ""), prices=["0"])
    shop.add("orders", "shared-row", "c-moved", "shipped", "2017-10-02 00:00:00")
    shop.add("orders", "no-row", "unknown", "created", "2017-11-02 00:00:00").add(
        "orders", "bare"
    )


def _add_edge_case_child_records(shop: ShopDataBuilder) -> None:
    for order_id, line_number, product_id, seller_id, price in (
        ("first", "3", "lamp", "south", "50"),
        ("first", "3", "lamp", "south", "50"),
        ("first", "3.0", "rug", "lost", "99.99"),
        ("moved", "2", "box", "south", "100"),
        ("moved", "x", "ghost", "lost", "7"),
        ("back", "2", None, None, "1e1"),
        ("back", "3", "vase", "ghost", "10000000000"),
        ("no-row", "1", "kite", "north", "5"),
        ("ghost", "1", "kite", "north", "5"),
    ):
        shop.add(
            "order_items",
            order_id,
            line_number,
            product_id,
            seller_id,
            "2017-13-01 00:00:00",
            price,
        )
    for loaded_at, price in (
        (datetime(2018, 11, 1), "1"),
        (datetime(2018, 11, 5), "2"),
        (datetime(2018, 11, 9), None),
    ):
        shop.add(
            "order_item_reloads",
            "first",
            "3",
            "kite",
            "north",
            None,
            price,
            None,
            loaded_at,
        )
    for _ in range(2):
        shop.add(
            "order_item_reloads",
            "moved",
            "9",
            "kite",
            "north",
            None,
            "3",
            "1",
            datetime(2018, 12, 6),
        )
        shop.add("order_payments", "first", "2.0", " Credit_Card ", "2.5", "9.005")
    shop.add("order_payments", "ghost", "1", None, None, "12,50")
    default_timestamp = "2018-01-01 00:00:00"
    for review_id, order_id, score, answered_at in (
        ("r1", "first", "5", "2017-11-01 00:00:00"),
        ("r3", "first", "1", default_timestamp),
        ("r2", "first", "2", default_timestamp),
        ("r2", "first", "4", default_timestamp),
        ("r0", "first", "3", ""),
        ("r4", "moved", "0", None),
        ("r4", "twin-a", None, default_timestamp),
        ("r5", "twin-b", "1", default_timestamp),
        ("r5", "undated", "1", default_timestamp),
        ("r6", "back", "2.4", default_timestamp),
        ("r6", "ghost", "6", default_timestamp),
    ):
        shop.add(
            "order_reviews",
            review_id,
            order_id,
            score,
            "",
            ' so-so,\r\n"really"\\ 🙂 ',
            default_timestamp,
            answered_at,
        )


def _add_edge_case_messages(shop: ShopDataBuilder) -> None:
    purchase_message = make_event_message(
        "e1",
        "first",
        "purchased",
        "2017-10-15T00:30:00",
        item_count=2,
        items_value=10.555,
    )
    shop.send(
        make_event_message("e4", "first", "delivered", "2017-10-20T23:59:59"),
        make_event_message(
            "e1", "first", "purchased", "2017-10-15T00:30:00", items_value=-1
        ),
        purchase_message,
        purchase_message[:-7],
        "",
        make_event_message("e2", "first", "approved", "2017-10-15T00:50:00"),
        make_event_message("e2", "moved", "shipped", "2017-10-15T00:55:00"),
        make_event_message(
            "e5",
            "moved",
            "purchased",
            "2017-11-05T10:00:00",
            items_value="unknown",
            freight_value=-2,
        ),
        make_event_message("e6", "moved", "approved", "2017-11-09T00:00:00"),
        make_event_message(
            7, "probe", "purchased", "2017-11-02T10:00:00", items_value=3
        )
        + " #retry",
        make_event_message("e8", "probe", "approved", "2017-11-02T11:00:00"),
        make_event_message("e9", None, "shipped", "2017-11-02T12:00:00"),
        make_event_message(
            "e10",
            "back",
            "purchased",
            "2017-12-01T00:00:00",
            items_value=10,
            freight_value=2,
        ),
        purchase_message,
        purchase_message[:-7],
        make_event_message("e11", "first", "approved", "2017-10-15T00:45:00"),
        make_event_message("e12", "moved", "shipped", "2017-11-16T00:00:01"),
        make_event_message("e13", "back", "teleported", "2017-12-02T00:00:00"),
        "[]",
    )


def _add_edge_case_files(shop: ShopDataBuilder) -> None:
    columns = SOURCES["sellers"].columns
    valid_csv = to_csv_text([columns, ("north", *HOME)])
    contents = [
        valid_csv,
        valid_csv,
        "",
        valid_csv,
        "\ufeff" + valid_csv,
        valid_csv,
        "\n" + valid_csv,
        valid_csv.replace(",", ";"),
    ]
    contents += [
        to_csv_text([columns[::-1]], "\r\n"),
        to_csv_text([[*columns, "x", "x"]]),
        valid_csv.replace(columns[0], " seller_id "),
    ]
    for file_id, content in enumerate(contents):
        shop.add(
            "landed_files",
            file_id,
            "sellers",
            datetime(2018, 1, 1 + file_id // 2),
            content,
        )
    shop.add("landed_files", -1, "unheard_of", datetime(2018, 1, 1), valid_csv)
