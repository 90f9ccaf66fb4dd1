"""Registry of the nine warehouse sources, with their ordered columns and load strategies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

TEXT = "text"
TIME = "time"
NUMBER = "number"
MONEY = "money"
INT = "int"


class LoadClass(Enum):
    REFERENCE = "replaced whole whenever its content changes"
    ORDERS = "loaded by purchase interval"
    ORDER_CHILD = "loaded with the order that it names"
    ORDER_CUSTOMER = "loaded with the orders that name it"


@dataclass(frozen=True)
class Source:
    """A source's name, load class and logical column types."""

    name: str
    load_class: LoadClass
    kinds: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def schema(self) -> str:
        """All-string DDL schema. Casting is deferred to staging so that a malformed value never fails a load."""
        return ", ".join(f"{name} string" for name in self.kinds)


def _source(
    name: str, load_class: LoadClass, /, **column_types: str
) -> dict[str, Source]:
    return {name: Source(name, load_class, column_types)}


# Column names match the shop's export headers exactly, including the two that misspell "length".
SOURCES = {
    **_source(
        "orders",
        LoadClass.ORDERS,
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    **_source(
        "order_items",
        LoadClass.ORDER_CHILD,
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=MONEY,
        freight_value=MONEY,
    ),
    **_source(
        "order_payments",
        LoadClass.ORDER_CHILD,
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    **_source(
        "order_reviews",
        LoadClass.ORDER_CHILD,
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    **_source(
        "customers",
        LoadClass.ORDER_CUSTOMER,
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    **_source(
        "products",
        LoadClass.REFERENCE,
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    **_source(
        "sellers",
        LoadClass.REFERENCE,
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    **_source(
        "category_translation",
        LoadClass.REFERENCE,
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
    **_source(
        "geolocation",
        LoadClass.REFERENCE,
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=NUMBER,
        geolocation_lng=NUMBER,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
}

REFERENCE_SOURCES = [
    name for name, source in SOURCES.items() if source.load_class is LoadClass.REFERENCE
]
ORDER_SOURCES = [name for name in SOURCES if name not in REFERENCE_SOURCES]
