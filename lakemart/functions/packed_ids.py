"""Compact binary encoding of IDs to reduce shuffle size in joins and aggregations.

Hashed IDs account for most of a row's size and do not benefit from shuffle compression. An ID of 32 lowercase hex
digits packs into 16 bytes. Any other string keeps its bytes and never packs to a length of 16, so the encoding is
lossless and two IDs are equal if and only if their packed forms are. Packing does not preserve sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

ID_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "review_id",
    "order_item_key",
    "product_key",
    "seller_key",
    "customer_sk",
)

_PACK_SQL = r"""CASE WHEN {0} RLIKE r'\A[0-9a-f]{{32}}\z' THEN unhex({0})
    WHEN octet_length({0}) < 16 THEN binary({0}) ELSE concat(X'00', binary({0})) END"""
_UNPACK_SQL = """CASE WHEN length({0}) = 16 THEN lower(hex({0}))
    WHEN length({0}) < 16 THEN string({0}) ELSE string(substring({0}, 2)) END"""


def _convert_columns(
    rows: DataFrame, names: Collection[str], from_type: str, template: str
) -> DataFrame:
    templates = {
        name: template if name in names and dtype == from_type else "{0}"
        for name, dtype in rows.dtypes
    }
    return rows.selectExpr(
        *[f"{sql.format(f'`{name}`')} AS `{name}`" for name, sql in templates.items()]
    )


def packed(rows: DataFrame, names: Collection[str] = ID_COLUMNS) -> DataFrame:
    """Pack the string columns listed in ``names`` into binary."""
    return _convert_columns(rows, names, "string", _PACK_SQL)


def unpack_ids(rows: DataFrame, names: Collection[str] = ID_COLUMNS) -> DataFrame:
    """Unpack the binary columns listed in ``names`` back into strings."""
    return _convert_columns(rows, names, "binary", _UNPACK_SQL)


def with_packed_ids(
    transform: Callable[..., DataFrame], *inputs: DataFrame
) -> DataFrame:
    """Run ``transform`` on packed IDs to shrink shuffles. It may only test IDs for equality or pass them through as is."""
    names = {
        name
        for df in inputs
        for name, dtype in df.dtypes
        if name in ID_COLUMNS and dtype == "string"
    }
    return unpack_ids(transform(*map(packed, inputs)), names)
