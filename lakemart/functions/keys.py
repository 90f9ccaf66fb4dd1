"""Deterministic keys, so that foreign keys in stored fact tables remain valid across rebuilds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.values import as_column

# Both constants are part of the hash input for stored keys; changing either orphans every stored fact row.
KEY_SEPARATOR = "|"
NULL_MARKER = "~null~"


def surrogate_key(*columns: Column | str) -> Column:
    """Return the hex MD5 hash of the columns, cast to strings and joined with ``KEY_SEPARATOR``."""
    string_columns = [
        F.coalesce(as_column(column).cast("string"), F.lit(NULL_MARKER))
        for column in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *string_columns))


def date_key(column: Column | str) -> Column:
    """Convert a date or timestamp to an integer key in yyyyMMdd format."""
    return F.year(column) * 10000 + F.month(column) * 100 + F.dayofmonth(column)
