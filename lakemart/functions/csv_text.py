"""Parse CSV files whose entire content is stored in a string column.

``from_csv`` parses a single record and does not expose its field count, so records and fields are
extracted with regexes instead. Every quantifier is possessive to prevent backtracking: matching stays
linear and does not grow the stack, however long a quoted comment is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# A record ends at the first LF or CRLF outside double quotes; an unmatched quote is treated as a literal.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_FIRST_RECORD_PATTERN = rf"\A{BYTE_ORDER_MARK}?+({_RECORD_PATTERN})"
_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+"|[^",]++|")*+),'
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def records(content: Column | str) -> Column:
    """Split CSV content into an array of records, header first, skipping empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def parse_fields(record: Column | str) -> Column:
    """Split a record into an array of unquoted fields."""
    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
        ),
        _unquote,
    )


def fields_to_columns(fields: Column | str, columns: Sequence[str]) -> list[Column]:
    """Expand an array of fields into named columns, converting empty strings to null."""
    return [
        F.nullif(F.get(fields, index), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]


def parse_header(content: Column | str) -> Column:
    """Return the column names without BOM, quotes or outer whitespace, or an empty array if the first line is empty."""
    header = F.regexp_extract(content, _FIRST_RECORD_PATTERN, 1)
    names = F.transform(
        parse_fields(header),
        lambda name: F.regexp_replace(name, _OUTER_WHITESPACE_PATTERN, ""),
    )
    return F.when(header != "", names).otherwise(F.array())
