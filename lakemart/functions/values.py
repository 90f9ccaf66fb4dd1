"""Parse exported strings into typed values.

Blank, malformed and out-of-range values become null, so one bad value never fails a build;
``lakemart.sources.unreadable`` reports the rejected values. Spark's casts are too permissive
(they accept tabs, dates without a time and time zone suffixes), so each cast is guarded by a regex.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_LENGTH = 5
MONEY_TYPE = "decimal(12,2)"

_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
# Maximum number of digits in any decimal type, on either side of the decimal point.
_DECIMAL_PLACES = 38


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it does not match ``pattern`` or the cast fails."""
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def to_time(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``."""
    return cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def _to_decimal(text: Column | str, data_type: str) -> Column:
    """Parse a decimal, short-circuiting zeros and extreme exponents: rescaling 1e-999999999 would fail the task."""
    text = as_column(text)
    exponent = F.substring_index(F.upper(text), "E", -1).try_cast("double")
    value = text.try_cast(data_type)
    max_exponent = F.length(text) + _DECIMAL_PLACES
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(~text.contains("e") & ~text.contains("E"), value)
        .when(
            (exponent < -max_exponent) | ~text.rlike("[1-9].*[eE]"),
            F.lit(0).cast(data_type),
        )
        .when(exponent <= max_exponent, value),
    )


def to_number(text: Column | str) -> Column:
    """Parse a numeric string, rounding to 20 decimal places."""
    return _to_decimal(text, "decimal(38,20)")


def is_within(
    text: Column | str, number: Column, low: Decimal, high: Decimal
) -> Column:
    """Check whether the unrounded value of ``text``, parsed as ``number``, is within two nonzero inclusive bounds.

    ``text`` only matters when ``number`` equals a bound: its significant digits show which side it was rounded from.
    """
    digits = F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))

    def satisfies_bound(bound: Decimal, allows_larger_magnitude: bool) -> Column:
        bound_digits = "".join(map(str, bound.normalize().as_tuple().digits))
        return (
            (number != bound)
            | (digits == bound_digits)
            | (digits.startswith(bound_digits) == allows_larger_magnitude)
        )

    return (
        number.between(low, high)
        & satisfies_bound(low, low > 0)
        & satisfies_bound(high, high < 0)
    )


def to_money(text: Column | str) -> Column:
    """Parse a monetary amount, rounding half away from zero to cents."""
    return _to_decimal(text, MONEY_TYPE)


def to_int(text: Column | str) -> Column:
    """Parse a numeric string as a 32-bit integer, rounding half away from zero ('2.5' becomes 3)."""
    return _to_decimal(text, "decimal(10,0)").try_cast("int")


def clean_lower(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def clean_upper(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def clean_zip(text: Column | str) -> Column:
    """Normalize a zip prefix to five characters, restoring leading zeros and truncating longer codes."""
    return F.lpad(F.trim(text), ZIP_LENGTH, "0")


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))
