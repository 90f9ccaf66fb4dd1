"""Exact ratios, means and bands for reporting."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.values import as_column

TOTAL_TYPE = "decimal(22,2)"
EARTH_RADIUS_KM = 6371.0


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return ``numerator / denominator`` rounded once, half away from zero, or null on division by zero.

    Spark's decimal ``/`` and ``avg`` return an already rounded value, and double rounding
    turns 0.123445 into 0.1235. To avoid this, the numerator is first truncated so that the quotient
    is exact at ``scale + 1`` decimal places. Both inputs must be integers or decimals.
    """
    step = denominator * F.lit(Decimal(1).scaleb(-scale - 1))
    return F.try_divide(numerator - F.try_mod(numerator, step), denominator).try_cast(
        f"decimal({precision},{scale})"
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute a mean from a sum and count, rounded to 2 decimal places."""
    return exact_ratio(total, count, 12, 2)


def rounded_rate(numerator: Column, denominator: Column) -> Column:
    """Compute a rate between 0 and 1, rounded to 4 decimal places."""
    return exact_ratio(numerator, denominator, 5, 4)


def rounded_share(amount: Column, total: Column) -> Column:
    """Compute a share of the total to 4 decimal places. Negative amounts can put it outside [0, 1]."""
    return exact_ratio(amount, total, 22, 4)


def _weighted_sums(value: Column, weight: Column | str | None) -> tuple[Column, Column]:
    if weight is None:
        return F.sum(value), F.count(value)
    weight = as_column(weight)
    return F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight))


def exact_mean(value: Column | str, weight: Column | str | None = None) -> Column:
    """Aggregate function: return the mean of the non-null values, optionally weighted."""
    return rounded_mean(*_weighted_sums(as_column(value), weight))


def exact_rate(flag: Column | str, weight: Column | str | None = None) -> Column:
    """Aggregate function: return the fraction of non-null flags that are true, optionally weighted."""
    return rounded_rate(*_weighted_sums(as_column(flag).cast("int"), weight))


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return F.coalesce(value, F.lit(0))


def assign_band(
    value: Column | str,
    upper_bounds: Mapping[str, float],
    default: str,
    *,
    inclusive: bool = False,
) -> Column:
    """Return the first label with ``value < bound`` (``<=`` if ``inclusive``), or ``default`` if null or unmatched."""
    value = as_column(value)
    matches = [
        F.when(value <= bound if inclusive else value < bound, label)
        for label, bound in upper_bounds.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def explode_matching_labels(conditions: Mapping[str | int, Column]) -> Column:
    """Generate one row per label whose condition is true, evaluating all rules in a single scan."""
    return F.explode(
        F.array_compact(
            F.array(
                *[F.when(condition, label) for label, condition in conditions.items()]
            )
        )
    )


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = map(
        F.radians, (latitude_a, longitude_a, latitude_b, longitude_b)
    )
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))
