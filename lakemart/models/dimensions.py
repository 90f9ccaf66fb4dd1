"""Dimension tables of the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.keys import KEY_SEPARATOR, date_key, surrogate_key
from lakemart.functions.packed_ids import with_packed_ids
from lakemart.functions.times import month_start
from lakemart.models.staging import ADDRESS_COLUMNS
from lakemart.operators.history import build_scd2_versions
from lakemart.operators.joins import join_aggregated
from lakemart.storage.contracts import TableContract

# Default reporting date range of the warehouse (inclusive).
DEFAULT_CALENDAR = (date(2016, 1, 1), date(2018, 12, 31))

DIM_DATE_CONTRACT = TableContract(
    columns=(
        "date_key int, calendar_date date, year int, quarter int, month int, month_name string, month_start date, "
        "iso_day_of_week int, is_weekend boolean"
    ),
    required=("date_key",),
    key=("date_key",),
)
DIM_CUSTOMER_CONTRACT = TableContract(
    columns=(
        "customer_sk string, customer_unique_id string, zip_code_prefix string, city string, state string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, version_number bigint"
    ),
    required=("customer_sk", "customer_unique_id", "valid_from"),
    key=("customer_sk",),
)


def calendar_days(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Generate one ``calendar_date`` row per day from ``first_day`` to ``last_day``, inclusive."""
    return spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("calendar_date")
    )


def build_order_calendar(stg_orders: DataFrame) -> DataFrame:
    """Generate one ``calendar_date`` row per day of each year in which an order was purchased or delivered.

    Gaps between years are not filled, so a mistyped year adds only that year's dates.
    """
    years = F.explode(
        F.array(F.year("purchased_at"), F.year("delivered_to_customer_at"))
    ).alias("year")
    days = "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS calendar_date"
    return stg_orders.select(years).distinct().selectExpr(days)


def dim_date(days: DataFrame) -> DataFrame:
    """Build the date dimension with a date key and calendar attributes."""
    day = F.col("calendar_date")
    return days.select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        month_start(day).alias("month_start"),
        (F.weekday(day) + 1).alias("iso_day_of_week"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Build the product dimension with a surrogate key, category and volume. Volume is null on 64-bit overflow."""
    base_area = F.col("product_length_cm").cast("long") * F.col("product_width_cm")
    return stg_products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "category_name",
        "category_name_pt",
        "product_photos_qty",
        "product_weight_g",
        F.try_multiply(base_area, "product_height_cm").alias("product_volume_cm3"),
    )


def dim_seller(stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Build the seller dimension with a surrogate key and the zip prefix centroid, where available."""
    return join_aggregated(stg_sellers, stg_geolocation, "zip_code_prefix").select(
        surrogate_key("seller_id").alias("seller_key"),
        "seller_id",
        *ADDRESS_COLUMNS,
        "latitude",
        "longitude",
    )


def dim_customer(
    address_observations: DataFrame, separately_by: Sequence[str] = ()
) -> DataFrame:
    """Build the SCD Type 2 customer dimension with one version per address change, so A, B, A gives three versions.

    An address with any null component is treated as null. Null addresses compare equal, and a
    customer has no version before their first complete address. History is tracked separately
    for each combination of customer and ``separately_by`` values.
    """
    keys = ["customer_unique_id", *separately_by]
    separator = F.lit(KEY_SEPARATOR)
    observations = address_observations.select(
        *keys,
        "observed_at",
        F.concat("zip_code_prefix", separator, "city", separator, "state").alias(
            "address"
        ),
        *ADDRESS_COLUMNS,
    )
    versions = with_packed_ids(
        lambda df: build_scd2_versions(
            df, keys, "observed_at", "address", ADDRESS_COLUMNS
        ),
        observations,
    )
    return versions.select(
        surrogate_key("customer_unique_id", "valid_from", "address").alias(
            "customer_sk"
        ),
        "customer_unique_id",
        *ADDRESS_COLUMNS,
        "valid_from",
        "valid_to",
        "is_current",
        "version_number",
    )
