"""The model dependency graph and a catalog that resolves models by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakemart.functions.packed_ids import packed, unpack_ids
from lakemart.models import (
    data_quality,
    dimensions,
    facts,
    intermediate,
    marts,
    staging,
)
from lakemart.session import work_folder
from lakemart.sources.exports import read_export
from lakemart.sources.registry import SOURCES
from lakemart.storage.contracts import TableContract
from lakemart.storage.tables import MissingTable
from lakemart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A model whose ``build`` takes the DataFrames named in ``inputs``. Unless ``stored``, it is recomputed on read.

    A ``packable`` model returns the same rows when its input ids are packed (see ``lakemart.functions.packed_ids``).
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    stored: bool = True
    contract: TableContract | None = None
    packable: bool = False


# Topologically ordered: each model is listed after its dependencies.
MODELS = {
    "stg_orders": Model(staging.stg_orders, ("orders",)),
    "stg_order_items": Model(staging.stg_order_items, ("order_items",)),
    "stg_order_payments": Model(staging.stg_order_payments, ("order_payments",)),
    "stg_order_reviews": Model(staging.stg_order_reviews, ("order_reviews",)),
    "stg_customers": Model(staging.stg_customers, ("customers",)),
    "stg_products": Model(staging.stg_products, ("products", "category_translation")),
    "stg_sellers": Model(staging.stg_sellers, ("sellers",)),
    "stg_geolocation": Model(staging.stg_geolocation, ("geolocation",)),
    "int_customer_address_observations": Model(
        intermediate.int_customer_address_observations,
        ("stg_orders", "stg_customers"),
        stored=False,
        packable=True,
    ),
    "int_order_item_totals": Model(
        intermediate.int_order_item_totals, ("stg_order_items",), stored=False
    ),
    "int_order_payments": Model(
        intermediate.int_order_payments, ("stg_order_payments",), stored=False
    ),
    "dim_date": Model(dimensions.dim_date, ("calendar",)),
    "dim_product": Model(dimensions.dim_product, ("stg_products",)),
    "dim_seller": Model(dimensions.dim_seller, ("stg_sellers", "stg_geolocation")),
    "dim_customer": Model(
        dimensions.dim_customer,
        ("int_customer_address_observations",),
        contract=dimensions.DIM_CUSTOMER_CONTRACT,
    ),
    "fct_order_items": Model(
        facts.fct_order_items,
        (
            "stg_order_items",
            "stg_orders",
            "stg_customers",
            "dim_product",
            "dim_seller",
            "dim_customer",
        ),
        contract=facts.LINE_FACT_CONTRACT,
        packable=True,
    ),
    "fct_orders": Model(
        facts.fct_orders,
        (
            "stg_orders",
            "stg_customers",
            "int_order_item_totals",
            "int_order_payments",
            "stg_order_reviews",
        ),
        packable=True,
    ),
    "mart_category_monthly": Model(
        marts.mart_category_monthly,
        ("fct_order_items", "fct_orders", "dim_product", "dim_date"),
        packable=True,
    ),
    "mart_category_share_monthly": Model(
        marts.mart_category_share_monthly, ("mart_category_monthly",)
    ),
    "mart_category_price_bands": Model(
        marts.mart_category_price_bands,
        ("fct_order_items", "fct_orders", "dim_product"),
        packable=True,
    ),
    "mart_seller_performance": Model(
        marts.mart_seller_performance,
        ("fct_order_items", "fct_orders", "dim_product", "dim_seller"),
        packable=True,
    ),
    "mart_delivery_review_impact": Model(
        marts.mart_delivery_review_impact, ("fct_orders",)
    ),
    "dq_issues": Model(
        data_quality.dq_issues,
        ("stg_orders", "fct_orders", "stg_products", "dim_seller"),
    ),
    "dq_summary": Model(data_quality.dq_summary, ("dq_issues",)),
}

STAGING_MODELS = [name for name in MODELS if name.startswith("stg_")]
MART_MODELS = [name for name in MODELS if name not in STAGING_MODELS]


class Catalog:
    """Resolves sources and models by name. Models that are not supplied are built lazily and memoized."""

    def __init__(
        self,
        spark: SparkSession,
        readers: Mapping[str, Callable[[], DataFrame]],
        calendar: tuple[date, date] = dimensions.DEFAULT_CALENDAR,
    ):
        self.spark = spark
        self._readers = {
            "calendar": partial(dimensions.calendar_days, spark, *calendar),
            **readers,
        }
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def over_exports(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Create a catalog that builds models directly from the source exports in ``data_dir``."""
        return cls(
            spark,
            {name: partial(read_export, spark, data_dir, name) for name in SOURCES},
        )

    @classmethod
    def over_warehouse(
        cls,
        warehouse: Warehouse,
        calendar: tuple[date, date] = dimensions.DEFAULT_CALENDAR,
    ) -> Catalog:
        """Create a catalog over the current snapshots of the warehouse tables."""
        snapshots = [
            store.snapshot()
            for store in (warehouse.raw, warehouse.staging, warehouse.marts)
        ]
        readers = {
            name: partial(snapshot.read, name)
            for snapshot in snapshots
            for name in snapshot.tables
        }
        return cls(warehouse.spark, readers, calendar)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                self._readers[name]() if name in self._readers else self.build(name)
            )
        return self._frames[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Register ``rows`` under ``name`` for all subsequent model builds."""
        self._frames[name] = rows

    def computed_once(self, name: str) -> Catalog:
        """Materialize an expensive model as Parquet in the shared work directory for reuse, and return the catalog.

        Unlike a checkpoint, Parquet files give Spark accurate size statistics and allow column pruning.
        """
        path = work_folder(self.spark, name)
        self[name].write.parquet(path)
        self[name] = self.spark.read.schema(self[name].schema).parquet(path)
        return self

    def build(self, name: str, **overrides: DataFrame) -> DataFrame:
        """Rebuild a model from its inputs, with ``overrides`` taking precedence over catalog entries."""
        if name not in MODELS:
            raise MissingTable(f"{name} is neither a model nor a loaded source")
        model = MODELS[name]
        return model.build(
            *[overrides[dep] if dep in overrides else self[dep] for dep in model.inputs]
        )

    def build_packed(self, name: str, **overrides: DataFrame) -> DataFrame:
        """Like ``build``, for stored inputs. If the model is ``packable``, pack the input ids and unpack the result."""

        def get_packed_input(dep: str) -> DataFrame:
            if dep in overrides:
                return packed(overrides[dep])
            return packed(self[dep]) if MODELS[dep].stored else build_from_packed(dep)

        def build_from_packed(model_name: str) -> DataFrame:
            return MODELS[model_name].build(
                *map(get_packed_input, MODELS[model_name].inputs)
            )

        return (
            unpack_ids(build_from_packed(name))
            if MODELS[name].packable
            else self.build(name, **overrides)
        )


def line_fact_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """A catalog over exports for the line fact, whose point-in-time join reads the customer history several times."""
    return Catalog.over_exports(spark, data_dir).computed_once("dim_customer")


def sales_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a catalog for marts and sales reports, using ``facts.with_dimension_keys`` in place of the line fact."""
    catalog = Catalog.over_exports(spark, data_dir)
    catalog["fct_order_items"] = facts.with_dimension_keys(catalog["stg_order_items"])
    return catalog
