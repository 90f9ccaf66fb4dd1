"""The folder layout of a warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from lakemart.session import work_folder
from lakemart.storage.tables import TableStore


class Warehouse:
    """One table store per layer under ``root``, which defaults to a new path in the shared work folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or work_folder(spark, "warehouse"))

    @cached_property
    def intake(self) -> TableStore:
        """Validation results for incoming files, and source rows with unparseable values."""
        return TableStore(self.spark, f"{self.root}/intake")

    @cached_property
    def raw(self) -> TableStore:
        """Source data stored as strings, and the load audit log."""
        return TableStore(self.spark, f"{self.root}/raw")

    @cached_property
    def staging(self) -> TableStore:
        """Typed and cleaned source data."""
        return TableStore(self.spark, f"{self.root}/staging")

    @cached_property
    def marts(self) -> TableStore:
        """Dimensions, facts, marts and data-quality findings."""
        return TableStore(self.spark, f"{self.root}/marts")

    @cached_property
    def reports(self) -> TableStore:
        """Reports and forecasts derived from the marts."""
        return TableStore(self.spark, f"{self.root}/reports")

    @property
    def stores(self) -> list[TableStore]:
        return [self.intake, self.raw, self.staging, self.marts, self.reports]

    def create_views(self, partition_column: str = "partition_key") -> list[str]:
        """Register every table as a temp view (``raw_<name>`` for raw tables) and return the view names.

        Raw tables partitioned by batch and facts partitioned by month expose the partition key as
        ``partition_column``. Filters on that column prune the other partitions' files.
        """
        view_names = []
        for store in self.stores:
            snapshot = store.snapshot()
            prefix = "raw_" if store is self.raw else ""
            include_partition = store in (self.raw, self.marts)
            for table in snapshot.tables:
                df = (
                    snapshot.read_with_partition(table, partition_column)
                    if include_partition
                    else snapshot.read(table)
                )
                df.createOrReplaceTempView(prefix + table)
                view_names.append(prefix + table)
        return view_names
