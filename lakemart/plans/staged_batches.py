"""Map purchase months to staging partitions, so a month can be built without reading the others."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemart import __version__
from lakemart.sources.audit import get_current_loads
from lakemart.sources.order_load import Interval
from lakemart.storage.warehouse import Warehouse

# Line fact sources: those loaded in batches, and the reference tables shared by all months.
_BATCHED = ("order_items", "orders", "customers")
_SHARED = ("products", "sellers")


def fingerprint(*raw_files: object) -> str:
    """Return a hash identifying data derived from ``raw_files``. It changes on every reload or library upgrade."""
    return hashlib.sha256(repr([__version__, *raw_files]).encode()).hexdigest()[:16]


class StagedBatches:
    """A warehouse's loaded and staged batches, indexed by purchase month."""

    def __init__(self, warehouse: Warehouse):
        self._raw = warehouse.raw.snapshot()
        self._staging = warehouse.staging.snapshot()
        self._batches: dict[str, list[str]] = defaultdict(list)
        for load in sorted(
            load for load in get_current_loads(self._raw) if load.table_name == "orders"
        ):
            for month in Interval(load.interval_start, load.interval_end).months():
                self._batches[month.batch_id].append(load.batch_id)

    def _partitions(self, source: str, months: Sequence[str]) -> set[str]:
        raw_partitions = self._raw.partitions(source)
        batch_ids = {
            batch_id for month in months for batch_id in self._batches.get(month, [])
        }
        return {
            fingerprint(raw_partitions[batch_id])
            for batch_id in batch_ids & raw_partitions.keys()
        }

    def sources_by_month(self) -> dict[str, str]:
        """Return a fingerprint of each loaded month's line fact inputs, or an empty dict if staging is stale."""
        for source in _BATCHED:
            if (
                self._partitions(source, list(self._batches))
                != self._staging.partitions(f"stg_{source}").keys()
            ):
                return {}
        shared_partitions = [
            list(self._staging.partitions(f"stg_{source}")) for source in _SHARED
        ]
        return {
            month: fingerprint(
                shared_partitions,
                *[sorted(self._partitions(source, [month])) for source in _BATCHED],
            )
            for month in self._batches
        }

    def read(self, months: Sequence[str]) -> tuple[dict[str, DataFrame], int]:
        """Return staged lines, orders and customers for batches overlapping ``months``, and the customer row count."""
        staged = {
            f"stg_{name}": self._staging.read(
                f"stg_{name}", self._partitions(name, months)
            )
            for name in _BATCHED
        }
        customer_partitions = self._staging.partitions("stg_customers")
        # Deduplicate: a customer row repeats in every batch containing one of its orders.
        staged["stg_customers"] = staged["stg_customers"].distinct()
        return staged, sum(
            customer_partitions[key].rows
            for key in self._partitions("customers", months)
        )
