"""Build the staging and mart layers, gating downstream models on data quality checks."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from lakemart.functions.packed_ids import packed, with_packed_ids
from lakemart.models.catalog import MART_MODELS, MODELS, STAGING_MODELS, Catalog
from lakemart.models.dimensions import DEFAULT_CALENDAR
from lakemart.models.intermediate import orders_with_buyer
from lakemart.models.marts import sales_subtotals
from lakemart.plans import line_fact
from lakemart.plans.staged_batches import StagedBatches, fingerprint
from lakemart.quality.assertions import find_duplicate_hashes
from lakemart.quality.suite import CheckResult, get_checks_for_models, run_checks
from lakemart.session import cached, run_concurrently
from lakemart.sources.registry import ORDER_SOURCES
from lakemart.storage.contracts import ContractViolation
from lakemart.storage.tables import Snapshot, TableStore, Transaction
from lakemart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

Writer = Callable[[Transaction, Catalog], None]

# Joins shared by several models and checks, keyed by their inputs. Once cached, Spark reuses them in matching plans.
SHARED_STEPS: dict[tuple[str, ...], Callable[..., DataFrame]] = {
    ("stg_orders", "stg_customers"): orders_with_buyer,
    ("fct_order_items", "fct_orders", "dim_product"): sales_subtotals,
}


@dataclass(frozen=True)
class StagingReport:
    results: Sequence[CheckResult]

    @property
    def passed(self) -> bool:
        """Whether staging has no blocking failures, so the marts can be built."""
        return not any(result.blocks for result in self.results)


@dataclass(frozen=True)
class ModelOutcome:
    model: str
    status: str
    rows_written: int | None = None
    results: Sequence[CheckResult] = ()
    published: bool = False

    @property
    def warned(self) -> bool:
        return any(result.warns for result in self.results)


@dataclass(frozen=True)
class MartsReport:
    outcomes: Sequence[ModelOutcome]

    @property
    def passed(self) -> bool:
        return all(outcome.status == PASSED for outcome in self.outcomes)


def build_staging(warehouse: Warehouse, *, full_refresh: bool = False) -> StagingReport:
    """Parse new raw data into typed staging tables, then run all staging checks. Each batch is parsed only once."""
    raw = warehouse.raw.snapshot()
    with warehouse.staging.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            [
                partial(_refresh_staging_model, txn, raw, name, full_refresh)
                for name in STAGING_MODELS
            ],
        )
    return check_staging(Catalog.over_warehouse(warehouse))


def _refresh_staging_model(
    change: Transaction, raw: Snapshot, name: str, full_refresh: bool
) -> None:
    """Drop stale partitions and build missing ones. Both are detected by key, which is a raw file fingerprint."""
    model = MODELS[name]
    batches = (
        raw.partitions(model.inputs[0]) if model.inputs[0] in ORDER_SOURCES else {}
    )
    if batches:
        batches_by_key = {
            fingerprint(partition): [batch_id]
            for batch_id, partition in batches.items()
        }
    else:
        batches_by_key = {fingerprint(*map(raw.partitions, model.inputs)): None}
    unchanged_keys = (
        []
        if full_refresh
        else [key for key in change.partitions(name) if key in batches_by_key]
    )
    change.keep_partitions(name, unchanged_keys)
    for key in batches_by_key.keys() - unchanged_keys:
        change.replace_partition(
            name,
            key,
            model.build(
                *[raw.read(source, batches_by_key[key]) for source in model.inputs]
            ),
        )


def write_staging(change: Transaction, catalog: Catalog) -> None:
    """Materialize all staging models and point ``catalog`` at them, so the raw text is parsed only once."""

    def write_model(name: str) -> None:
        change.replace(name, catalog[name])
        catalog[name] = change.read(name)

    run_concurrently(
        catalog.spark, [partial(write_model, name) for name in STAGING_MODELS]
    )


def check_staging(catalog: Catalog) -> StagingReport:
    """Run all staging checks without stopping at the first failure."""
    return StagingReport(
        _log_results(run_checks(catalog, get_checks_for_models(*STAGING_MODELS)))
    )


def build_marts(
    warehouse: Warehouse,
    calendar: tuple[date, date] = DEFAULT_CALENDAR,
    *,
    full_refresh: bool = False,
    gated: bool = True,
) -> MartsReport:
    """Build and check all models downstream of staging. The line fact is incremental; other tables are overwritten."""

    def refresh_line_fact(change: Transaction, catalog: Catalog) -> None:
        line_fact.refresh(change, catalog, StagedBatches(warehouse), full=full_refresh)

    warehouse_catalog = Catalog.over_warehouse(warehouse, calendar)
    if (
        not gated
        and not find_duplicate_hashes(
            warehouse_catalog["stg_customers"], "customer_id"
        ).isEmpty()
    ):
        # A customer row repeats in every batch containing one of its orders. In gated runs, staging checks block this.
        warehouse_catalog["stg_customers"] = with_packed_ids(
            lambda df: df.distinct(), warehouse_catalog["stg_customers"]
        )
    return build_models(
        warehouse_catalog,
        warehouse.marts,
        {line_fact.TABLE: refresh_line_fact},
        gated=gated,
    )


def build_models(
    catalog: Catalog,
    store: TableStore,
    writers: Mapping[str, Writer] | None = None,
    *,
    gated: bool = True,
) -> MartsReport:
    """Build the models downstream of staging, each as soon as its dependencies have passed their checks.

    Tables follow write-audit-publish, so readers keep the last good version of a failed model.
    Its downstream models are skipped; all others continue. If ``gated`` is false, failed checks
    are only reported. ``writers`` overrides the write step for specific models.
    """
    futures: dict[str, Future[ModelOutcome]] = {}
    uncached_steps = dict(SHARED_STEPS)
    cache_stack = ExitStack()
    cache_lock = threading.Lock()

    def cache_shared_steps(name: str) -> None:
        with cache_lock:
            for inputs in [
                step_inputs
                for step_inputs in uncached_steps
                if set(step_inputs) <= set(MODELS[name].inputs)
            ]:
                cache_stack.enter_context(
                    cached(
                        uncached_steps.pop(inputs)(
                            *[packed(catalog[input_name]) for input_name in inputs]
                        )
                    )
                )

    def all_published(names: Sequence[str]) -> bool:
        return all(
            futures[name].result().published for name in names if name in MART_MODELS
        )

    def build_model(name: str) -> ModelOutcome:
        checks = get_checks_for_models(name)
        if not all_published(
            [
                *MODELS[name].inputs,
                *(dependency for check in checks for dependency in check.needs),
            ]
        ):
            logger.warning("%s is skipped: a model it reads did not pass", name)
            return ModelOutcome(name, SKIPPED)
        cache_shared_steps(name)
        if not MODELS[name].stored:
            catalog[name] = catalog.build_packed(name)
            return ModelOutcome(name, PASSED, published=True)
        return _write_test_publish(
            name, catalog, store, (writers or {}).get(name), gated
        )

    with cache_stack, ThreadPoolExecutor(len(MART_MODELS)) as pool:
        for model in MART_MODELS:
            futures[model] = pool.submit(
                inheritable_thread_target(catalog.spark)(partial(build_model, model))
            )
    return MartsReport([future.result() for future in futures.values()])


def _write_test_publish(
    name: str, catalog: Catalog, store: TableStore, writer: Writer | None, gated: bool
) -> ModelOutcome:
    txn = store.begin()
    try:
        if writer:
            writer(txn, catalog)
        else:
            txn.replace(name, catalog.build_packed(name), MODELS[name].contract)
    except ContractViolation as violation:
        logger.error("%s", violation)
        return ModelOutcome(name, FAILED)
    catalog[name] = txn.read(name)
    results = _log_results(run_checks(catalog, get_checks_for_models(name)))
    status = FAILED if any(result.blocks for result in results) else PASSED
    if published := status == PASSED or not gated:
        txn.commit()
    return ModelOutcome(name, status, txn.row_count(name), results, published)


def _log_results(results: Sequence[CheckResult]) -> Sequence[CheckResult]:
    for result in results:
        if result.failures:
            level = logging.ERROR if result.blocks else logging.WARNING
            logger.log(level, "%s found %d violations", result.check, result.failures)
    return results
