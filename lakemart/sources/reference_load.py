"""Refresh the raw reference tables: products, sellers, category translations and geolocation."""

from __future__ import annotations

import logging
from functools import partial

from lakemart.session import run_concurrently
from lakemart.sources.audit import (
    LoadRecord,
    get_current_loads,
    record_loads,
    next_load_timestamp,
    with_load_metadata,
)
from lakemart.sources.landing import LandedSource, Manifest
from lakemart.sources.registry import REFERENCE_SOURCES
from lakemart.storage.tables import TableStore

logger = logging.getLogger(__name__)


def refresh_reference_tables(
    raw_store: TableStore, manifest: Manifest
) -> list[LoadRecord]:
    """Overwrite reference tables whose checksum changed since the last audited load. Return the new load records."""
    txn = raw_store.begin()
    loaded_checksums = {
        (load.table_name, load.source_sha256) for load in get_current_loads(txn)
    }
    changed_sources = [
        manifest[name]
        for name in REFERENCE_SOURCES
        if (name, manifest[name].checksum) not in loaded_checksums
    ]
    logger.info(
        "reference tables to refresh: %s", [source.name for source in changed_sources]
    )
    if not changed_sources:
        return []
    loaded_at = next_load_timestamp(txn)

    def refresh_table(source: LandedSource) -> LoadRecord:
        batch_id = f"ref-{source.checksum[:12]}"
        row_count = txn.replace(
            source.name,
            with_load_metadata(source.read(raw_store.spark), batch_id, loaded_at),
        )
        return LoadRecord(batch_id, source.name, row_count, source.checksum, loaded_at)

    loads = run_concurrently(
        raw_store.spark, [partial(refresh_table, source) for source in changed_sources]
    )
    record_loads(txn, loads)
    txn.commit()
    return loads
