"""Parquet table storage with atomic multi-table commits.

Spark's built-in overwrite deletes the old files before the new ones exist, and covers one table at a
time. Here every write goes to a new folder, and a small versioned commit file then records which
folders make up each table::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_commits/0000000007.json

A job that fails before committing leaves no visible changes, and active readers are unaffected.
A store deletes only superseded folders that it wrote itself, and only on request; ``unused_folders``
lists the other folders that a retention job can delete.
"""

from __future__ import annotations

import json
import logging
import math
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.packed_ids import with_packed_ids
from lakemart.functions.times import utc_now
from lakemart.session import observe_metrics, create_small_dataframe
from lakemart.storage.contracts import (
    ContractViolation,
    TableContract,
    to_schema_ddl,
    require_columns,
)
from lakemart.storage.files import Folder

logger = logging.getLogger(__name__)

# Appended parts are compacted this many at a time, until they reach FULL_PART_ROWS.
PARTS_PER_PACK = 8
FULL_PART_ROWS = 10_000_000
# Each task may write to this many partitions before rebalancing by partition is worth a shuffle.
FEW_PARTITIONS = 4
# Spark's default codec barely compresses hashed IDs, which make up most of these tables.
_CODEC = "zstd"
_PARTITION = "partition"

# Merges a subset of a table's rows into fewer, equivalent rows during compaction.
CompactionTransform = Callable[[DataFrame], DataFrame]


class MissingTable(LookupError):
    """The requested table has not been written by any upstream step."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed a change to the same table first."""


class Part(NamedTuple):
    folder: str
    rows: int


class Table(NamedTuple):
    columns: str
    parts: Mapping[str, Part]


class Verdict(NamedTuple):
    outcome: str
    violations: int | None
    rows_stored: int
    reason: str | None = None


def _select_parts_to_compact(parts: Mapping[str, Part]) -> list[str]:
    """Select similarly sized parts. Size-tiered compaction bounds write amplification in long-running streams."""
    keys_by_tier = defaultdict(list)
    for key, part in parts.items():
        if part.rows < FULL_PART_ROWS:
            keys_by_tier[int(math.log(part.rows, PARTS_PER_PACK))].append(key)
    return next(
        (keys for keys in keys_by_tier.values() if len(keys) >= PARTS_PER_PACK), []
    )


class Snapshot:
    """The tables as of one commit, along with the key-value metadata (``notes``) committed by jobs."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        tables: Mapping[str, Table],
        notes: Mapping[str, str],
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.tables = dict(tables)
        self.notes = dict(notes)

    def row_count(self, name: str) -> int:
        """Return the row count recorded at write time, or 0 if the table does not exist."""
        return sum(part.rows for part in self.partitions(name).values())

    def partitions(self, name: str) -> Mapping[str, Part]:
        """Return the non-empty partitions, or an empty mapping if the table does not exist."""
        return self.tables[name].parts if name in self.tables else {}

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if name not in self.tables:
            raise MissingTable(
                f"no table {name} has been written to {self.store.folder.path}"
            )
        columns, parts = self.tables[name]
        return self._scan(
            columns,
            [
                part
                for key, part in parts.items()
                if partitions is None or key in partitions
            ],
        )

    def read_with_partition(self, name: str, partition_column: str) -> DataFrame:
        """Read a table, adding ``partition_column`` if it is partitioned. Filters on that column prune files."""
        key_by_folder = {
            part.folder: key
            for key, part in self.partitions(name).items()
            if key != part.folder
        }
        if not key_by_folder:
            return self.read(name)
        # Spark evaluates predicates that depend only on the file path during file listing.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        partition = F.coalesce(
            *[
                F.when(path.contains(f"/{folder}/"), key)
                for folder, key in key_by_folder.items()
            ]
        )
        return self.read(name).withColumn(partition_column, partition)

    def read_or_empty(self, name: str, columns: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it does not exist."""
        return self.read(name) if name in self.tables else self._scan(columns, [])

    def _scan(self, columns: str, parts: Collection[Part]) -> DataFrame:
        paths = [self.store.folder.path_of(part.folder) for part in parts]
        return (
            self.spark.read.schema(columns).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], columns)
        )


class Transaction(Snapshot):
    """A set of writes that stay isolated until ``commit``. Threads may write different tables concurrently."""

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version + 1, base.tables, base.notes)
        self._base = base

    def replace(
        self, name: str, rows: DataFrame, contract: TableContract | None = None
    ) -> int:
        """Overwrite the table with ``rows``, enforcing ``contract`` if given, and return the row count.

        Values are validated against the written files, so ``rows`` is computed only once.
        """
        if contract:
            contract.check_columns(name, rows)
        part = self._write(name, rows)
        if contract:
            contract.check_values(name, self._scan(contract.columns, [part]))
        self._set(name, rows, {part.folder: part})
        return part.rows

    def append(
        self,
        name: str,
        rows: DataFrame,
        compaction_fn: CompactionTransform = lambda rows: rows,
    ) -> int:
        """Append ``rows`` and return their count, compacting small parts from earlier appends as needed."""
        parts = dict(self._stored_parts(name, rows))
        if keys_to_compact := _select_parts_to_compact(parts):
            compacted = self._write(
                name, compaction_fn(self.read(name, keys_to_compact)).hint("rebalance")
            )
            parts = {key: parts[key] for key in parts if key not in keys_to_compact} | {
                compacted.folder: compacted
            }
        part = self._write(name, rows)
        self._set(name, rows, parts | {part.folder: part})
        return part.rows

    def compact(
        self, name: str, compaction_fn: CompactionTransform = lambda rows: rows
    ) -> None:
        """Compact an appended table into as few files as its row count requires. Empty tables are skipped."""
        if row_count := self.row_count(name):
            self.replace(
                name,
                compaction_fn(self.read(name)).coalesce(
                    math.ceil(row_count / FULL_PART_ROWS)
                ),
            )

    def replace_partitioned(
        self, name: str, rows: DataFrame, partition_by: Column
    ) -> None:
        """Overwrite the table with ``rows``, partitioned on ``partition_by`` (plain text, never null)."""
        self._set(name, rows, self._write_partitions(name, rows, partition_by))

    def replace_partition(self, name: str, partition: str, rows: DataFrame) -> int:
        """Overwrite one partition with ``rows`` and return the row count."""
        existing_parts = self._stored_parts(name, rows)
        part = self._write(name, rows)
        self._set(name, rows, {**existing_parts, partition: part})
        return part.rows

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column,
        partitions: Sequence[str],
        *,
        gathered: bool = False,
    ) -> dict[str, int]:
        """Overwrite the given partitions and return their row counts. Every row must belong to one of them.

        Unlike dynamic partition overwrite, this clears listed partitions that receive no rows. Set ``gathered``
        to skip the shuffle when ``rows`` is already clustered by partition, e.g. when read from the same table.
        """
        if len(partitions) == 1:
            return {partitions[0]: self.replace_partition(name, partitions[0], rows)}
        unchanged_parts = {
            key: part
            for key, part in self._stored_parts(name, rows).items()
            if key not in partitions
        }
        new_parts = self._write_partitions(
            name,
            rows,
            partition_by,
            gather=not gathered and len(partitions) > FEW_PARTITIONS,
        )
        self._set(name, rows, unchanged_parts | new_parts)
        return {
            key: new_parts[key].rows if key in new_parts else 0 for key in partitions
        }

    def keep_partitions(self, name: str, partitions: Collection[str]) -> None:
        """Drop all but the given partitions. If none are given, the next write recreates the table."""
        if partitions:
            columns, parts = self.tables[name]
            self.tables[name] = Table(columns, {key: parts[key] for key in partitions})
        else:
            self.tables.pop(name, None)

    def commit(self) -> None:
        """Atomically make all writes visible to readers."""
        self.store.publish(self._base, self)

    def require_columns(self, name: str, rows: DataFrame) -> None:
        """Raise ``SchemaMismatch`` if the table exists and ``rows`` does not match its schema."""
        if name in self.tables:
            require_columns(name, self.tables[name].columns, rows)

    def _stored_parts(self, name: str, rows: DataFrame) -> Mapping[str, Part]:
        self.require_columns(name, rows)
        return self.partitions(name)

    def _set(self, name: str, schema_df: DataFrame, parts: Mapping[str, Part]) -> None:
        self.tables[name] = Table(
            to_schema_ddl(schema_df),
            {key: part for key, part in parts.items() if part.rows},
        )

    def _write(self, name: str, rows: DataFrame) -> Part:
        folder = self.store.folder.new_name(name)
        rows, observation = observe_metrics(rows, rows=F.count("*"))
        rows.write.parquet(self.store.folder.path_of(folder), compression=_CODEC)
        return Part(folder, observation.get["rows"])

    def _write_partitions(
        self, name: str, rows: DataFrame, partition_by: Column, gather: bool = True
    ) -> dict[str, Part]:
        folder = self.store.folder.new_name(name)
        path = self.store.folder.path_of(folder)
        rows = rows.withColumn(_PARTITION, partition_by)
        if gather:
            # Rebalancing produces few files per partition while still splitting skewed partitions across tasks.
            rows = with_packed_ids(lambda df: df.hint("rebalance", _PARTITION), rows)
        rows.write.partitionBy(_PARTITION).parquet(path, compression=_CODEC)
        counts_df = (
            self.spark.read.schema(f"{_PARTITION} string")
            .parquet(path)
            .groupBy(_PARTITION)
            .count()
        )
        return {
            key: Part(f"{folder}/{_PARTITION}={key}", row_count)
            for key, row_count in sorted(counts_df.collect())
        }


class TableStore:
    """The tables under a root folder. Supports concurrent readers, but only one process should write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._latest = Snapshot(self, 0, {}, {})
        self._lock = threading.RLock()
        self._unused_since: dict[str, datetime] = {}

    def snapshot(self) -> Snapshot:
        """Return the snapshot for the latest commit."""
        with self._lock:
            version = self._newest_version()
            if version != self._latest.version:
                commit_data = json.loads(
                    self.folder.read_text(self._commit_file(version))
                )
                tables = {
                    name: Table(
                        columns, {key: Part(*part) for key, part in parts.items()}
                    )
                    for name, (columns, parts) in commit_data["tables"].items()
                }
                self._latest = Snapshot(self, version, tables, commit_data["notes"])
            return self._latest

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(
        self, name: str, rows: DataFrame, contract: TableContract | None = None
    ) -> DataFrame:
        """Overwrite one table and return the stored result. Nothing is committed if ``contract`` is violated."""
        with self.transaction() as txn:
            txn.replace(name, rows, contract)
        return txn.read(name)

    def offer(self, name: str, rows: DataFrame, contract: TableContract) -> Verdict:
        """Like ``replace``, but log contract violations and return them as a ``Verdict`` instead of raising."""
        try:
            self.replace(name, rows, contract)
        except ContractViolation as violation:
            logger.warning("refused: %s", violation)
            return Verdict(
                violation.kind,
                violation.violations,
                self.snapshot().row_count(name),
                str(violation),
            )
        return Verdict("written", 0, self.snapshot().row_count(name))

    def begin(self) -> Transaction:
        return Transaction(self.snapshot())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        txn = self.begin()
        yield txn
        txn.commit()

    def publish(self, before: Snapshot, after: Snapshot) -> None:
        """Commit the diff between two snapshots, preserving concurrent changes to other tables."""
        changed_tables = {
            name: table
            for name, table in after.tables.items()
            if table != before.tables.get(name)
        }
        changed_notes = dict(after.notes.items() - before.notes.items())
        if not changed_tables and not changed_notes:
            return
        with self._lock:
            latest = self.snapshot()
            conflicts = [
                name
                for name in changed_tables
                if latest.tables.get(name) != before.tables.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"changed by another job meanwhile: {', '.join(conflicts)}"
                )
            merged = Snapshot(
                self,
                latest.version + 1,
                latest.tables | changed_tables,
                latest.notes | changed_notes,
            )
            commit_json = json.dumps({"tables": merged.tables, "notes": merged.notes})
            self.folder.create_text(self._commit_file(merged.version), commit_json)
            self._latest = merged

    def disk_usage(self, name: str) -> tuple[int, int]:
        """Return a table's row count and data file count on disk, including superseded data."""
        if not self.folder.exists(name):
            return 0, 0
        df = self.spark.read.schema("unread int").parquet(
            self.folder.path_of(name), recursiveFileLookup=True
        )
        return df.count(), len(df.inputFiles())

    def unused_folders(self) -> list[str]:
        """List folders from superseded or aborted writes. They are safe to delete while no job is using the store."""
        tables = filter(self.folder.exists, self.snapshot().tables)
        used_folders = self._used_folders()
        all_folders = [
            f"{name}/{write_id}"
            for name in tables
            for write_id in self.folder.names_in(name)
        ]
        return [
            self.folder.path_of(folder)
            for folder in all_folders
            if folder not in used_folders
        ]

    def remove_own_unused(self, grace_period: timedelta = timedelta(0)) -> None:
        """Delete folders that this instance wrote and has observed as unused for at least ``grace_period``.

        The grace period lets active readers finish. Do not call this while a transaction is open.
        """
        now = utc_now()
        unused = self.folder.own_names - self._used_folders()
        self._unused_since = {
            folder: self._unused_since.get(folder, now) for folder in unused
        }
        for folder, unused_since in self._unused_since.items():
            if now - unused_since >= grace_period:
                self.folder.remove_own(folder)

    def _used_folders(self) -> set[str]:
        parts = (
            part
            for table in self.snapshot().tables.values()
            for part in table.parts.values()
        )
        return {part.folder.partition(f"/{_PARTITION}=")[0] for part in parts}

    @staticmethod
    def _commit_file(version: int) -> str:
        return f"_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, stride = self._latest.version, 1
        while stride:
            if self.folder.exists(self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
