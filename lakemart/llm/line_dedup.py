"""Remove lines shared by many documents, using an LSM-style index of line hashes.

This module uses only built-in DataFrame functions, so all processing runs in the JVM.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.corpus import (
    row_key,
    scratch_folder,
    choose_shuffle_partitions,
    stored,
    sanitized_text,
    join_results,
)
from lakemart.session import work_folder
from lakemart.storage.files import Folder

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITESPACE = " \t\n\v\f\r"
_ENTRY_BYTES = 24
_RUN_NAME_PATTERN = re.compile(r"run_(\d+)_(\d+)_level(\d+)_buckets(\d+)_[0-9a-f]+")


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 3, fanout: int = 2
) -> DataFrame:
    """Remove from each ``text`` the lines that occur in at least ``min_docs`` documents after normalization.

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing A-Z; blank
    lines are always kept. Adds these columns to ``docs``: ``n_lines`` (the original line count),
    ``n_dropped`` and ``kept_text`` (the remaining lines joined by line feeds).

    The corpus is loaded into a new ``LineIndex`` in ``batches`` batches, then anti-joined against it. The result
    does not depend on ``batches`` or ``fanout``. For incremental loads, use ``LineIndex`` directly.

    A null or empty text counts as one empty line, and texts are never truncated. A line counts once per
    document. Rows with the same ``doc_id`` and ``text`` (null-safe) count as one document, but each gets a result.
    Empty input produces empty output. Input columns with the same names as the output columns are overwritten.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "line-runs") as scratch_dir:
        batch_expr = F.pmod(F.xxhash64("key"), batches)
        lines = stored(
            _explode_lines(docs).withColumn("batch", batch_expr),
            f"{scratch_dir}/lines",
            "batch",
        )
        buckets = choose_shuffle_partitions(spark, lines.count() * _ENTRY_BYTES)
        with LineIndex(
            spark, f"{scratch_dir}/runs", min_docs, fanout, buckets
        ) as index:
            for batch_id in range(batches):
                index.add_lines(lines.filter(F.col("batch") == batch_id), batch_id)
            kept_lines = stored(
                index.kept_lines(lines), work_folder(spark, "kept-lines")
            )
    return _with_kept_text(docs, kept_lines)


@dataclass(frozen=True)
class SortedRun:
    """Metadata for a persisted run: its batch range, compaction level and bucket count."""

    name: str
    first_batch: int
    last_batch: int
    level: int
    buckets: int


class LineIndex:
    """An incremental index of each line's document frequency, stored under ``path`` as levels of sorted runs.

    A run is a Parquet table bucketed and sorted by the 128-bit hash of the normalized line, so joins and
    compactions can merge it without a shuffle. Each batch writes a level-0 run with updated totals for its lines,
    and every ``fanout`` runs at one level are compacted into a single run at the next. A line's count is no longer
    updated once it reaches ``min_docs``, so an index must always be reopened with the same ``min_docs``.
    The first run fixes the number of ``buckets``, which defaults to the session's shuffle partition count.

    A run is active once fully written, until a compacted run covering its batches supersedes it. Superseded runs
    stay on disk. Concurrent writers are not supported. Closing the index unregisters its tables from the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 10,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._min_docs = min_docs
        self._fanout = fanout
        self._buckets = buckets or choose_shuffle_partitions(spark)
        self._tables: set[str] = set()

    def __enter__(self) -> LineIndex:
        return self

    def __exit__(self, *_) -> None:
        while self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop()}")

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        names = self._folder.names_in() if self._folder.exists("") else []
        matches = (
            _RUN_NAME_PATTERN.fullmatch(name)
            for name in names
            if self._folder.exists(f"{name}/_SUCCESS")
        )
        committed_runs = [
            SortedRun(match[0], *map(int, match.groups())) for match in matches if match
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.last_batch)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Add the line counts of new documents. Batch ids must increase; replaying a batch is a no-op."""
        self.add_lines(_explode_lines(docs), batch_id)

    def drop_common_lines(self, docs: DataFrame) -> DataFrame:
        """Drop common lines like the module-level ``drop_common_lines``, using the counts indexed so far."""
        return _with_kept_text(docs, self.kept_lines(_explode_lines(docs)))

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Add documents that are already split into hashed lines. See ``add``."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            line_doc_pairs = (
                lines.filter(F.col("line_hash").isNotNull())
                .select("line_hash", "key")
                .distinct()
            )
            counts = line_doc_pairs.groupBy("line_hash").agg(
                F.count("*").alias("n_docs")
            )
            if runs:
                previous_counts = (
                    self._totals(runs)
                    .withColumnRenamed("n_docs", "before")
                    .hint("merge")
                )
                counts = self._without_common(counts, runs).join(
                    previous_counts, "line_hash", "left"
                )
                counts = counts.select(
                    "line_hash",
                    (F.col("n_docs") + F.coalesce("before", F.lit(0))).alias("n_docs"),
                )
            self._write(
                counts,
                batch_id,
                batch_id,
                0,
                runs[0].buckets if runs else self._buckets,
            )
        self._compact()

    def kept_lines(self, lines: DataFrame) -> DataFrame:
        """Return the sorted line numbers to keep for each document ``key``, omitting documents with none."""
        retained_lines = self._without_common(lines, self.runs(), skewed=True)
        return retained_lines.groupBy("key").agg(
            F.sort_array(F.collect_set("line")).alias("kept_text")
        )

    def _without_common(
        self, df: DataFrame, runs: list[SortedRun], skewed: bool = False
    ) -> DataFrame:
        if not runs:
            return df
        common_hashes = (
            self._read(runs)
            .filter(F.col("n_docs") >= self._min_docs)
            .select("line_hash")
        )
        # Spark only splits a skewed join if both sides are shuffled, so rebalance the small side and lose its bucketing.
        return df.join(
            (common_hashes.hint("rebalance") if skewed else common_hashes).hint(
                "merge"
            ),
            "line_hash",
            "left_anti",
        )

    def _totals(self, runs: list[SortedRun]) -> DataFrame:
        return (
            self._read(runs).groupBy("line_hash").agg(F.max("n_docs").alias("n_docs"))
        )

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self._fanout :]) == self._fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            first, last = latest_runs[0], latest_runs[-1]
            self._write(
                self._totals(latest_runs),
                first.first_batch,
                last.last_batch,
                first.level + 1,
                first.buckets,
            )

    def _write(
        self,
        counts: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        buckets: int,
    ) -> None:
        name = f"run_{first_batch}_{last_batch}_level{level}_buckets{buckets}_{uuid.uuid4().hex[:12]}"
        self._tables.add(name)
        writer = (
            counts.repartition(buckets, "line_hash")
            .write.bucketBy(buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(name, format="parquet", path=self._folder.path_of(name))

    def _read(self, runs: list[SortedRun]) -> DataFrame:
        for run in runs:
            if run.name not in self._tables:
                self._tables.add(run.name)
                self._spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {run.name} (line_hash binary, n_docs bigint) USING parquet "
                    f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
                    path=self._folder.path_of(run.name),
                )
        return reduce(DataFrame.union, [self._spark.table(run.name) for run in runs])


def _document_key() -> Column:
    return row_key(sanitized_text())


def _split_text() -> Column:
    return F.split(sanitized_text(), "\n")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with its document ``key``, line number and ``line_hash`` (null for blank lines)."""
    lines = docs.select(_document_key().alias("key"), _split_text().alias("lines"))
    lines = lines.select("key", F.posexplode_outer("lines").alias("line", "content"))
    lines = lines.withColumn("content", F.btrim("content", F.lit(_WHITESPACE)))
    # ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so use it only on ASCII lines.
    is_ascii = F.octet_length("content") == F.length("content")
    normalized = F.when(is_ascii, F.lower("content")).otherwise(
        F.translate("content", UPPER_CASE, UPPER_CASE.lower())
    )
    return lines.select(
        "key",
        "line",
        F.when(F.col("content") != "", F.unhex(F.md5(normalized))).alias("line_hash"),
    )


def _with_kept_text(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    # ``kept_text`` initially holds line numbers, which avoids a helper column that could collide with an input column.
    line_numbers = F.coalesce("kept_text", F.array())
    n_lines = (
        F.octet_length(sanitized_text())
        - F.octet_length(F.replace(sanitized_text(), F.lit("\n")))
        + 1
    ).cast("long")
    # Bind the split text to a lambda variable so it is evaluated once per document rather than once per line.
    selected_lines = F.transform(
        F.array(_split_text()),
        lambda lines: F.transform(line_numbers, lambda i: F.get(lines, i)),
    )[0]
    kept_text = F.when(n_lines == F.size(line_numbers), sanitized_text()).otherwise(
        F.array_join(selected_lines, "\n")
    )
    output_columns = {
        "n_lines": n_lines,
        "n_dropped": n_lines - F.size(line_numbers),
        "kept_text": kept_text,
    }
    return join_results(docs, _document_key(), kept_lines).withColumns(output_columns)
