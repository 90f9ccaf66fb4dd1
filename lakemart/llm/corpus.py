"""Shared Spark utilities for corpus operators: input readers, derived text columns and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemart.llm.text import blocks
from lakemart.session import temporary_settings, work_folder

Columns = Mapping[str, np.ndarray | pa.Array]

# Bytes of text a task processes at a time. Intermediate arrays use tens of bytes per input byte.
BLOCK_BYTES = 1 << 20
_MIN_PARTITION_BYTES = 1 << 18
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "8m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. Single-file input is repartitioned, as it may be one unsplittable row group."""
    docs = read_table(spark, data_dir, "documents")
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if len(docs.inputFiles()) == 1
        else docs
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and malformed UTF-8 sequences by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def replace_spans(spans: Column, replacement: str = "") -> Column:
    """Replace each byte span (``start``, ``end``) of ``text`` with ``replacement`` in linear time. Spans must be sorted."""

    def splice(data: Column) -> Column:
        starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
        ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, replacement)

    # Bind the text to a lambda variable so it is converted once rather than once per span.
    return F.transform(F.array(sanitized_text().cast("binary")), splice)[0]


def choose_shuffle_partitions(
    spark: SparkSession, total_bytes: int | None = None
) -> int:
    """Return the configured shuffle partition count, reduced for small inputs if AQE coalescing is enabled."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        total_bytes is None
        or spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") != "true"
    ):
        return num_partitions
    return min(num_partitions, total_bytes // _MIN_PARTITION_BYTES + 1)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit."""
    spark.conf.set(
        _ARROW_BATCH_SETTING, spark.conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``func`` receives a task's ``input_col`` values in batches and must yield the same row count, in batches of any size.
    """
    limit_arrow_batches(df.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema).to_struct_array()

    # The UDF is marked nondeterministic only to stop Spark from evaluating it twice when its result is filtered.
    result = F.arrow_udf(process_batches, struct).asNondeterministic()(input_col)
    name = temp_column_name()
    return (
        df.withColumn(name, result)
        .withColumns({field: F.col(name)[field] for field in struct.names})
        .drop(name)
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns by applying ``func`` to blocks of texts. A text is never split across blocks."""

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            func(block) for batch in batches for block in blocks(batch, block_bytes)
        )

    return with_batch_columns(docs, sanitized_text(), process_blocks, schema)


def row_key(*columns: str | Column) -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``columns``."""
    content_hash = F.xxhash64(
        *[part for column in columns for part in (column, F.isnull(column))]
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per ``key``) to ``docs``, adding its non-key columns and replacing same-named ones."""
    temp_names = {field: temp_column_name() for field in results.columns}
    joined = docs.withColumn(temp_names["key"], key).join(
        results.withColumnsRenamed(temp_names), temp_names["key"], how
    )
    result_columns = {
        field: F.col(name) for field, name in temp_names.items() if field != "key"
    }
    return joined.withColumns(result_columns).drop(*temp_names.values())


def sample_by_hash(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows with the lowest ``row_hash``, a 64-bit hash unique to each row.

    Rows are pre-filtered by a threshold, as a plain top-k would send ``max_rows`` from every task to one partition.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.where(row_hash <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def stored(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    with temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory for intermediate tables under the shared work directory, and delete it on exit."""
    folder = work_folder(spark, purpose)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)
