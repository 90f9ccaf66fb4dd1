"""Message sources and sinks: text files, Parquet archives and Kafka topics.

Every source returns ``value``, the message text, and ``arrival``, a sort key giving the arrival order
within a micro-batch. That order determines which copy of an event is kept during deduplication.
"""

from __future__ import annotations

import math
import re
import time
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lakemart.operators.ordered import running_sum, with_running_aggregates
from lakemart.sources.exports import MESSAGE_ARCHIVE_SCHEMA
from lakemart.storage.files import Folder

# Default micro-batch size limits.
FILES_PER_BATCH, MESSAGES_PER_BATCH = 1, 5_000
_REPLAYED_ROWS_PER_FILE = 200_000
# Spark part file names contain the writing task's partition ID and a per-task file counter.
_PART_FILE = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _from_text_lines(lines: DataFrame) -> DataFrame:
    # Spark has no row numbering for streams, so rely on each task reading its file blocks sequentially.
    def add_line_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            yield batch.set_column(
                0, "line", pa.array(np.arange(offset, offset := offset + len(batch)))
            )

    block_cols = ["file_modification_time", "file_path", "file_block_start"]
    df = lines.select(
        F.lit(0).cast("long").alias("line"),
        "value",
        *[f"_metadata.{name}" for name in block_cols],
    )
    return df.mapInArrow(add_line_numbers, df.schema).select(
        "value", F.struct(*block_cols, "line").alias("arrival")
    )


def text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream a folder of text files with one message per line, oldest file first."""
    return _from_text_lines(_file_reader(spark, files_per_batch).text(folder))


def text_history(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read all messages from a folder of text files."""
    return _from_text_lines(spark.read.text(folder, recursiveFileLookup=True))


def from_archive_rows(df: DataFrame) -> DataFrame:
    """Convert batch or streaming archive rows to messages, with recorded arrival time and ID as the sort key."""
    return df.select("value", F.struct("arrived_at", "message_id").alias("arrival"))


def archive_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet files with the message archive schema, oldest file first."""
    return from_archive_rows(
        _file_reader(spark, files_per_batch)
        .schema(MESSAGE_ARCHIVE_SCHEMA)
        .parquet(folder)
    )


def topic_options(
    servers: str, topic: str, messages_per_batch: int | None = MESSAGES_PER_BATCH
) -> dict[str, str]:
    """Build the Kafka source options. A job without a checkpoint starts at the earliest offset."""
    rate_limit = (
        {"maxOffsetsPerTrigger": str(messages_per_batch)} if messages_per_batch else {}
    )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **rate_limit,
    }


def from_topic_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records are keyed by order ID, so those whose relative arrival order matters share a partition.
    """
    text = F.coalesce(F.col("value").cast("string"), F.lit(""))
    return records.select(
        text.alias("value"), F.struct("offset", "partition").alias("arrival")
    )


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    messages_per_batch: int | None = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Stream a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""
    options = topic_options(servers, topic, messages_per_batch)
    return from_topic_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def topic_history(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Batch-read all messages retained in a Kafka topic, using broker timestamps to order across partitions."""
    records = (
        spark.read.format("kafka").options(**topic_options(servers, topic, None)).load()
    )
    return from_topic_records(
        records.withColumn("offset", F.struct("timestamp", "offset"))
    )


def replay(
    df: DataFrame, order_by: Sequence[str], folder: str, rows_per_batch: int
) -> DataFrame:
    """Replay a DataFrame as a stream, taking ``rows_per_batch`` rows per micro-batch in ``order_by`` order.

    The file source reads files by modification time, so batches are written sequentially to a new ``folder``,
    each with the same number of files. This keeps modification times in batch order on any file system.
    """
    spark = df.sparkSession
    root_dir = Folder(df.sparkSession, folder)
    files_per_batch = math.ceil(rows_per_batch / _REPLAYED_ROWS_PER_FILE)
    staging_dir = root_dir.new_name("cut")
    numbered_df = with_running_aggregates(
        df, [], order_by, before={"batch": running_sum(F.lit(1))}
    )
    batched_df = numbered_df.withColumn(
        "batch", F.expr(f"format_string('%012d', batch div {rows_per_batch})")
    )
    batched_df.write.partitionBy("batch").parquet(root_dir.path_of(staging_dir))
    # The file source requires its input folder to exist.
    root_dir.create_text("batches/_ready", "")
    for batch_id, partition_dir in enumerate(root_dir.names_in(staging_dir)):
        partition_df = spark.read.schema(df.schema).parquet(
            root_dir.path_of(f"{staging_dir}/{partition_dir}")
        )
        partition_df = (
            partition_df.repartition(files_per_batch)
            if files_per_batch > 1
            else partition_df.coalesce(1)
        )
        partition_df.write.option("maxRecordsPerFile", 0).parquet(
            root_dir.path_of(f"batches/{batch_id:012d}")
        )
    root_dir.remove_own(staging_dir)
    return (
        _file_reader(spark, files_per_batch)
        .schema(df.schema)
        .parquet(root_dir.path_of("batches"))
    )


def replay_archive(
    archive: DataFrame, folder: str, messages_per_batch: int = MESSAGES_PER_BATCH
) -> DataFrame:
    """Replay archived messages as a stream in arrival order, staging them in a new ``folder``."""
    return from_archive_rows(
        replay(archive, ["arrived_at", "message_id"], folder, messages_per_batch)
    )


def _set_sequential_mtimes(output_dir: Folder) -> None:
    """Assign increasing modification times to the part files of one write, in row order.

    The file source reads files by modification time, but write tasks can finish in any order.
    """
    names = sorted(
        output_dir.names_in(),
        key=lambda name: tuple(map(int, _PART_FILE.match(name).groups())),
    )
    for mtime_ms, name in enumerate(names, start=time.time_ns() // 1_000_000):
        output_dir.set_modified(name, mtime_ms)
        if output_dir.modified(name) != mtime_ms:
            # Object stores ignore mtime updates, but a rename copies the file, which refreshes its mtime.
            output_dir.rename(name, f"{mtime_ms}-{name}")


def write_message_files(
    events: DataFrame, folder: str, messages_per_file: int | None = None
) -> None:
    """Write each event's ``message`` as JSON lines to a new folder, to be streamed in event-time order."""
    sorted_messages = events.orderBy("event_time", "event_id").select("message")
    sorted_messages.write.option("maxRecordsPerFile", messages_per_file or 0).text(
        folder
    )
    _set_sequential_mtimes(Folder(events.sparkSession, folder))


def publish_to_topic(events: DataFrame, servers: str, topic: str) -> None:
    """Publish each event's ``message`` to a Kafka topic, keyed by ``order_id``."""
    records = events.select(
        F.col("order_id").alias("key"), F.col("message").alias("value")
    )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()
