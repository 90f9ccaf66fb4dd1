"""Hash-partition rows into size-bounded buckets that exchange fixed-width records through Spark's shuffle.

Deduplication shuffles a few bytes for nearly every word in a corpus. To avoid per-row overhead, all records
with the same source and destination bucket are batched into a single row, called a message.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from types import SimpleNamespace
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemart.llm.arrays import (
    to_binary_array,
    factorize,
    from_binary_array,
    run_start_mask,
    runs,
    hash_to_range,
    stable_argsort,
)
from lakemart.llm.corpus import (
    Columns,
    limit_arrow_batches,
    choose_shuffle_partitions,
    sanitized_text,
)

# A Python worker needs about 60x the bucket size in memory. Larger buckets batch more records per message.
BUCKET_BYTES = 4 << 20
BUCKETS_PER_TASK = 6
# Per-key counts saturate at this value.
MAX_KEY_COUNT = np.iinfo(np.uint16).max
_ROW_BYTES = 32


class RecordCodec:
    """Serializer for records with NumPy-typed fields. Each field is stored as a binary column of the message."""

    def __init__(self, compressed: Sequence[str] = (), **fields: DTypeLike):
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self._compressed = compressed
        self.schema = ", ".join(
            [
                "bucket int, sender int, records int",
                *[f"{name} binary" for name in fields],
            ]
        )

    def pack(
        self, sender: int, dest_buckets: np.ndarray, **fields: np.ndarray
    ) -> Columns:
        """Serialize records into one message per destination bucket, preserving their order within each message."""
        order = stable_argsort(dest_buckets)
        starts, counts = runs(run_start_mask(dest_buckets[order]))
        messages = {
            "bucket": dest_buckets[order[starts]],
            "sender": np.full(len(starts), sender),
            "records": counts,
        }
        for name, dtype in self._fields.items():
            data = (
                fields[name][order]
                .astype(dtype.base, copy=False)
                .ravel()
                .view(np.uint8)
            )
            offsets = np.append(starts, len(order)) * dtype.itemsize
            if name in self._compressed:
                compress = zstandard.ZstdCompressor(level=1).compress
                messages[name] = pa.array(
                    [compress(data[start:end]) for start, end in pairwise(offsets)],
                    pa.binary(),
                )
            else:
                messages[name] = to_binary_array(data, offsets)
        return messages

    def unpack(self, messages: pa.Table) -> SimpleNamespace:
        """Deserialize messages into one array per field plus a ``sender`` array, ordered by sender."""
        messages = messages.sort_by("sender")
        fields = {
            "sender": np.repeat(
                messages["sender"].to_numpy(), messages["records"].to_numpy()
            )
        }
        for name, dtype in self._fields.items():
            if name in self._compressed:
                data = b"".join(
                    map(
                        zstandard.ZstdDecompressor().decompress,
                        messages[name].to_pylist(),
                    )
                )
            else:
                data = from_binary_array(messages[name])[0]
            fields[name] = np.frombuffer(data, dtype.base).reshape(-1, *dtype.shape)
        return SimpleNamespace(**fields)


class WeightedKeys(Protocol):
    """A bucket's aggregation input: 64-bit hash keys and the named weights to sum for each key."""

    keys: np.ndarray
    weights: Mapping[str, np.ndarray]


T = TypeVar("T", bound=WeightedKeys)


class Buckets:
    """Rows hash-partitioned by ``keys``, with the number of buckets derived from their total ``size``.

    Each step receives a bucket ID and the bucket's rows sorted by ``keys``, so row positions are stable
    across steps and across task retries after executor loss. Steps chained into one query reuse a
    single shuffle of the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        size: Column,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        limit_arrow_batches(rows.sparkSession)
        total_bytes = rows.agg(F.sum(size + _ROW_BYTES)).first()[0] or 1
        min_buckets = math.ceil(total_bytes / bucket_bytes)
        self._tasks = max(
            choose_shuffle_partitions(rows.sparkSession, total_bytes),
            math.ceil(min_buckets / BUCKETS_PER_TASK),
        )
        self.count = self._tasks * math.ceil(min_buckets / self._tasks)
        self._order = [(key, "ascending") for key in keys]
        self._rows = self._grouped(
            rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), self.count).cast("int"))
        )

    @classmethod
    def of_documents(cls, docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> Buckets:
        """Bucket documents by ``doc_id`` and ``text``, so duplicate texts are spread across buckets."""
        rows = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
        )
        return cls(rows, ["doc_id", "text"], F.octet_length("text"), bucket_bytes)

    def _grouped(self, rows: DataFrame):
        return rows.repartitionById(self._tasks, "bucket").groupBy("bucket")

    def map(self, func: Callable[[int, pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to the rows of each bucket."""
        order = self._order
        to_table = _make_table_builder(schema)
        return self._rows.applyInArrow(
            lambda key, rows: to_table(func(key[0].as_py(), rows.sort_by(order))),
            schema,
        )

    def reduce(
        self, messages: DataFrame, func: Callable[[int, pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Group ``messages`` by destination bucket and apply ``func`` to each group."""
        to_table = _make_table_builder(schema)
        return self._grouped(messages).applyInArrow(
            lambda key, received: to_table(func(key[0].as_py(), received)), schema
        )

    def join(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``messages`` by bucket and apply ``func`` to each group."""
        order = self._order
        to_table = _make_table_builder(schema)
        return self._rows.cogroup(self._grouped(messages)).applyInArrow(
            lambda key, rows, received: to_table(
                func(key[0].as_py(), rows.sort_by(order), received)
            ),
            schema,
        )

    def tally(
        self,
        extract_keys: Callable[[pa.Table], T],
        weight_names: Sequence[str],
        func: Callable[[int, T, Mapping[str, np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Sum each key's weights across all buckets, then apply ``func`` to each bucket with the totals for its keys.

        Weights are pre-aggregated per bucket, so each distinct key is sent once, truncated to four bytes. Totals saturate
        at ``MAX_KEY_COUNT`` but otherwise never undercount. Hash collisions inflate about one in a few thousand.
        """
        num_buckets = self.count
        sum_dtypes = dict.fromkeys(weight_names, np.uint16)
        request_codec = RecordCodec(key=np.uint32, **sum_dtypes)
        response_codec = RecordCodec(**sum_dtypes)

        def emit_partial_sums(bucket: int, rows: pa.Table) -> Columns:
            weighted_keys = extract_keys(rows)
            compact_keys = _compact_keys(weighted_keys.keys, num_buckets)
            codes, first_idx = factorize(compact_keys)
            partial_sums = {
                name: _saturating_sums(codes, weighted_keys.weights[name])
                for name in weight_names
            }
            return request_codec.pack(
                bucket,
                compact_keys[first_idx] >> 32,
                key=compact_keys[first_idx],
                **partial_sums,
            )

        def merge_partial_sums(bucket: int, received: pa.Table) -> Columns:
            requests = request_codec.unpack(received)
            codes, _ = factorize(requests.key)
            totals = {
                name: _saturating_sums(codes, getattr(requests, name))[codes]
                for name in weight_names
            }
            return response_codec.pack(bucket, requests.sender, **totals)

        def apply_totals(bucket: int, rows: pa.Table, received: pa.Table) -> Columns:
            # Responses are sorted by sender and then by key, which matches the sort order of the compact keys.
            weighted_keys = extract_keys(rows)
            totals = response_codec.unpack(received)
            codes, _ = factorize(_compact_keys(weighted_keys.keys, num_buckets))
            return func(
                bucket,
                weighted_keys,
                {name: getattr(totals, name)[codes] for name in weight_names},
            )

        return self.join(
            self.reduce(
                self.map(emit_partial_sums, request_codec.schema),
                merge_partial_sums,
                response_codec.schema,
            ),
            apply_totals,
            schema,
        )


def doc_id_sort_keys(rows: pa.Table) -> np.ndarray:
    """Return each row's ``doc_id`` as a sort key that orders nulls last."""
    return rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _compact_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with the ID of the bucket that aggregates it."""
    return hash_to_range(keys, num_buckets) << 32 | (keys & 0xFFFFFFFF).view(np.int64)


def _saturating_sums(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount(codes, weights), MAX_KEY_COUNT).astype(np.uint16)


def _make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)
