"""Hash bucketing of a large table for repeated key lookups by small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import prefilter_by_batch_keys
from lakemart.session import checkpoint_and_count, work_folder

BUCKET_ROWS = 100_000
# Each bucket is a partition directory. At this limit, buckets grow in size rather than in number.
MAX_BUCKETS = 20_000
_BUCKET = "key_bucket"


class BucketedLookupTable:
    """A copy of ``rows`` in the shared directory, hash-partitioned by ``key`` with about ``bucket_rows`` per bucket.

    A lookup reads at most one bucket per requested key. The number of buckets scales with the table, so the
    amount of data read depends on the batch size rather than the table size.
    """

    def __init__(self, rows: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS):
        spark = rows.sparkSession
        rows, row_count = checkpoint_and_count(rows)
        self._key = key
        self._bucket = F.pmod(
            F.xxhash64(key), min(row_count // bucket_rows + 1, MAX_BUCKETS)
        ).cast("int")
        rows = rows.withColumn(_BUCKET, self._bucket)
        path = work_folder(spark, "lookup")
        rows.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        self._rows = spark.read.schema(rows.schema).parquet(path)

    def buckets_for(self, batch: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys of ``batch`` hash to."""
        bucket_ids = [
            bucket for (bucket,) in batch.select(self._bucket).distinct().collect()
        ]
        return self._rows.filter(F.col(_BUCKET).isin(bucket_ids)).drop(_BUCKET)

    def rows_for(self, batch: DataFrame, batch_rows: int) -> DataFrame:
        """Look up the keys of a ``batch`` of at most ``batch_rows`` rows using ``prefilter_by_batch_keys``."""
        return prefilter_by_batch_keys(
            self.buckets_for(batch), batch, self._key, batch_rows
        )
