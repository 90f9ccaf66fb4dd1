"""Running monthly purchase totals by the customer's state of residence at the time of purchase."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import sum_money, null_to_zero
from lakemart.functions.times import month_start
from lakemart.operators.history import point_in_time_join
from lakemart.operators.joins import join_aggregated
from lakemart.operators.keyed import BucketedLookupTable
from lakemart.session import checkpoint, run_concurrently
from lakemart.storage.tables import Snapshot, Transaction
from lakemart.streaming.daily_purchases import AMOUNTS
from lakemart.streaming.event_sink import News
from lakemart.streaming.messages import PURCHASE

TABLE = "revenue_by_state"
SCHEMA = "month_start date, state string, purchases bigint, items_value decimal(22,2), freight_value decimal(22,2)"
PERSON = "customer_unique_id"


class RevenueByState:
    """Event sink callback that updates revenue totals. ``fct_orders`` needs only ``order_id`` and ``customer_unique_id``.

    Both inputs are eagerly bucketed by key, so a micro-batch reads only the buckets for its own orders and customers.
    """

    def __init__(self, fct_orders: DataFrame, dim_customer: DataFrame):
        lookup_builders = [
            partial(
                BucketedLookupTable, fct_orders.select("order_id", PERSON), "order_id"
            ),
            partial(
                BucketedLookupTable,
                dim_customer.select(PERSON, "valid_from", "valid_to", "state"),
                PERSON,
            ),
        ]
        self._buyers, self._versions = run_concurrently(
            fct_orders.sparkSession, lookup_builders
        )

    def __call__(self, txn: Transaction, batch: News) -> None:
        # Keep event_id so that the rows of a skewed order_id stay distinct and can be spread across tasks.
        columns = ["event_id", "order_id", "event_time", *AMOUNTS]
        purchases = batch.events.filter(F.col("event_type") == PURCHASE).select(
            *columns
        )
        if not (num_purchases := purchases.count()):
            return
        enriched = checkpoint(
            join_aggregated(
                purchases, self._buyers.rows_for(purchases, num_purchases), "order_id"
            )
        )
        customer_versions = self._versions.rows_for(enriched, num_purchases)
        new_revenue = point_in_time_join(
            enriched, customer_versions, PERSON, "event_time", ["state"]
        ).select(
            month_start("event_time").alias("month_start"),
            "state",
            F.lit(1).alias("purchases"),
            *AMOUNTS,
        )
        sums = [
            F.sum("purchases").alias("purchases"),
            *[null_to_zero(sum_money(name)).alias(name) for name in AMOUNTS],
        ]
        txn.replace(
            TABLE,
            read_revenue_by_state(txn)
            .union(new_revenue)
            .groupBy("month_start", "state")
            .agg(*sums),
        )


def read_revenue_by_state(snapshot: Snapshot) -> DataFrame:
    return snapshot.read_or_empty(TABLE, SCHEMA)
