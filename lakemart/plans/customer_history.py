"""Merge late-arriving orders into the stored SCD Type 2 customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.models.dimensions import DIM_CUSTOMER_CONTRACT, dim_customer
from lakemart.operators.joins import prefilter_by_batch_keys
from lakemart.operators.merge import diff_by_key
from lakemart.session import checkpoint_and_count
from lakemart.storage.tables import TableStore

TABLE = "dim_customer"
CHANGES_TABLE = "dim_customer_changes"


def merge_late_observations(
    store: TableStore, observations: DataFrame, late_observations: DataFrame
) -> DataFrame:
    """Merge late-arriving address observations into the dimension and return one row per changed version.

    ``observations`` must be the full history, including the late rows. The stored versions are not enough:
    a late address B between two observations of address A creates a second A version that was never stored.
    Only customers with a late observation are recomputed. The merge is idempotent.
    """
    customer_ids, late_count = checkpoint_and_count(
        late_observations.select("customer_unique_id").dropna()
    )

    def filter_to_affected(df: DataFrame) -> DataFrame:
        return prefilter_by_batch_keys(
            df, customer_ids, "customer_unique_id", late_count
        )

    with store.transaction() as txn:
        existing_df = txn.read(TABLE)
        rebuilt_df = dim_customer(filter_to_affected(observations))
        has_changes = (
            txn.replace(
                CHANGES_TABLE,
                diff_by_key(filter_to_affected(existing_df), rebuilt_df, "customer_sk"),
            )
            > 0
        )
        changes_df = txn.read(CHANGES_TABLE)
        if has_changes:
            unchanged_df = existing_df.join(changes_df, "customer_sk", "left_anti")
            upserts_df = changes_df.filter(F.col("change") != "deleted").select("new.*")
            txn.replace(
                TABLE, unchanged_df.unionByName(upserts_df), DIM_CUSTOMER_CONTRACT
            )
    return changes_df.select(
        "customer_sk",
        "change",
        *[
            F.coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in ("customer_unique_id", "valid_from")
        ],
        *[
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("valid_to", "version_number")
            for side in ("old", "new")
        ],
    )
