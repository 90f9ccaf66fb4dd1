"""Suggest delivery hub locations using weighted k-means over destination zip prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.models.catalog import Catalog
from lakemart.session import checkpoint, create_small_dataframe

NUM_HUBS = 8
NUM_ITERATIONS = 10


def build_demand_points(catalog: Catalog) -> DataFrame:
    """Return the centroid of each destination zip prefix, weighted by its customer row count."""
    demand = (
        catalog["stg_customers"]
        .groupBy("zip_code_prefix")
        .agg(F.count("*").alias("weight"))
    )
    return (
        catalog["stg_geolocation"]
        .join(demand, "zip_code_prefix")
        .selectExpr(
            "zip_code_prefix",
            "double(latitude) AS latitude",
            "double(longitude) AS longitude",
            "weight",
        )
    )


def place_hubs(
    points: DataFrame, num_hubs: int = NUM_HUBS, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Run weighted k-means and return each hub's centroid, with zip and customer row counts from the last assignment.

    Centroids are initialized at the highest-weight points and ties go to the lowest hub id, so the
    result is deterministic, unlike MLlib's randomly initialized k-means. Each iteration is a single
    aggregation that returns one row per non-empty cluster.
    """
    points = checkpoint(points)
    initial_points = (
        points.orderBy(F.desc("weight"), "zip_code_prefix").limit(num_hubs).collect()
    )
    centroids = {
        hub: (point.latitude, point.longitude)
        for hub, point in enumerate(initial_points, 1)
    }
    cluster_sizes = {}
    for _ in range(num_iterations if centroids else 0):
        clusters = _run_kmeans_step(points, centroids).collect()
        cluster_sizes = {row.hub: (row.zips, row.customer_rows) for row in clusters}
        centroids |= {row.hub: (row.latitude, row.longitude) for row in clusters}
    rows = [
        (hub, *centroid, *cluster_sizes.get(hub, (0, 0)))
        for hub, centroid in centroids.items()
    ]
    schema = (
        "hub int, latitude double, longitude double, zips bigint, customer_rows bigint"
    )
    return create_small_dataframe(points.sparkSession, rows, schema)


def _run_kmeans_step(
    points: DataFrame, centroids: dict[int, tuple[float, float]]
) -> DataFrame:
    # A single array literal keeps the centroids out of the generated code, so all iterations reuse that code.
    centroids_sql = ", ".join(
        f"array({latitude!r}D, {longitude!r}D)"
        for latitude, longitude in centroids.values()
    )
    distances = F.expr(
        f"transform(array({centroids_sql}), at -> pow(latitude - at[0], 2) + pow(longitude - at[1], 2))"
    )
    return (
        points.withColumn("distances", distances)
        .groupBy(F.array_position("distances", F.array_min("distances")).alias("hub"))
        .agg(
            *[
                F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}")
                for axis in ("latitude", "longitude")
            ],
            F.count("*").alias("zips"),
            F.sum("weight").alias("customer_rows"),
        )
    )
