"""Distributed minimum covariance determinant (MCD) estimation for many strata of any size.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999). Each concentration step (C-step) selects the rows closest
to the current estimate and refits on them, which lowers the covariance determinant. Every covariance is
regularized by adding the identity, so a feature that is constant across most rows does not make it singular.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement
from operator import add
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import run_start_mask, runs
from lakemart.session import checkpoint, observe_metrics

_RANDOM_STARTS = 6
# Rows are ranked by binned distance, with this many bins per doubling of the squared distance.
_BINS_PER_OCTAVE = 8
_RANKED_SCHEMA = "stratum long, vector array<double>, slice int, bin long"
_ESTIMATE_SCHEMA = (
    "stratum long, size long, slices array<int>, center array<double>, whitening array<double>, "
    "log_det double, gain double"
)


def chi_squared_quantile(probability: float, dimensions: int) -> float:
    """Compute a chi-squared quantile using the Wilson-Hilferty approximation."""
    return (
        dimensions * _wilson_hilferty_distribution(dimensions).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_distribution(dimensions: int) -> NormalDist:
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, math.sqrt(variance))


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, using the joined ``center`` and ``whitening`` columns."""
    centered = [
        F.col("vector")[axis] - F.col("center")[axis] for axis in range(dimensions)
    ]
    whitened = (
        reduce(
            add,
            [
                F.col("whitening")[row * dimensions + axis] * centered[axis]
                for axis in range(row + 1)
            ],
        )
        for row in range(dimensions)
    )
    return reduce(add, [value**2 for value in whitened])


def estimate_robust_covariance(
    df: DataFrame,
    dimensions: int,
    support: float = 0.75,
    min_rows: int = 30,
    block_rows: int = 1000,
    tolerance: float = 0.01,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate MCD location and scatter for each ``stratum`` of at least ``min_rows``, using a ``support`` fraction.

    A range sort on a hash splits each stratum pseudorandomly into slices (Spark partitions). Slices are split into
    blocks of up to ``block_rows``, and each block's best subset is found from several initializations. Starting
    from the union of these subsets, C-steps run over all rows as joins and aggregations until every stratum's log
    determinant decreases by less than ``tolerance``. Estimates are replicated per slice, so no single task has to
    hold an entire stratum.
    """
    shuffled = df.select("stratum", "vector").orderBy("stratum", F.xxhash64("vector"))
    partitioned = shuffled.withColumn("slice", F.spark_partition_id())
    df = checkpoint(
        partitioned.mapInArrow(
            partial(_rank_blocks, support, block_rows), _RANKED_SCHEMA
        )
    )
    estimates = _estimate_strata(
        df.withColumn("log_det", F.lit(math.inf)), dimensions, support
    )
    estimates = estimates.filter(F.col("size") >= min_rows)
    distance_bin = F.floor(
        _BINS_PER_OCTAVE * F.log2(squared_mahalanobis_distance(dimensions) + 1e-6)
    )
    for _ in range(max_steps):
        slice_estimates = estimates.select(
            "stratum",
            F.explode("slices").alias("slice"),
            "center",
            "whitening",
            "log_det",
        )
        ranked = df.join(slice_estimates, ["stratum", "slice"]).withColumn(
            "bin", distance_bin
        )
        estimates, observation = observe_metrics(
            _estimate_strata(ranked, dimensions, support), gain=F.max("gain")
        )
        estimates = checkpoint(estimates)
        if (observation.get["gain"] or 0.0) < tolerance:
            break
    return estimates


def _estimate_strata(ranked: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Aggregate the count and first two moments per bin, then fit each stratum on its lowest bins."""
    terms = [F.lit(1.0), *[F.col("vector")[axis] for axis in range(dimensions)]]
    moments = F.array(
        *[F.sum(x * y) for x, y in combinations_with_replacement(terms, 2)]
    )
    metadata_aggs = [
        F.max("log_det").alias("log_det"),
        F.min("slice").alias("first"),
        F.max("slice").alias("last"),
    ]
    bins = (
        ranked.groupBy("stratum", "bin")
        .agg(moments.alias("moments"), *metadata_aggs)
        .groupBy("stratum")
    )
    return bins.applyInArrow(
        lambda table: _estimate_from_bins(dimensions, support, table), _ESTIMATE_SCHEMA
    )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _estimate_from_bins(dimensions: int, support: float, bins: pa.Table) -> pa.Table:
    moments = _to_matrix(bins.sort_by("bin")["moments"].combine_chunks())
    counts = moments[:, 0]
    # The bin containing the support cutoff gets a fractional weight.
    bin_weights = np.clip(
        (support * counts.sum() - np.cumsum(counts) + counts) / counts, 0, 1
    )
    upper = np.zeros((dimensions + 1, dimensions + 1))
    upper[np.triu_indices(dimensions + 1)] = bin_weights @ moments
    center, whitening, log_det = _fit_from_moments(
        upper + np.triu(upper, 1).T, _consistency_factor(support, dimensions)
    )
    gain = bins["log_det"][0].as_py() - log_det
    estimate = {
        "center": [center],
        "whitening": [whitening.ravel()],
        "log_det": [log_det],
        "gain": [gain],
    }
    slices = np.arange(np.min(bins["first"]), np.max(bins["last"]) + 1, dtype=np.int32)
    return pa.table(
        {
            "stratum": bins["stratum"][:1],
            "size": [round(counts.sum())],
            "slices": [slices],
            **estimate,
        }
    )


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the factor by which a normal distribution's central ``support`` fraction underestimates its covariance."""
    scaled_quantile = chi_squared_quantile(support, dimensions) / (dimensions + 2)
    return support / _wilson_hilferty_distribution(dimensions + 2).cdf(
        scaled_quantile ** (1 / 3)
    )


def _fit_from_moments(
    moments: np.ndarray, consistency: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the center, lower-triangular whitening matrix and log determinant from summed outer products of (1, x)."""
    count = moments[0, 0]
    center = moments[0, 1:] / moments[0, 0]
    chol = np.linalg.cholesky(
        consistency * (moments[1:, 1:] / count - np.outer(center, center))
        + np.eye(len(center))
    )
    return center, np.linalg.inv(chol), 2 * float(np.log(np.diag(chol)).sum())


def _rank_blocks(
    support: float, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign bin 0 to the rows in each block's best subset and bin 1 to the rest."""
    for batch in filter(len, batches):
        vectors = _to_matrix(batch["vector"])
        bins = np.ones(len(batch), np.int64)
        for start, length in zip(
            *runs(run_start_mask(batch["stratum"].to_numpy())), strict=True
        ):
            for block in np.array_split(
                np.arange(start, start + length), math.ceil(length / block_rows)
            ):
                bins[block[_find_best_subset(vectors[block], support)]] = 0
        yield batch.append_column("bin", pa.array(bins))


def _find_best_subset(vectors: np.ndarray, support: float) -> np.ndarray:
    n_rows, dimensions = vectors.shape
    median_subset = np.argsort(
        ((vectors - np.median(vectors, axis=0)) ** 2).sum(axis=1)
    )[: n_rows // 2 + 1]
    initial_subsets = [
        median_subset,
        *np.random.default_rng(0).integers(
            n_rows, size=(_RANDOM_STARTS, dimensions + 1)
        ),
    ]
    return min(
        map(partial(concentrate, vectors, support), initial_subsets),
        key=lambda result: result[0],
    )[1]


def concentrate(
    vectors: np.ndarray, support: float, subset: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run C-steps from an initial ``subset`` until convergence and return the final log determinant and subset."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    consistency = _consistency_factor(support, vectors.shape[1])
    best_log_det = math.inf
    center, whitening, _ = _fit_from_moments(
        augmented[subset].T @ augmented[subset], consistency
    )
    while True:
        distances = (((vectors - center) @ whitening.T) ** 2).sum(axis=1)
        closest = np.sort(
            np.argsort(distances, kind="stable")[: math.ceil(support * len(vectors))]
        )
        center, whitening, log_det = _fit_from_moments(
            augmented[closest].T @ augmented[closest], consistency
        )
        if log_det >= best_log_det:
            return best_log_det, subset
        best_log_det, subset = log_det, closest
