"""Running aggregates over ordered rows that scale to hot keys and whole tables.

A plain window sorts each key in one task. That suits most keys, but a hot key or a global ranking
would stall the job. In those cases the rows are first range-partitioned into slices of similar
size, then aggregated with three windows:

1. within each slice of a key, compute the running aggregate and the slice total;
2. across a key's slice heads (the first row of each slice), aggregate the preceding totals into an offset;
3. within each slice again, propagate that offset from the head to the other rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero
from lakemart.functions.values import as_column
from lakemart.operators.groups import transform_with_hot_keys

SLICE_ID = "_slice"
IS_SLICE_HEAD = "_head"

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RangeSlices:
    """Rows tagged with ``SLICE_ID`` and ``IS_SLICE_HEAD``, and the window specs over them."""

    rows: DataFrame
    whole: WindowSpec
    within: WindowSpec
    across_heads: WindowSpec


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> RangeSlices:
    """Range-partition rows into contiguous slices by ``keys`` and ``order``.

    Partition boundaries vary between plans, so slice IDs are only meaningful within the chain of
    windows that follows and must not be used as join keys. Retried tasks reuse their shuffle's boundaries.
    """
    full_slice_window = Window.partitionBy(*keys, SLICE_ID)
    slice_window = full_slice_window.orderBy(*order)
    # A key's head rows share one window partition; all other rows stay partitioned by slice.
    heads_window = Window.partitionBy(
        *keys, F.when(~F.col(IS_SLICE_HEAD), F.col(SLICE_ID))
    ).orderBy(SLICE_ID)
    sliced_df = df.repartitionByRange(*keys, *order).withColumn(
        SLICE_ID, F.spark_partition_id()
    )
    return RangeSlices(
        sliced_df.withColumn(IS_SLICE_HEAD, F.row_number().over(slice_window) == 1),
        full_slice_window,
        slice_window,
        heads_window,
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``; ``combine`` merges an earlier partial result with a later one."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, frame: tuple[int, int]) -> Column:
        return self.aggregate(self.value).over(window.rowsBetween(*frame))


RunningAggregates = Mapping[str, RunningAggregate]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 when there are no values."""
    return RunningAggregate(
        null_to_zero(value),
        F.sum,
        lambda earlier, later: null_to_zero(earlier) + null_to_zero(later),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum, which is null when there are no values."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_last(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that keeps the last non-null value."""
    return RunningAggregate(
        as_column(value),
        lambda column: F.last(column, True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    before: RunningAggregates,
    overall: RunningAggregates | None = None,
) -> DataFrame:
    """Add per-key aggregates over the strictly preceding rows (``before``) or over all rows (``overall``).

    With no keys, the whole table is one sequence. ``order`` should be unique within a key:
    tied rows are ordered non-deterministically and cannot be split across slices.
    """
    return transform_with_hot_keys(
        df,
        keys,
        ordinary=lambda subset_df: _aggregate_over_window(
            subset_df, Window.partitionBy(*keys).orderBy(*order), before, overall or {}
        ),
        hot=lambda subset_df: _aggregate_over_slices(
            slice_by_range(subset_df, keys, order), before, overall or {}
        ),
    )


def _aggregate_over_window(
    df: DataFrame,
    window: WindowSpec,
    before: RunningAggregates,
    overall: RunningAggregates,
) -> DataFrame:
    running_cols = {
        name: agg.combine(F.lit(None), agg.over(window, PRECEDING_ROWS_FRAME))
        for name, agg in before.items()
    }
    return df.withColumns(
        running_cols
        | {name: agg.over(window, UNBOUNDED_FRAME) for name, agg in overall.items()}
    )


def _aggregate_over_slices(
    slices: RangeSlices, before: RunningAggregates, overall: RunningAggregates
) -> DataFrame:
    slice_totals = {}
    local_aggregates = {}
    offsets = {}
    results = {}
    for name, agg in {**before, **overall}.items():
        slice_totals[name] = F.when(
            F.col(IS_SLICE_HEAD), agg.over(slices.within, UNBOUNDED_FRAME)
        )
        frame = PRECEDING_ROWS_FRAME if name in before else UNBOUNDED_FRAME
        offsets[name] = agg.aggregate(F.col(name)).over(
            slices.across_heads.rowsBetween(*frame)
        )
        results[name] = F.first(name, ignorenulls=True).over(slices.whole)
        if name in before:
            local_aggregates[f"_local_{name}"] = agg.over(
                slices.within, PRECEDING_ROWS_FRAME
            )
            results[name] = agg.combine(results[name], F.col(f"_local_{name}"))

    offsets_df = slices.rows.withColumns(slice_totals | local_aggregates).withColumns(
        offsets
    )
    return offsets_df.withColumns(results).drop(
        SLICE_ID, IS_SLICE_HEAD, *local_aggregates
    )
