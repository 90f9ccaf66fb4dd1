"""SCD Type 2 operators: version building, point-in-time joins and overlap detection.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null ``valid_to``
is open-ended. All three operators scan rows in time order (see ``lakemart.operators.ordered``),
because a range join would compare every row of a key with every version of that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemart.functions.measures import null_to_zero
from lakemart.operators.groups import transform_with_hot_keys
from lakemart.operators.ordered import (
    UNBOUNDED_FRAME,
    PRECEDING_ROWS_FRAME,
    IS_SLICE_HEAD,
    RangeSlices,
    slice_by_range,
    running_last,
    running_sum,
    with_running_aggregates,
)


def build_scd2_versions(
    observations: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    tracked_col: str,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a version for each observation whose ``tracked_col`` differs from the key's previous value.

    Observations are ordered by ``timestamp_col``, ``tracked_col`` and ``tiebreak_cols`` (all other columns),
    nulls last. The comparison is null-safe, and a key's first observation is compared with null.
    ``timestamp_col`` becomes ``valid_from``; ``valid_to``, ``is_current`` and ``version_number`` are added.
    """
    sort_order = [
        F.asc_nulls_last(name) for name in (timestamp_col, tracked_col, *tiebreak_cols)
    ]
    output_cols = [
        *[name for name in observations.columns if name != timestamp_col],
        F.col(timestamp_col).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("version_number").cast("long"),
    ]

    def build_for_ordinary_keys(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_order)
        changes = df.withColumn(
            "_changed", _differs_from_previous(tracked_col, window)
        ).filter("_changed")
        version_cols = {
            "valid_to": F.lead(timestamp_col).over(window),
            "version_number": F.row_number().over(window),
        }
        return changes.withColumns(version_cols).select(*output_cols)

    def build_for_hot_keys(df: DataFrame) -> DataFrame:
        # Deduplicate first: identical observations cannot be split across slices, and only the first matters.
        return _build_versions_from_slices(
            slice_by_range(df.distinct(), keys, sort_order), timestamp_col, tracked_col
        ).select(*output_cols)

    return transform_with_hot_keys(
        observations.dropna(subset=[*keys, timestamp_col]),
        keys,
        build_for_ordinary_keys,
        build_for_hot_keys,
    )


def _differs_from_previous(tracked_col: str, window: WindowSpec) -> Column:
    return ~F.col(tracked_col).eqNullSafe(F.lag(tracked_col).over(window))


def _build_versions_from_slices(
    slices: RangeSlices, timestamp_col: str, tracked_col: str
) -> DataFrame:
    slice_window = slices.within
    heads_window = slices.across_heads
    is_head = F.col(IS_SLICE_HEAD)
    full_slice_window = slice_window.rowsBetween(*UNBOUNDED_FRAME)

    # Every change within a slice starts a version. So does its head, unless it repeats the prior slice's last value.
    candidates = (
        slices.rows.withColumn(
            "_changed", _differs_from_previous(tracked_col, slice_window)
        )
        .filter(is_head | F.col("_changed"))
        .withColumns(
            {
                "_place": F.row_number().over(slice_window),
                "_next_start": F.lead(timestamp_col).over(slice_window),
                "_candidates": F.count("*").over(full_slice_window),
                "_closing_value": F.when(
                    is_head, F.last(tracked_col).over(full_slice_window)
                ),
            }
        )
    )

    # Resolve slice boundaries with a window over the head rows, and drop slices that contain no new version.
    is_continuation = F.col("_continues")
    slice_version_count = F.col("_candidates") - is_continuation.cast("int")
    first_valid_from = F.when(is_continuation, F.col("_next_start")).otherwise(
        F.col(timestamp_col)
    )
    prior_version_count = F.sum(slice_version_count).over(
        heads_window.rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    previous_value = F.lag("_closing_value").over(heads_window)
    resolved = (
        candidates.withColumn(
            "_continues", is_head & F.col(tracked_col).eqNullSafe(previous_value)
        )
        .filter(slice_version_count > 0)
        .withColumns(
            {
                "_offset": null_to_zero(prior_version_count)
                - is_continuation.cast("int"),
                "_next_slice_start": F.lead(first_valid_from).over(heads_window),
            }
        )
    )

    numbered = resolved.withColumns(
        {
            "valid_to": F.coalesce(
                "_next_start", F.first("_next_slice_start").over(full_slice_window)
            ),
            "version_number": F.first("_offset").over(full_slice_window)
            + F.col("_place"),
        }
    )
    return numbered.filter(~is_continuation)


def _ends_after(valid_to: Column, timestamp: Column) -> Column:
    return valid_to.isNull() | (valid_to > timestamp)


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the version of ``key`` valid at each row's ``timestamp_col``, or nulls if there is none.

    Rows and versions are unioned into one timeline, and the latest version is forward-filled onto each
    row. Every input row appears exactly once in the output. A key's versions must not overlap.
    """
    version_starts = versions.filter(
        F.col(key).isNotNull()
        & F.col("valid_from").isNotNull()
        & _ends_after(F.col("valid_to"), F.col("valid_from"))
    ).select(
        key,
        F.col("valid_from").alias(timestamp_col),
        F.struct("valid_to", *columns).alias("_version"),
    )
    # Salt rows with a hash so equal timestamps can span slices. Versions have a null salt, so they sort first.
    timeline = df.withColumn("_spread", F.hash("*")).unionByName(
        version_starts, allowMissingColumns=True
    )
    forward_filled = with_running_aggregates(
        timeline,
        [key],
        [timestamp_col, "_spread"],
        before={"_found": running_last("_version")},
    )
    is_valid = _ends_after(F.col("_found.valid_to"), F.col(timestamp_col))
    return forward_filled.filter(F.col("_spread").isNotNull()).select(
        *df.columns,
        *[F.when(is_valid, F.col("_found")[name]).alias(name) for name in columns],
    )


def find_overlapping_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return versions during which other versions of the same key start, counted in ``overlapped_versions``.

    The count is the number of starts before ``valid_to`` minus the number at or before ``valid_from``.
    Intervals that are adjacent or start at the same timestamp do not count as overlapping.
    """
    end, start, after_start = range(3)
    events = [
        F.struct(
            F.col(timestamp_col).alias("_moment"), F.lit(event_type).alias("_kind")
        )
        for timestamp_col, event_type in (
            ("valid_to", end),
            ("valid_from", start),
            ("valid_from", after_start),
        )
    ]
    timeline = versions.dropna(subset=[key, "valid_from"]).select(
        "*", F.hash("*").alias("_spread"), F.inline(F.array(*events))
    )
    event_type = F.col("_kind")
    start_count = F.col("_starts_seen")
    sort_order = [F.asc_nulls_last("_moment"), event_type, "_spread"]
    running_counts = with_running_aggregates(
        timeline,
        [key],
        sort_order,
        before={"_starts_seen": running_sum((event_type == start).cast("int"))},
    )
    overlap_count = F.max(F.when(event_type == end, start_count)) - F.max(
        F.when(event_type == after_start, start_count)
    )
    version_overlaps = running_counts.groupBy(*versions.columns).agg(
        overlap_count.alias("overlapped_versions")
    )
    return version_overlaps.filter(F.col("overlapped_versions") > 0)
