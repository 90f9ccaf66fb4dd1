"""NumPy utilities for run detection, ranges, sorting and hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = left * MIX_FIRST
    combined ^= combined >> 29
    combined += right
    combined *= MIX_SECOND
    combined ^= combined >> 32
    return combined


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    if width == 1:
        return hashes
    if width % 2:
        return combine_hashes(
            window_hashes(hashes, width - 1)[:-1], hashes[width - 1 :]
        )
    half_window_hashes = window_hashes(hashes, width // 2)
    return combine_hashes(
        half_window_hashes[: -(width // 2)], half_window_hashes[width // 2 :]
    )


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def hash_to_range(hashes: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly onto ``range(count)`` using only their upper 32 bits."""
    return (((hashes >> 32) * np.asarray(count, np.uint64)) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Sorting keys with their index packed into the low bits is several times faster than NumPy's stable argsort.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        low_bits_order = stable_argsort(keys & 0xFFFFFFFF)
        return low_bits_order[stable_argsort((keys >> 32)[low_bits_order])]
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign dense codes to non-negative keys in ascending order. Return each key's code and each code's first index."""
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys[order])
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return codes, order[is_run_start]


def window_codes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Encode each sliding window of ``width`` symbols as an integer. Unlike hashes, the codes are collision-free."""
    base = int(symbols.max(initial=0)) + 1
    codes = symbols.astype(np.int64)
    for offset in range(1, width):
        if (int(codes.max(initial=0)) + 1) * base >= 2**63:
            codes = factorize(codes)[0]
        codes = codes[:-1] * base + symbols[offset:]
    return codes


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open spans."""
    boundaries = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an Arrow array with no nulls. Inverse of ``to_binary_array``."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
