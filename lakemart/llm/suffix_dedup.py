"""Byte-level substring deduplication across documents using suffix arrays."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lakemart.llm import arrays
from lakemart.llm.buckets import (
    BUCKET_BYTES,
    MAX_KEY_COUNT,
    Buckets,
    RecordCodec,
    doc_id_sort_keys,
)
from lakemart.llm.corpus import Columns
from lakemart.llm.suffix_array import common_prefix_lengths, suffix_array
from lakemart.llm.text import SPANS_TYPE, Texts, sliding_uint64

# Segment terminator and padding byte. It never occurs in valid UTF-8.
_END_MARKER = 0xFF
# Anchors are computed in chunks that fit in the CPU cache.
_CHUNK_BYTES = 1 << 15
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    shard_bytes: int = 1 << 18,
    hot_docs: int = 20_000,
) -> DataFrame:
    """Remove each byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross document boundaries.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed runs, as
    half-open byte offsets) and ``kept``, the remaining bytes. ``kept`` is binary because a span may split a character.

    Comparing all pairs of shards would be quadratic, so equal substrings are co-located first:

    1. Compute the anchor (minimizer) of each ``min_bytes`` window: the smallest hash among its substrings of about
       half that length. Consecutive windows with the same anchor form a segment. Shuffle segments into buckets by
       anchor, keeping only anchors that occur in two or more documents.
    2. Split each bucket's distinct segments, in document order, into shards of ``shard_bytes``. Use each shard's
       suffix and LCP arrays to get its sorted distinct windows and the first document containing each one.
    3. Merge each shard's windows into those of the earlier shards by binary search.

    Hashes are used only for partitioning; every removal is based on an exact byte comparison. To avoid skew from
    frequent passages, each bucket deduplicates its segments before the shuffle, and the windows of an anchor found
    in at least ``hot_docs`` documents are partitioned by window hash instead.

    Null texts are treated as empty, and texts larger than a bucket are not split. Rows with the same ``doc_id`` are
    never deduplicated against each other, and null ids sort last. Empty input produces empty output. Other input
    columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    buckets = Buckets.of_documents(docs, bucket_bytes)
    steps = _BucketDedupSteps(
        min_bytes, buckets.count, shard_bytes, min(hot_docs, MAX_KEY_COUNT)
    )
    segments = buckets.tally(
        partial(_AnchoredSegments, min_bytes),
        ["documents"],
        steps.send_pieces,
        steps.pieces.schema,
    )
    duplicates = buckets.reduce(segments, steps.find_repeats, steps.repeats.schema)
    return buckets.join(duplicates, steps.remove, _RESULT_SCHEMA)


def _anchor_bytes(min_bytes: int) -> int:
    return max((min_bytes - 1) // 2, 1)


def _reach(min_bytes: int) -> int:
    """Return the number of possible anchor positions in a window, which is also the maximum windows per segment."""
    return min_bytes - _anchor_bytes(min_bytes) + 1


def _hash_substrings(
    packed_bytes: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    hashes = np.zeros(len(packed_bytes[starts]), np.uint64)
    for offset in range(0, length, 8):
        hashes = arrays.combine_hashes(
            hashes, packed_bytes[offset:][starts] << 8 * max(offset + 8 - length, 0)
        )
    return hashes


def _factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize a byte matrix's rows in order of appearance. Return each row's code and each code's first row index."""
    strings = arrays.to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
    return arrays.factorize(strings.dictionary_encode().indices.to_numpy())


class _AnchoredSegments:
    """The segments of a bucket's documents, each with a start offset, a window count and an anchor key."""

    def __init__(self, min_bytes: int, rows: pa.Table):
        self.texts = texts = Texts(rows["text"])
        self.doc_ids = doc_id_sort_keys(rows)
        max_windows = _reach(min_bytes)
        packed_bytes = sliding_uint64(
            np.append(texts.data, np.zeros(min_bytes, np.uint8))
        )
        anchors = np.empty(len(texts.data), np.uint64)
        for start in range(0, len(anchors), _CHUNK_BYTES):
            end = min(start + _CHUNK_BYTES, len(anchors))
            hashes = _hash_substrings(
                packed_bytes,
                slice(start, end + max_windows - 1),
                _anchor_bytes(min_bytes),
            )
            anchors[start:end] = arrays.sliding_window_min(hashes, max_windows)
        text_starts = texts.offsets[:-1]
        is_window = arrays.span_mask(
            text_starts,
            text_starts + np.maximum(texts.sizes - min_bytes + 1, 0),
            len(anchors),
        )
        starts, lengths = arrays.runs(arrays.run_start_mask(anchors, is_window))
        # Split runs longer than ``max_windows``. These only occur in periodic text.
        n_segments = np.where(is_window[starts], -(-lengths // max_windows), 0)
        self.starts = (
            np.repeat(starts, n_segments)
            + arrays.concat_ranges(np.zeros_like(n_segments), n_segments) * max_windows
        )
        self.windows = np.minimum(
            np.repeat(starts + lengths, n_segments) - self.starts, max_windows
        )
        self.keys = arrays.mix64(anchors[self.starts])

    @property
    def weights(self) -> Mapping[str, np.ndarray]:
        """Segment weights that count each anchor once per document."""
        order = arrays.stable_argsort(self.keys)
        is_first_in_doc = np.empty(len(order), bool)
        is_first_in_doc[order] = arrays.run_start_mask(
            self.keys[order], self.texts.rows_at(self.starts)[order]
        )
        return {"documents": is_first_in_doc}


class _BucketDedupSteps:
    """Per-bucket logic for each deduplication step.

    A record with a nonzero ``back`` is a back-reference to an identical segment that many bytes earlier in the same
    bucket. It has no text payload and stays in that bucket, where it reuses the referenced segment's results.
    """

    def __init__(self, min_bytes: int, n_buckets: int, shard_bytes: int, hot_docs: int):
        self._min_bytes = min_bytes
        self._buckets = n_buckets
        self._shard_bytes = shard_bytes
        self._hot_docs = hot_docs
        self._reach = _reach(min_bytes)
        self._width = self._reach + min_bytes
        position_fields = {"start": np.uint32, "back": np.uint32}
        text_dtype = (np.uint8, (self._width,))
        windows_dtype = np.min_scalar_type(self._reach)
        self.pieces = RecordCodec(
            ["text"],
            text=text_dtype,
            windows=windows_dtype,
            doc_id=np.int64,
            **position_fields,
        )
        self.repeats = RecordCodec(
            window_bits=(np.uint8, (-(-self._reach // 8),)), **position_fields
        )

    def send_pieces(
        self, bucket: int, segments: _AnchoredSegments, totals: Mapping[str, np.ndarray]
    ) -> Columns:
        is_shared = totals["documents"] > 1
        starts = segments.starts[is_shared]
        window_counts = segments.windows[is_shared]
        keys = segments.keys[is_shared]
        data = np.append(
            segments.texts.data, np.full(self._width, _END_MARKER, np.uint8)
        )
        text, back_offsets = self._spell(data, starts, window_counts)

        is_hot = (totals["documents"][is_shared] >= self._hot_docs) & (
            back_offsets == 0
        )
        hot_starts = arrays.concat_ranges(starts[is_hot], window_counts[is_hot])
        hot_text, hot_back_offsets = self._spell(
            data, hot_starts, np.ones_like(hot_starts)
        )
        hot_hashes = _hash_substrings(sliding_uint64(data), hot_starts, self._min_bytes)
        starts = np.append(starts[~is_hot], hot_starts)
        window_counts = np.append(window_counts[~is_hot], np.ones_like(hot_starts))
        text = np.concatenate([text[~is_hot], hot_text])
        back_offsets = np.append(back_offsets[~is_hot], hot_back_offsets)

        target_buckets = np.where(
            back_offsets,
            bucket,
            arrays.hash_to_range(np.append(keys[~is_hot], hot_hashes), self._buckets),
        )
        doc_ids = segments.doc_ids[segments.texts.rows_at(starts)]
        return self.pieces.pack(
            bucket,
            target_buckets,
            text=text,
            windows=window_counts,
            doc_id=doc_ids,
            start=starts,
            back=back_offsets,
        )

    def _spell(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment as a padded row, and its distance from its first occurrence. Duplicates hold only padding."""
        text = sliding_window_view(data, self._width)[starts]
        np.putmask(
            text,
            np.arange(self._width) >= window_counts[:, None] + self._min_bytes - 1,
            _END_MARKER,
        )
        codes, first_idx = _factorize_rows(text)
        back_offsets = starts - starts[first_idx][codes]
        text[back_offsets > 0] = _END_MARKER
        return text, back_offsets

    def find_repeats(self, bucket: int, received: pa.Table) -> Columns:
        segments = self.pieces.unpack(received)
        payload_idx = np.flatnonzero(segments.back == 0)
        payload_idx = payload_idx[
            np.argsort(segments.doc_id[payload_idx], kind="stable")
        ]
        codes, first_idx = _factorize_rows(segments.text[payload_idx])
        distinct_idx = payload_idx[first_idx]

        is_duplicate = np.arange(self._reach) < segments.windows[:, None]
        first_doc_ids = np.zeros((len(distinct_idx), self._reach), np.int64)
        first_doc_ids[is_duplicate[distinct_idx]] = self._first_documents(
            segments.text[distinct_idx], segments.doc_id[distinct_idx]
        )
        is_duplicate[payload_idx] &= (
            first_doc_ids[codes] < segments.doc_id[payload_idx, None]
        )

        has_match = is_duplicate.any(axis=1)
        position_fields = {
            "start": segments.start[has_match],
            "back": segments.back[has_match],
        }
        return self.repeats.pack(
            bucket,
            segments.sender[has_match],
            window_bits=np.packbits(is_duplicate[has_match], axis=1),
            **position_fields,
        )

    def _first_documents(self, text: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the id of the first document containing each window. Segments must be in document order."""
        sizes = (text != _END_MARKER).sum(axis=1) + 1
        shard_starts = np.flatnonzero(
            arrays.run_start_mask(
                arrays.lengths_to_offsets(sizes)[:-1] // self._shard_bytes
            )
        )
        merged_windows = np.zeros(0, f"S{self._min_bytes}")
        merged_doc_ids = np.zeros(0, np.int64)
        results = [merged_doc_ids]
        for start, end in pairwise([*shard_starts, len(text)]):
            windows, first_doc_ids, window_codes = self._sort_shard(
                text[start:end], sizes[start:end], doc_ids[start:end]
            )
            insert_idx = np.searchsorted(merged_windows, windows)
            is_seen = insert_idx < len(merged_windows)
            is_seen[is_seen] = merged_windows[insert_idx[is_seen]] == windows[is_seen]
            first_doc_ids[is_seen] = merged_doc_ids[insert_idx[is_seen]]
            results.append(first_doc_ids[window_codes])
            merged_windows = np.insert(
                merged_windows, insert_idx[~is_seen], windows[~is_seen]
            )
            merged_doc_ids = np.insert(
                merged_doc_ids, insert_idx[~is_seen], first_doc_ids[~is_seen]
            )
        return np.concatenate(results)

    def _sort_shard(
        self, text: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's sorted distinct windows, their first document ids, and each input window's index among them."""
        data = text[np.arange(self._width) < sizes[:, None]]
        starts = arrays.lengths_to_offsets(sizes)[:-1]
        window_counts = sizes - self._min_bytes
        order = suffix_array(data)
        lcp = common_prefix_lengths(data, order, starts, window_counts, self._min_bytes)
        order = order[lcp >= 0]
        is_new = lcp[lcp >= 0] < self._min_bytes
        codes = np.empty(len(data), np.int32)
        codes[order] = np.cumsum(is_new) - 1
        first_offsets = np.minimum.reduceat(order, np.flatnonzero(is_new))
        windows = (
            sliding_window_view(data, self._min_bytes)[first_offsets]
            .view(f"S{self._min_bytes}")
            .ravel()
        )
        return (
            windows,
            np.repeat(doc_ids, sizes)[first_offsets],
            codes[arrays.concat_ranges(starts, window_counts)],
        )

    def remove(self, _: int, rows: pa.Table, received: pa.Table) -> Columns:
        texts = Texts(rows["text"])
        doc_ids = doc_id_sort_keys(rows)
        duplicates = self.repeats.unpack(received)
        window_mask = np.unpackbits(duplicates.window_bits, axis=1).view(bool)

        def get_window_starts(starts: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
            return (
                starts[row_mask, None]
                + np.arange(window_mask.shape[1], dtype=np.uint32)
            )[window_mask[row_mask]]

        source_starts = duplicates.start - duplicates.back
        is_confirmed = (duplicates.back == 0) | (
            doc_ids[texts.rows_at(source_starts)]
            < doc_ids[texts.rows_at(duplicates.start)]
        )
        is_duplicate = np.zeros(len(texts.data), bool)
        is_duplicate[get_window_starts(duplicates.start, is_confirmed)] = True
        # A copy within a document inherits its source's flag. Propagate twice, as the source may itself consist of copies.
        copies = get_window_starts(duplicates.start, ~is_confirmed)
        sources = get_window_starts(source_starts, ~is_confirmed)
        for _ in range(2):
            is_duplicate[copies] = is_duplicate[sources]

        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        starts, ends = arrays.merge_spans(
            boundaries[0::2], boundaries[1::2] + self._min_bytes - 1
        )
        return {
            "doc_id": rows["doc_id"],
            "n_bytes": texts.sizes,
            "n_removed": arrays.segment_sums(
                ends - starts, np.searchsorted(starts, texts.offsets)
            ),
            "spans": texts.spans(starts, ends),
            "kept": texts.without(starts, ends),
        }
