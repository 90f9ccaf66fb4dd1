"""Word-level substring deduplication using a compacted De Bruijn graph."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm import arrays
from lakemart.llm.buckets import (
    BUCKET_BYTES,
    MAX_KEY_COUNT,
    Buckets,
    RecordCodec,
    doc_id_sort_keys,
)
from lakemart.llm.corpus import Columns
from lakemart.llm.text import SPANS_TYPE, Texts, Words
from lakemart.operators.joins import join_aggregated

_DIGEST_BYTES = 16
# One occurrence of an edge. Only the first in a bucket stores its nodes; later ones store the distance ``back`` to it.
_OCCURRENCE_CODEC = RecordCodec(
    from_node=np.uint64,
    to_node=np.uint64,
    doc_id=np.int64,
    position=np.uint32,
    back=np.uint32,
    recurs=bool,
)
# A visit is a run of consecutive edges at ``target`` that duplicates an earlier run at ``source`` in the receiving bucket.
_VISIT_CODEC = RecordCodec(target=np.int64, source=np.uint32, edges=np.uint32)
# The digest of a source span, sent to the bucket holding the candidate duplicate for verification.
_CANDIDATE_SPAN_CODEC = RecordCodec(
    position=np.uint32, words=np.uint32, digest=(np.uint8, (_DIGEST_BYTES,))
)
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_words(
    docs: DataFrame,
    k: int = 20,
    bucket_bytes: int = BUCKET_BYTES,
    hot_count: int = 20_000,
) -> DataFrame:
    """Remove each word covered by ``k`` consecutive words that also occur earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller ``doc_id``, or a
    smaller offset in the same text; windows are matched against the original input. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed runs, as half-open byte offsets) and
    ``kept_text``, the remaining words joined by single spaces.

    1. Treat each k-mer as an edge from the node of its first k - 1 words to the node of its last k - 1. Shuffle
       edges into buckets by minimizer, skipping minimizers that occur only once in the corpus.
    2. Use the global position of each repeated edge's first occurrence as its source. Join these edges with the
       nodes where the graph branches or ends to split them into nonbranching paths.
    3. Join each path with the later occurrences of its edges and merge consecutive occurrences into long spans.
    4. Remove a span only if its digest matches the digest of the words at its source position.

    To avoid skew from frequent passages, each bucket deduplicates its edges before the shuffle, and the edges of a
    minimizer that occurs at least ``hot_count`` times are partitioned by edge hash instead.

    Null or empty texts have no words, and texts larger than a bucket are not split. Null ids sort last. Rows with
    the same id are ordered arbitrarily, so exactly one retains their shared content. Empty input produces empty
    output. Other input columns are ignored.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    buckets = Buckets.of_documents(docs, bucket_bytes)
    emit_edges = partial(_emit_edges, buckets.count, min(hot_count, MAX_KEY_COUNT))
    occurrences = buckets.tally(
        partial(_Kmers, k), ["occurrences"], emit_edges, _OCCURRENCE_CODEC.schema
    )
    edges = buckets.reduce(
        occurrences, _find_repeated_edges, "from_node long, to_node long, source long"
    )
    visits = buckets.reduce(occurrences, _emit_repeat_visits, _VISIT_CODEC.schema)
    visits_and_path_starts = visits.unionByName(
        _find_path_starts(edges), allowMissingColumns=True
    )
    candidate_spans = buckets.join(
        visits_and_path_starts,
        partial(_compact_visits, k),
        _CANDIDATE_SPAN_CODEC.schema,
    )
    return buckets.join(candidate_spans, _verify_and_remove, _RESULT_SCHEMA)


def _global_positions(buckets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Encode corpus-wide word positions, with the bucket id in the high 32 bits and the word index in the low 32."""
    return buckets.astype(np.int64) << 32 | positions


class _Kmers:
    """A bucket's k-mers, grouped into runs that share a minimizer occurrence. Each run is keyed by its minimizer."""

    def __init__(self, k: int, rows: pa.Table):
        words = Words.split(Texts(rows["text"]))
        self.k = k
        self.word_hashes = words.hashes()
        self.positions = words.window_starts(k)
        self.doc_ids = np.repeat(doc_id_sort_keys(rows), words.window_counts(k))
        ngram_hashes = arrays.window_hashes(self.word_hashes, k // 2)
        minimizers = arrays.sliding_window_min(ngram_hashes, k - k // 2 + 1)[
            self.positions
        ]
        is_run_start = arrays.run_start_mask(
            minimizers, self.positions - np.arange(len(self.positions))
        )
        # In periodic text, consecutive runs can have the same minimizer value. Split them so both occurrences count.
        is_run_start |= ngram_hashes[self.positions - 1] == minimizers
        self.run_of = np.cumsum(is_run_start) - 1
        self.keys = arrays.mix64(minimizers[is_run_start])
        self.weights = {"occurrences": np.ones(len(self.keys))}


def _emit_edges(
    buckets: int,
    hot_count: int,
    bucket: int,
    kmers: _Kmers,
    totals: Mapping[str, np.ndarray],
) -> Columns:
    candidate_idx = np.flatnonzero((totals["occurrences"] > 1)[kmers.run_of])
    positions = kmers.positions[candidate_idx]
    run_ids = kmers.run_of[candidate_idx]
    node_hashes = arrays.window_hashes(kmers.word_hashes, kmers.k - 1)
    edge_hashes = arrays.combine_hashes(
        node_hashes[positions], node_hashes[positions + 1]
    )
    codes, first_idx = arrays.factorize(edge_hashes)
    back_offsets = positions - positions[first_idx][codes]
    partition_keys = np.where(
        totals["occurrences"][run_ids] >= hot_count, edge_hashes, kmers.keys[run_ids]
    )
    return _OCCURRENCE_CODEC.pack(
        bucket,
        np.where(back_offsets, bucket, arrays.hash_to_range(partition_keys, buckets)),
        from_node=node_hashes[positions] * (back_offsets == 0),
        to_node=node_hashes[positions + 1] * (back_offsets == 0),
        doc_id=kmers.doc_ids[candidate_idx],
        position=positions,
        back=back_offsets,
        recurs=np.bincount(codes)[codes] > 1,
    )


class _ReceivedOccurrences:
    """Edge occurrences shuffled to a bucket, each with its own global position and that of its source."""

    def __init__(self, received: pa.Table):
        self.occurrences = records = _OCCURRENCE_CODEC.unpack(received)
        self.coordinates = _global_positions(records.sender, records.position)
        self.sources = self.coordinates - records.back
        edge_idx = np.flatnonzero(records.back == 0)
        edge_idx = edge_idx[np.argsort(records.doc_id[edge_idx], kind="stable")]
        codes, first_idx = arrays.factorize(
            arrays.combine_hashes(
                records.from_node[edge_idx], records.to_node[edge_idx]
            )
        )
        source_idx = edge_idx[first_idx]
        self.sources[edge_idx] = self.coordinates[source_idx][codes]
        self.repeated_firsts = np.sort(
            source_idx[(np.bincount(codes) > 1) | records.recurs[source_idx]]
        )


def _find_repeated_edges(_: int, received: pa.Table) -> Columns:
    resolved = _ReceivedOccurrences(received)
    edge_idx = resolved.repeated_firsts
    return {
        "from_node": resolved.occurrences.from_node[edge_idx].view(np.int64),
        "to_node": resolved.occurrences.to_node[edge_idx].view(np.int64),
        "source": resolved.coordinates[edge_idx],
    }


def _find_path_starts(edges: DataFrame) -> DataFrame:
    """Return the source position of each nonbranching path's first edge. Its other edges follow consecutively.

    A path continues through a node with one incoming and one outgoing edge if they are adjacent in the source.
    """
    endpoints = edges.selectExpr(
        "stack(2, to_node, 1, source + 1, from_node, -1, source) AS (node, way, coordinate)"
    )
    is_internal = (
        (F.count("*") == 2) & (F.sum("way") == 0) & (F.bit_xor("coordinate") == 0)
    )
    nodes = endpoints.groupBy(F.col("node").alias("from_node")).agg(
        is_internal.alias("passable")
    )
    start_edges = join_aggregated(
        edges,
        nodes.filter(~F.col("passable")).select("from_node"),
        "from_node",
        "left_semi",
    )
    return start_edges.selectExpr(
        "CAST(shiftright(source, 32) AS int) AS bucket",
        f"source % {1 << 32} AS path_start",
    )


def _emit_repeat_visits(bucket: int, received: pa.Table) -> Columns:
    resolved = _ReceivedOccurrences(received)
    is_duplicate = resolved.sources != resolved.coordinates
    targets = resolved.coordinates[is_duplicate]
    sources = resolved.sources[is_duplicate]
    starts, edge_counts = arrays.runs(
        arrays.run_start_mask(targets - np.arange(len(targets)), targets - sources)
    )
    return _VISIT_CODEC.pack(
        bucket,
        sources[starts] >> 32,
        target=targets[starts],
        source=sources[starts],
        edges=edge_counts,
    )


def _compact_visits(k: int, bucket: int, rows: pa.Table, received: pa.Table) -> Columns:
    """Merge consecutive visits on the same path into spans, and send each source digest to the span's target bucket."""
    visits = _VISIT_CODEC.unpack(received.filter(received["path_start"].is_null()))
    order = arrays.stable_argsort(visits.target)
    targets = visits.target[order]
    sources = visits.source[order]
    edge_counts = visits.edges[order]
    is_run_start = arrays.run_start_mask(
        targets - arrays.lengths_to_offsets(edge_counts)[:-1], targets - sources
    )
    starts = np.flatnonzero(
        is_run_start | np.isin(sources, received["path_start"].drop_null().to_numpy())
    )
    lengths = (
        arrays.segment_sums(edge_counts, np.append(starts, len(edge_counts))) + k - 1
    )
    digests = _digest_word_spans(
        Words.split(Texts(rows["text"])).strings(), sources[starts], lengths
    )
    return _CANDIDATE_SPAN_CODEC.pack(
        bucket,
        targets[starts] >> 32,
        position=targets[starts],
        words=lengths,
        digest=digests,
    )


def _digest_word_spans(
    words: pa.Array, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a cryptographic digest of each word span, hashing each distinct span only once."""
    word_block = Texts(words)
    codes, first_idx = arrays.factorize(positions.astype(np.int64) << 32 | lengths)
    starts = word_block.offsets[positions[first_idx]]
    ends = word_block.offsets[positions[first_idx] + lengths[first_idx]]
    digests = b"".join(
        hashlib.blake2b(word_block.data[start:end], digest_size=_DIGEST_BYTES).digest()
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)[codes]


def _verify_and_remove(_: int, rows: pa.Table, received: pa.Table) -> Columns:
    words = Words.split(Texts(rows["text"]))
    candidates = _CANDIDATE_SPAN_CODEC.unpack(received)
    strings = words.strings()
    is_verified = (
        _digest_word_spans(strings, candidates.position, candidates.words)
        == candidates.digest
    ).all(axis=1)
    starts = candidates.position[is_verified].astype(np.int64)
    is_removed = arrays.span_mask(
        starts, starts + candidates.words[is_verified], len(words)
    )
    n_removed = arrays.segment_sums(is_removed, words.offsets)
    first_idx, lengths = arrays.runs(
        arrays.run_start_mask(is_removed, arrays.segment_ids(words.counts))
    )
    first_idx, last_idx = (
        first_idx[is_removed[first_idx]],
        (first_idx + lengths - 1)[is_removed[first_idx]],
    )
    kept_words = arrays.lists(
        strings.filter(~is_removed), arrays.lengths_to_offsets(words.counts - n_removed)
    )
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": words.texts.spans(words.starts[first_idx], words.ends[last_idx]),
        "kept_text": pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())),
    }
