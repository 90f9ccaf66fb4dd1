"""Detect benchmark contamination in training documents using one FM-index per shard."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import (
    factorize,
    lists,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    stable_argsort,
)
from lakemart.llm.corpus import (
    Columns,
    row_key,
    scratch_folder,
    stored,
    replace_spans,
    temp_column_name,
    sanitized_text,
    join_results,
    with_text_columns,
)
from lakemart.llm.fm_index import FmIndex
from lakemart.llm.text import Texts, Words
from lakemart.session import work_folder

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Encodes the end of a text or a run of out-of-vocabulary words. Benchmark word symbols start above this value.
_GAP_SYMBOL = 1
_FINDINGS_SCHEMA = "n_words long, items array<string>, spans array<struct<start: long, end: long, first_word: long, end_word: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag the words in each ``text`` that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. Adds these columns to ``docs``:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window.
    - ``items``: the ids of the items with a matching window, as sorted strings.
    - ``spans``: the merged runs of matched words, as half-open byte offsets (``start``, ``end``) and word
      indices (``first_word``, ``end_word``). ``clean_text`` is the text with these spans removed.
    - ``contaminated``: true if at least one word, and at least ``min_hit_percent`` of all words, matched.

    Each task indexes its own texts in shards of ``shard_bytes``, so documents are not shuffled. The benchmark is
    sized and sent to the tasks in blocks of about ``benchmark_block_bytes``, with one corpus scan per block.
    Blocks after the first persist only their hits, which are joined back once; the corpus is never copied.

    Null or empty texts have no words, and an empty benchmark matches nothing. A text larger than a shard is
    indexed whole. Rows are evaluated independently, including duplicates and rows without an id. Benchmark rows
    that share an ``item_id`` are listed once; an item with a null id still matches but is omitted from ``items``.
    Input columns with the same names as the output columns are overwritten.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    benchmark_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    block_count = math.ceil((benchmark_bytes or 1) / benchmark_block_bytes)

    def search_block(df: DataFrame, block: int) -> DataFrame:
        phrases = _BenchmarkWindows(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), block_count) == block
            ).toArrow(),
            window,
        )
        return with_text_columns(
            df, partial(_search_shard, phrases), _FINDINGS_SCHEMA, shard_bytes
        )

    findings = search_block(docs, 0)
    if block_count > 1:
        join_key = row_key(sanitized_text())
        keyed_docs = docs.select(join_key.alias("key"), "text")
        findings = _merge_search_hits(
            findings,
            join_key,
            (search_block(keyed_docs, block) for block in range(1, block_count)),
        )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    clean_text = replace_spans(F.col("spans"))
    return findings.withColumn("n_hit", n_hit).withColumns(
        {"contaminated": contaminated, "clean_text": clean_text}
    )


def _merge_search_hits(
    findings: DataFrame, join_key: Column, block_results: Iterable[DataFrame]
) -> DataFrame:
    """Merge the ``items`` and ``spans`` from ``block_results`` into ``findings``, matching rows on ``join_key``."""
    spark = findings.sparkSession
    hits_col = temp_column_name()
    with scratch_folder(spark, "block-hits") as scratch_dir:
        hits = [
            stored(
                df.filter(F.size("spans") > 0).select("key", "items", "spans"),
                f"{scratch_dir}/{i}",
            )
            for i, df in enumerate(block_results)
        ]
        # Duplicate rows have identical hits, so collect_set keeps at most one entry per block.
        collected_hits = F.struct(
            *[F.flatten(F.collect_set(name)).alias(name) for name in ("items", "spans")]
        )
        hits_by_key = (
            reduce(DataFrame.union, hits)
            .groupBy("key")
            .agg(collected_hits.alias(hits_col))
        )
        hits_by_key = stored(hits_by_key, work_folder(spark, "hits"))
    items, spans = (
        F.concat(name, F.coalesce(F.col(hits_col)[name], F.array()))
        for name in ("items", "spans")
    )
    merged_columns = {
        "items": F.array_sort(F.array_distinct(items)),
        "spans": _merge_word_spans(spans),
    }
    return (
        join_results(findings, join_key, hits_by_key)
        .withColumns(merged_columns)
        .drop(hits_col)
    )


class _BenchmarkWindows:
    """Word windows for one block of benchmark items, encoded with that block's vocabulary."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        words = Words.split(Texts(items["text"], lower_case=True), SEPARATORS)
        word_ids, self.vocabulary = words.numbered()
        window_counts = np.maximum(words.window_counts(window), words.counts > 0)
        self.symbols = word_ids + _GAP_SYMBOL + 1
        self.starts = concat_ranges(words.offsets[:-1], window_counts)
        self.lengths = np.repeat(np.minimum(words.counts, window), window_counts)
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        self.items = np.repeat(
            encoded_ids.indices.fill_null(-1).to_numpy(), window_counts
        )


def _search_shard(phrases: _BenchmarkWindows, shard: pa.Array) -> Columns:
    words = Words.split(Texts(shard, lower_case=True), SEPARATORS)
    index, position_to_word = _index_shard(words, phrases.vocabulary)
    first_rows, row_counts = index.search(
        phrases.symbols, phrases.starts, phrases.lengths
    )
    matched = np.flatnonzero(row_counts)
    # Items may share a window. Identical windows have the same length and index rows, so locate each only once.
    window_ids, first_indices = factorize(
        phrases.lengths[matched] << 32 | first_rows[matched]
    )
    distinct = matched[first_indices]
    hit_windows = segment_ids(row_counts[distinct])
    hit_starts = position_to_word[
        index.locate(concat_ranges(first_rows[distinct], row_counts[distinct]))
    ]
    rows, items = _items_by_row(
        _word_row_indices(words, hit_starts),
        hit_windows,
        window_ids,
        phrases.items[matched],
    )
    return {
        "n_words": words.counts,
        "items": lists(
            phrases.item_ids.take(items),
            np.searchsorted(rows, np.arange(len(shard) + 1)),
        ),
        "spans": _build_removal_spans(
            words, hit_starts, phrases.lengths[distinct][hit_windows]
        ),
    }


def _index_shard(words: Words, vocabulary: pa.Array) -> tuple[FmIndex, np.ndarray]:
    """Build an FM-index over a shard's words, plus a mapping from index position to word index."""
    symbols = (
        pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
        + _GAP_SYMBOL
        + 1
    )
    symbols = np.insert(symbols, words.offsets[1:], _GAP_SYMBOL)
    position_to_word = np.insert(np.arange(len(words)), words.offsets[1:], -1)
    keep_indices = np.flatnonzero(
        (symbols != _GAP_SYMBOL) | (np.roll(symbols, 1) != _GAP_SYMBOL)
    )
    return (
        FmIndex(symbols[keep_indices], len(vocabulary) + _GAP_SYMBOL + 1),
        position_to_word[keep_indices],
    )


def _word_row_indices(words: Words, word_indices: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, word_indices, "right") - 1


def _items_by_row(
    hit_rows: np.ndarray,
    hit_windows: np.ndarray,
    item_windows: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, item) pairs that share a window, excluding items with a null id."""
    rows, windows = np.divmod(np.unique(hit_rows << 32 | hit_windows), 1 << 32)
    counts = np.bincount(item_windows)
    items = items[stable_argsort(item_windows)][
        concat_ranges(lengths_to_offsets(counts)[windows], counts[windows])
    ]
    return np.divmod(
        np.unique((np.repeat(rows, counts[windows]) << 32 | items)[items >= 0]), 1 << 32
    )


def _build_removal_spans(
    words: Words, hit_starts: np.ndarray, hit_lengths: np.ndarray
) -> pa.Array:
    # Offset each text by its row index so that spans from adjacent texts are never merged.
    shifted_starts = hit_starts + _word_row_indices(words, hit_starts)
    shifted_offsets = words.offsets + np.arange(len(words.offsets))
    span_starts, span_ends = merge_spans(shifted_starts, shifted_starts + hit_lengths)
    rows = np.searchsorted(shifted_offsets, span_starts, "right") - 1
    fields = {
        "start": words.starts[span_starts - rows] - words.texts.offsets[rows],
        "end": words.ends[span_ends - rows - 1] - words.texts.offsets[rows],
        "first_word": span_starts - shifted_offsets[rows],
        "end_word": span_ends - shifted_offsets[rows],
    }
    return lists(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(span_starts, shifted_offsets),
    )


def _merge_word_spans(spans: Column) -> Column:
    """Merge spans with overlapping or adjacent word ranges."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        extended = extended.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(last["end_word"] >= span["first_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), merge_span)
