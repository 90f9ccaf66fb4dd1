"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm import arrays
from lakemart.llm.buckets import BUCKET_BYTES, Buckets
from lakemart.llm.corpus import (
    Columns,
    scratch_folder,
    choose_shuffle_partitions,
    stored,
    temp_column_name,
    sanitized_text,
    join_results,
)
from lakemart.llm.linkage import LINKS_SCHEMA, find_connected_components
from lakemart.llm.pigeonhole import Signatures, build_bit_matrix, candidate_size_bounds
from lakemart.llm.text import Texts, Words
from lakemart.operators.joins import join_aggregated
from lakemart.session import work_folder

# Shingle budget per set: a cell holds about ``cell_sets`` times this many shingles.
_CELL_SHINGLES_PER_SET = 1000
# Adjacent cells are grouped into blocks with the capacity of this many full cells.
_CELLS_PER_BLOCK = 4
# Cost of one shared shingle's signatures when sizing buckets, in equivalent bytes of text.
_SIGNATURE_BYTES = 16
_SETS_SCHEMA = "doc_id long, n_shingles long, min_hashes array<long>, shared array<long>, text string"
_CELLS_SCHEMA = (
    "slice int, offset long, party long, component long, "
    "components array<long>, sizes array<long>, texts array<string>, shared array<array<long>>"
)
_MEMBER_COLUMNS = {
    "component": "components",
    "n_shingles": "sizes",
    "text": "texts",
    "shared": "shared",
}
_INDEX_ENTRIES_SCHEMA = "list long, block long, cell long, component long, probing boolean, smallest int, largest int"


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    cell_sets: int = 128,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Group documents linked, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``width``-word shingles, or by a single shingle if it is shorter.
    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per input row with ``doc_id``,
    ``n_shingles`` and ``component_id`` (the smallest id in the group).

    1. Count shingles across the corpus. Prune sets with too few shared shingles to reach the threshold, and
       deduplicate identical texts, keeping the smallest id. Only the remaining sets enter the join.
    2. Group sets by MinHash into cells of up to ``cell_sets`` and join within each cell. This connects most
       groups in linear time, regardless of their size.
    3. Index the partition signatures of all sets (see ``pigeonhole``) by cell, and probe the cheapest posting
       lists for each set. Two cells are compared if a probe from one matches the other and their sets are not
       already all in one group. This step has no false negatives.

    In both joins, the same signatures generate candidate pairs, which are verified by exact shingle comparison.
    Pairs that are already connected are skipped, so links within a group are never enumerated or counted.
    However, a set that nearly matches a large group without joining it is compared with each of that group's cells.

    A null or blank text has an empty set and forms a singleton group. Texts are never truncated. Rows with the
    same ``doc_id`` belong to the same group. A row with a null id has no links and a null ``component_id``. Empty
    input produces empty output. Other input columns are ignored.
    """
    spark = docs.sparkSession
    rule = _JoinConfig.of(width, threshold, cell_sets, bucket_bytes)
    with scratch_folder(spark, "jaccard-join") as scratch_dir:
        all_sets = stored(_build_shingle_sets(docs, rule), f"{scratch_dir}/sets")
        sets, duplicate_links = _deduplicate_exact_texts(all_sets, scratch_dir)

        # Each set gets two blocking keys (``party``), each with its own sort order, so a large group's cells overlap.
        keyed_sets = sets.withColumns(
            {"party": F.explode("min_hashes"), "component": F.col("doc_id")}
        )
        links = _sort_by_blocking_key(keyed_sets, "text").mapInArrow(
            partial(_find_links_in_cells, rule), LINKS_SCHEMA
        )
        components = find_connected_components(links.union(duplicate_links)).toDF(
            "doc_id", "component"
        )

        candidate_cells = _build_candidate_cells(
            _with_component(sets, components), rule, scratch_dir
        )
        links = candidate_cells.mapInArrow(partial(_find_links, rule), LINKS_SCHEMA)
        components = find_connected_components(links.union(components)).toDF(
            "doc_id", "component"
        )

        result = _with_component(all_sets, components).selectExpr(
            "doc_id", "n_shingles", "component AS component_id"
        )
        return stored(result, work_folder(spark, "near-duplicates"))


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    cell_sets: int = 128,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return pairs of similar document ids (``one`` < ``other``) with their exact Jaccard ``similarity``.

    Each distinct text is represented by its smallest id, which is paired with its exact duplicates and with the
    representative of every similar text. Many distinct but mutually similar texts produce a very large result;
    use ``find_near_duplicate_groups`` to deduplicate instead. See that function for shingling and edge cases.
    Self-pairs are excluded.
    """
    spark = docs.sparkSession
    rule = _JoinConfig.of(width, threshold, cell_sets, bucket_bytes)
    with scratch_folder(spark, "jaccard-join") as scratch_dir:
        sets, duplicate_links = _deduplicate_exact_texts(
            stored(_build_shingle_sets(docs, rule), f"{scratch_dir}/sets"), scratch_dir
        )
        candidate_cells = _build_candidate_cells(
            sets.withColumn("component", F.col("doc_id")), rule, scratch_dir
        )
        pairs = candidate_cells.mapInArrow(
            partial(_find_similar_pairs, rule), f"{LINKS_SCHEMA}, similarity double"
        )
        pairs = pairs.union(
            duplicate_links.select("first", "doc_id", F.lit(1.0))
        ).filter("one != other")
        return stored(pairs.distinct(), work_folder(spark, "similar-pairs"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    If several rows share that ``doc_id``, the one with the smallest text is kept. Rows with a null id are
    always kept.
    """
    representatives = find_near_duplicate_groups(docs, width, threshold).filter(
        "doc_id = component_id"
    )
    count_col = temp_column_name()
    row_col = temp_column_name()
    representatives = representatives.groupBy(F.col("doc_id").alias("key")).agg(
        F.count("*").alias(count_col)
    )
    joined = join_results(docs, F.col("doc_id"), representatives)
    unique_rows = joined.filter(
        F.col("doc_id").isNull() | (F.col(count_col) == 1)
    ).drop(count_col)
    if representatives.filter(F.col(count_col) > 1).isEmpty():
        return unique_rows
    ties_by_id = joined.filter(F.col(count_col) > 1).drop(count_col).groupBy("doc_id")
    return unique_rows.union(
        ties_by_id.agg(F.min_by(F.struct("*"), sanitized_text()).alias(row_col)).select(
            f"{row_col}.*"
        )
    )


@dataclass(frozen=True)
class _JoinConfig:
    width: int
    threshold: Fraction
    cell_sets: int
    bucket_bytes: int

    @classmethod
    def of(cls, width: int, threshold: float, *sizes: int) -> _JoinConfig:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        return cls(width, Fraction(threshold).limit_denominator(10_000), *sizes)


def _distinct_shingles(
    words: Words,
    symbols: np.ndarray,
    width: int,
    encode_windows: Callable[[np.ndarray, int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and codes of each text's distinct shingles. Short texts are padded with symbol 0."""
    counts = np.maximum(words.window_counts(width), words.counts > 0)
    starts = arrays.lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1], symbols.dtype)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = symbols
    codes = encode_windows(padded, width)[arrays.concat_ranges(starts[:-1], counts)]
    rows = arrays.segment_ids(counts)
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        codes[start:end].sort()
    is_distinct = arrays.run_start_mask(rows, codes)
    return rows[is_distinct], codes[is_distinct]


class _ShingleHashes:
    """Shingle hashes for one bucket of documents, used to compute corpus-wide document frequencies."""

    def __init__(self, width: int, docs: pa.Table):
        words = Words.split(Texts(docs["text"], lower_case=True))
        self.docs = docs
        self.rows, self.keys = _distinct_shingles(
            words, words.hashes(), width, arrays.window_hashes
        )
        self.weights = {"holders": np.ones(len(self.keys))}


def _build_shingle_sets(docs: DataFrame, rule: _JoinConfig) -> DataFrame:
    """Compute each shingle set's size, keeping text, ``digest`` and shared hashes only for sets that could match."""

    def build_set_columns(
        _: int, shingles: _ShingleHashes, totals: Mapping[str, np.ndarray]
    ) -> Columns:
        is_shared = totals["holders"] > 1
        sizes, shared_counts = (
            np.bincount(rows, minlength=len(shingles.docs))
            for rows in (shingles.rows, shingles.rows[is_shared])
        )
        min_sizes, max_sizes = candidate_size_bounds(
            sizes, shared_counts, rule.threshold
        )
        linkable = (min_sizes <= max_sizes) & shingles.docs[
            "doc_id"
        ].is_valid().to_numpy()
        shared = shingles.keys[is_shared & linkable[shingles.rows]]
        offsets = arrays.lengths_to_offsets(shared_counts * linkable)
        min_hashes = _core_min_hashes(
            shared,
            totals["holders"][is_shared & linkable[shingles.rows]],
            shared_counts[linkable],
        )
        return {
            "doc_id": shingles.docs["doc_id"],
            "n_shingles": sizes,
            "min_hashes": arrays.lists(
                min_hashes.ravel().view(np.int64),
                arrays.lengths_to_offsets(2 * linkable),
            ),
            "shared": arrays.lists(shared.view(np.int64), offsets),
            "text": pc.if_else(linkable, shingles.docs["text"], None),
        }

    buckets = Buckets.of_documents(docs, rule.bucket_bytes)
    sets = buckets.tally(
        partial(_ShingleHashes, rule.width),
        ["holders"],
        build_set_columns,
        _SETS_SCHEMA,
    )
    return sets.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _core_min_hashes(
    hashes: np.ndarray, holders: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute two MinHash values per set, ignoring unusually rare shingles that would separate it from its group."""
    starts = arrays.lengths_to_offsets(counts)[:-1]
    log_doc_freq = np.log2(holders)
    is_rare = log_doc_freq < np.repeat(
        np.add.reduceat(log_doc_freq, starts) / counts - 1, counts
    )
    masked_hashes = (
        np.where(is_rare, np.uint64(2**64 - 1), values)
        for values in (hashes, arrays.mix64(hashes))
    )
    return np.column_stack(
        [np.minimum.reduceat(values, starts) for values in masked_hashes]
    )


def _deduplicate_exact_texts(
    all_sets: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the linkable sets deduplicated by text, and a mapping from ``doc_id`` to its representative (``first``).

    To avoid skew, the join key is salted with ``lot``, using at most one salt value per shuffle partition.
    """
    salt = F.pmod(F.hash("doc_id"), choose_shuffle_partitions(all_sets.sparkSession))
    linkable = all_sets.filter(F.col("digest").isNotNull()).withColumn("lot", salt)
    payload_aggs = [
        F.any_value(name).alias(name)
        for name in ("n_shingles", "min_hashes", "shared", "text")
    ]
    sets = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.collect_set("lot").alias("lots"),
        *payload_aggs,
    )
    sets = stored(sets, f"{scratch_dir}/distinct")
    representatives = sets.selectExpr(
        "digest", "explode(lots) AS lot", "doc_id AS first"
    )
    return sets.drop("lots"), linkable.join(representatives, ["digest", "lot"]).select(
        "doc_id", "first"
    )


def _build_candidate_cells(
    sets: DataFrame, rule: _JoinConfig, scratch_dir: str
) -> DataFrame:
    """Build rows of ``texts`` and ``components`` so that any two similar sets in different components share a row."""
    sorted_sets = _sort_by_blocking_key(
        sets.withColumn("party", F.col("min_hashes")[0]), "text", "shared"
    )
    cells = stored(
        sorted_sets.mapInArrow(
            partial(_split_into_cells, rule.cell_sets), _CELLS_SCHEMA
        ),
        f"{scratch_dir}/cells",
    )
    # Blocks span partitions (``slice``), so cells split only by a partition boundary are merged again within a block.
    max_partition_weight = (
        cells.agg(F.max(F.col("offset") + _cell_weight())).first()[0] or 0
    )
    block_weight = _CELLS_PER_BLOCK * rule.cell_sets * _CELL_SHINGLES_PER_SET
    cells = cells.withColumn(
        "block",
        F.expr(f"(slice * {max_partition_weight}L + `offset`) div {block_weight}"),
    )
    cells = cells.withColumn("cell", F.xxhash64("block", "party", "component"))
    return _meetings(
        cells, stored(_build_index_and_probes(cells, rule), f"{scratch_dir}/entries")
    )


def _cell_weight() -> Column:
    """Return a cell's shingle count, counting each set as at least ``_CELL_SHINGLES_PER_SET``."""
    return F.expr(
        f"aggregate(sizes, 0L, (total, size) -> total + greatest(size, {_CELL_SHINGLES_PER_SET}))"
    )


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _sort_by_blocking_key(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Sort sets by blocking key, keeping components contiguous. Range partitioning spreads a hot key across tasks."""
    sort_keys = {
        "party": F.col("party"),
        "turn": F.xxhash64("party", "component"),
        "set_id": F.xxhash64("digest"),
    }
    sorted_sets = (
        sets.withColumns(sort_keys)
        .select(*sort_keys, "component", "n_shingles", *extra_cols)
        .orderBy(*sort_keys)
    )
    return sorted_sets.withColumn("slice", F.spark_partition_id())


def _split_into_cells(
    cell_sets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each blocking key's sets into bounded-size cells. ``component`` is null if a cell mixes components."""
    batch_offset = 0
    for sets in filter(len, batches):
        blocking_keys, components, sizes = (
            sets[name].to_numpy() for name in ("party", "component", "n_shingles")
        )
        _, lengths = arrays.runs(arrays.run_start_mask(blocking_keys, components))
        # Large components get dedicated cells.
        is_large = np.repeat(8 * lengths >= cell_sets, lengths)
        starts, lengths = arrays.runs(
            arrays.run_start_mask(blocking_keys, is_large, components * is_large)
        )
        weight_offsets = arrays.lengths_to_offsets(
            np.maximum(sizes, _CELL_SHINGLES_PER_SET)
        )
        run_starts = np.repeat(starts, lengths)
        cell_in_run = (weight_offsets[:-1] - weight_offsets[run_starts]) // (
            cell_sets * _CELL_SHINGLES_PER_SET
        )
        starts = np.flatnonzero(arrays.run_start_mask(run_starts, cell_in_run))
        is_mixed = np.minimum.reduceat(components, starts) < np.maximum.reduceat(
            components, starts
        )
        members = {
            list_name: arrays.lists(sets[name], np.append(starts, len(sets)))
            for name, list_name in _MEMBER_COLUMNS.items()
            if name in sets.column_names
        }
        location = {
            "slice": sets["slice"].take(starts),
            "offset": batch_offset + weight_offsets[starts],
            "party": blocking_keys[starts],
        }
        yield pa.record_batch(
            location
            | {"component": pa.array(components[starts], mask=is_mixed)}
            | members
        )
        batch_offset += weight_offsets[-1]


class _CellSignatures:
    """Signatures for one bucket of cells, with weights for counting posting list lengths and cells per key."""

    def __init__(self, threshold: Fraction, cells: pa.Table):
        sizes = cells["sizes"].combine_chunks()
        shared = cells["shared"].combine_chunks().flatten()
        self.cells = cells
        self.cell_of = sizes.value_parent_indices().to_numpy()
        self.sizes = sizes.flatten().to_numpy()
        shared_counts = shared.value_lengths().to_numpy().astype(np.int64)
        self.signatures = Signatures(
            shared.flatten().to_numpy().view(np.uint64),
            shared_counts,
            self.sizes,
            threshold,
        )
        self.keys = self.signatures.keys

    @property
    def weights(self) -> Mapping[str, np.ndarray]:
        is_first_in_cell = np.zeros(len(self.keys), bool)
        is_first_in_cell[
            arrays.factorize(
                self.keys + self.cell_of[self.signatures.rows].view(np.uint64)
            )[1]
        ] = True
        return {**self.signatures.weights, "cells": is_first_in_cell}


def _build_index_and_probes(cells: DataFrame, rule: _JoinConfig) -> DataFrame:
    """Build per-cell index and probe entries for each posting list, with the range of set sizes indexed or probed."""
    id_cols = ["block", "cell", "component"]

    def build_entries(
        _: int, bucket: _CellSignatures, totals: Mapping[str, np.ndarray]
    ) -> Columns:
        signatures = bucket.signatures
        in_multiple_cells = totals["cells"] > 1
        probe_indices, probed_lists = signatures.probes(
            totals["segments"], totals["deletions"]
        )
        is_indexed = signatures.indexed & in_multiple_cells
        index_rows = signatures.rows[is_indexed]
        probe_rows = signatures.rows[probe_indices[in_multiple_cells[probe_indices]]]
        set_entries = {
            "list": np.append(
                signatures.lists[is_indexed],
                probed_lists[in_multiple_cells[probe_indices]],
            ).view(np.int64),
            "row": bucket.cell_of[np.append(index_rows, probe_rows)],
            "probing": np.arange(len(index_rows) + len(probe_rows)) >= len(index_rows),
            "smallest": np.append(
                bucket.sizes[index_rows], signatures.smallest[probe_rows]
            ),
            "largest": np.append(
                bucket.sizes[index_rows], signatures.largest[probe_rows]
            ),
        }
        cell_entries = pa.table(set_entries).group_by(
            ["list", "row", "probing"], use_threads=False
        )
        cell_entries = cell_entries.aggregate([("smallest", "min"), ("largest", "max")])
        return {
            "list": cell_entries["list"],
            **{name: bucket.cells[name].take(cell_entries["row"]) for name in id_cols},
            "probing": cell_entries["probing"],
            "smallest": cell_entries["smallest_min"],
            "largest": cell_entries["largest_max"],
        }

    cell_bytes = F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda acc, size: acc + size * _SIGNATURE_BYTES
    )
    cell_rows = cells.select("slice", "offset", *id_cols, "sizes", "shared")
    entries = Buckets(
        cell_rows, ["slice", "offset"], cell_bytes, rule.bucket_bytes
    ).tally(
        partial(_CellSignatures, rule.threshold),
        ["segments", "deletions", "cells"],
        build_entries,
        _INDEX_ENTRIES_SCHEMA,
    )
    size_bounds = [
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    ]
    return entries.groupBy("list", *id_cols, "probing").agg(*size_bounds)


def _meetings(cells: DataFrame, entries: DataFrame) -> DataFrame:
    """For each pair of blocks, collect the sets of all cells whose probe matches could produce a new link.

    Cells that mix components are also included, under their own block. Each cell is shuffled once per
    matching block, regardless of how many cells it matches in that block.
    """
    index = entries.filter("NOT probing").selectExpr(
        "list",
        "component AS owner",
        "struct(block, cell) AS found",
        "smallest AS least",
        "largest AS most",
    )
    sizes_overlap = "least <= largest AND most >= smallest"
    # Aggregate each posting list to one entry per component, so a large component's cells are never paired together.
    component_postings = index.groupBy("list", "owner").agg(
        F.min("least").alias("least"), F.max("most").alias("most")
    )
    probes = join_aggregated(
        entries.filter("probing"), component_postings, "list", "inner"
    )
    join_key = F.struct("list", "owner").alias("entry")
    probes = (
        probes.filter(f"{sizes_overlap} AND (component = owner) IS NOT TRUE")
        .drop("least", "most")
        .select("*", join_key)
    )
    pairs = probes.join(index.select(join_key, "found", "least", "most"), "entry")

    assignments = pairs.filter(f"{sizes_overlap} AND cell != found.cell").selectExpr(
        "sort_array(array(block, found.block)) AS blocks",
        "explode(array(cell, found.cell)) AS cell",
    )
    assignments = assignments.union(
        cells.filter("component IS NULL").selectExpr("array(block, block)", "cell")
    ).distinct()
    collected_cells = F.collect_list(F.struct("texts", "components")).alias("met")
    block_pairs = assignments.join(cells, "cell").groupBy("blocks").agg(collected_cells)
    return block_pairs.select(
        *[F.flatten(f"met.{name}").alias(name) for name in ("texts", "components")]
    )


def _find_links_in_cells(
    rule: _JoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _find_links(
        rule,
        (
            cells.filter(cells["component"].is_null())
            for cells in _split_into_cells(rule.cell_sets, batches)
        ),
    )


def _find_links(
    rule: _JoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield component pairs that connect all similar ``texts`` within each row."""
    for batch in batches:
        rows = zip(batch["texts"], batch["components"], strict=True)
        links = [
            link
            for texts, components in rows
            for link in _find_spanning_links(texts.values, components.values, rule)
        ]
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def _find_spanning_links(
    texts: pa.Array, component_ids: pa.Array, rule: _JoinConfig
) -> Iterator[tuple[int, int]]:
    verifier = _PairVerifier(texts, rule)
    components = component_ids.to_numpy().copy()
    for row in np.flatnonzero(
        (verifier.candidates & (components != components[:, None])).any(axis=1)
    ):
        matches, _ = verifier.similar(
            row, verifier.candidates[row] & (components != components[row])
        )
        if matched_components := sorted(set(components[matches].tolist())):
            yield from ((components[row], other) for other in matched_components)
            components[np.isin(components, matched_components)] = components[row]


def _find_similar_pairs(
    rule: _JoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, members in zip(batch["texts"], batch["components"], strict=True):
            verifier = _PairVerifier(texts.values, rule)
            ids = members.values.to_numpy()
            matches, similarities = zip(
                *starmap(verifier.similar, enumerate(verifier.candidates)), strict=True
            )
            left_ids, right_ids = np.sort(
                [np.repeat(ids, list(map(len, matches))), ids[np.concatenate(matches)]],
                axis=0,
            )
            yield pa.record_batch(
                {
                    "one": left_ids,
                    "other": right_ids,
                    "similarity": np.concatenate(similarities),
                }
            )


class _PairVerifier:
    """Verifies ``candidates`` among up to two blocks of texts, using exact bitsets with one bit per shared shingle."""

    def __init__(self, texts: pa.Array, rule: _JoinConfig):
        words = Words.split(Texts(texts, lower_case=True))
        rows, codes = _distinct_shingles(
            words, words.numbered()[0] + 1, rule.width, arrays.window_codes
        )
        sizes, (shingle_ids, _) = np.bincount(rows), arrays.factorize(codes)
        is_shared = np.bincount(shingle_ids) > 1
        shared_rows = rows[is_shared[shingle_ids]]
        shared_ids = np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]]
        shared_counts = np.bincount(shared_rows, minlength=len(sizes))
        self.candidates = Signatures(
            arrays.mix64(shared_ids), shared_counts, sizes, rule.threshold
        ).candidates()
        self._sets = build_bit_matrix(
            shared_rows, shared_ids, len(sizes), is_shared.sum()
        )
        self._sizes = sizes
        self._threshold = rule.threshold

    def similar(
        self, row: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of the candidates that meet the threshold against ``row``."""
        candidates = np.flatnonzero(candidate_mask)
        intersection_sizes = np.bitwise_count(
            self._sets[candidates] & self._sets[row]
        ).sum(axis=1, dtype=np.int64)
        union_sizes = self._sizes[row] + self._sizes[candidates] - intersection_sizes
        is_match = (
            self._threshold.denominator * intersection_sizes
            >= self._threshold.numerator * union_sizes
        )
        return candidates[is_match], (intersection_sizes / union_sizes)[is_match]
