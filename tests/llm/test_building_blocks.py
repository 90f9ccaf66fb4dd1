"""Test the executor-side array, suffix and signature routines against their definitions."""

from __future__ import annotations

import os
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm import arrays
from lakemart.llm.fm_index import FmIndex
from lakemart.llm.pigeonhole import Signatures
from lakemart.llm.suffix_array import common_prefix_lengths, suffix_array
from lakemart.llm.text import Texts, Words, blocks
from tests.llm.brute_force import sliding_windows, split_words

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
SYMBOLS = st.lists(st.integers(1, 3), max_size=120)
TEXTS = st.lists(
    st.none()
    | st.text("ab \n\té\0", max_size=12)
    | st.text("ab", min_size=7, max_size=70),
    max_size=8,
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.integers(0, 3) | st.integers(2**63, 2**63 + 2) | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_matches_numpy(keys):
    keys = np.array(keys, np.uint64)
    assert (
        arrays.stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([0, 1, 2**30]), max_size=60), st.integers(1, 7))
def test_window_codes_and_hashes_match_only_for_equal_windows(symbols, width):
    windows = sliding_windows(symbols, width)
    symbols = np.array(symbols, np.int64)
    for codes in (
        arrays.window_codes(symbols, width),
        arrays.window_hashes(arrays.mix64(symbols), width),
    ):
        assert (
            len(set(codes.tolist()))
            == len(set(windows))
            == len(set(zip(codes.tolist(), windows, strict=True)))
        )
    assert arrays.sliding_window_min(symbols, width).tolist() == list(map(min, windows))


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_spans_respect_text_boundaries_and_hash_by_content(texts):
    words = Words.split(Texts(pa.array(["not in the slice", *texts], pa.string())[1:]))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 50))
def test_blocks_preserve_all_texts_and_stay_near_target_size(texts, target_bytes):
    text_blocks = [
        block.to_pylist()
        for block in blocks(pa.array(texts, pa.string()), target_bytes)
    ]
    assert [text for block in text_blocks for text in block] == texts
    assert all(
        sum(len((text or "").encode()) for text in block[:-1]) < target_bytes
        for block in text_blocks
    )


@HYPOTHESIS_SETTINGS
@given(SYMBOLS, st.integers(1, 40))
def test_suffix_array_sorts_all_suffixes(symbols, repeats):
    symbols = (symbols * repeats)[:300]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("ab", min_size=12, max_size=30), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_common_prefixes_match_direct_comparison(docs, limit):
    text = b"".join(doc.encode() + b"\xff" for doc in docs * 2)
    data = np.frombuffer(text, np.uint8)
    sizes = np.array([len(doc) + 1 for doc in docs * 2])
    order = suffix_array(data)
    prefixes = [text[start : start + limit] for start in order]
    adjacent_pairs = zip(prefixes, [b"", *prefixes])
    expected = [
        -1 if 255 in prefix else len(os.path.commonprefix([prefix, prev]))
        for prefix, prev in adjacent_pairs
    ]
    assert (
        common_prefix_lengths(
            data, order, arrays.lengths_to_offsets(sizes)[:-1], sizes - limit, limit
        ).tolist()
        == expected
    )


@HYPOTHESIS_SETTINGS
@given(
    SYMBOLS,
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=5), min_size=1),
    st.integers(1, 20),
)
def test_fm_index_locates_every_occurrence(text, phrases, sample_rate):
    index = FmIndex(np.array(text, np.int64), 5, sample_rate)
    lengths = np.array(list(map(len, phrases)))
    match_ranges = index.search(
        np.concatenate(phrases), arrays.lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, first_row, row_count in zip(phrases, *match_ranges, strict=True):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]
        assert (
            sorted(index.locate(np.arange(first_row, first_row + row_count)))
            == expected
        )


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("size", [1, 4, 8, 30, 64, 130])
def test_signatures_find_all_similar_pairs_with_few_false_positives(threshold, size):
    rng, sets = random.Random(size), []
    for offset in range(0, 6000, 1000):
        for keep_prob in [1, 1, 0.97, 0.95, 0.9, 0.85, 0.8, 0.7, 0.5] * 2:
            sampled = {
                offset + element for element in range(size) if rng.random() < keep_prob
            } or {offset}
            sets.append(
                sampled
                | {
                    offset + rng.randrange(999)
                    for _ in range(size)
                    if rng.random() > keep_prob
                }
            )
    frequencies = np.bincount([element for members in sets for element in members])
    shared = [
        [element for element in members if frequencies[element] > 1] for members in sets
    ]
    shared_counts, sizes = (
        np.array(list(map(len, collection))) for collection in (shared, sets)
    )
    candidates = Signatures(
        arrays.mix64(np.concatenate(shared)), shared_counts, sizes, threshold
    ).candidates()

    false_positive_flags = []
    for i, j in combinations(range(len(sets)), 2):
        is_candidate = candidates[i, j] or candidates[j, i]
        overlap = len(sets[i] & sets[j])
        assert is_candidate or overlap < threshold * len(sets[i] | sets[j])
        false_positive_flags += [] if overlap else [is_candidate]
    assert np.mean(false_positive_flags) < 0.01 or threshold < 0.5
