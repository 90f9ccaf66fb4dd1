"""Tests for span deduplication at the byte level (suffix arrays) and word level (De Bruijn graph)."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakemart.llm import substring_dedup
from lakemart.llm.substring_dedup import remove_repeated_words
from lakemart.llm.suffix_dedup import remove_repeated_bytes
from lakemart.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    create_documents_df,
    prose,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column

SMALL_BUCKET_OPTIONS = {"bucket_bytes": 5000}


def _generate_two_letter_texts(separator: str) -> list[tuple[int, str]]:
    """Generate texts from a two-letter alphabet so nearly every window repeats, overlaps itself or branches."""
    rng = random.Random(2)
    return [
        (doc_id, separator.join(rng.choices("aaab", k=rng.randrange(70))))
        for doc_id in range(6000, 6080)
    ]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (50, {**SMALL_BUCKET_OPTIONS, "shard_bytes": 400, "hot_docs": 3}),
        (13, {**SMALL_BUCKET_OPTIONS, "shard_bytes": 400, "hot_docs": 20}),
        (1, {}),
    ],
)
def test_byte_dedup_matches_brute_force(spark, width, sizes):
    docs = generate_corpus_with_duplicates() + _generate_two_letter_texts("")
    null_id_text = prose(random.Random(5), 40)
    docs += [
        *docs[:3],
        (None, docs[4][1]),
        (None, null_id_text),
        (None, null_id_text),
        (docs[5][0], docs[6][1]),
        (-99, "\0" * 70),
    ]
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, docs)), width, **sizes
    )
    actual_df = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept"
    )
    assert_same_rows(actual_df, brute_force.without_repeated_bytes(docs, width))


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (20, {}),
        (20, {**SMALL_BUCKET_OPTIONS, "hot_count": 3}),
        (7, {**SMALL_BUCKET_OPTIONS, "hot_count": 30}),
        (2, {}),
    ],
)
def test_word_dedup_matches_brute_force(spark, width, sizes):
    docs = generate_corpus_with_duplicates() + _generate_two_letter_texts(" ")
    docs += [*docs[:3], (None, docs[4][1]), (7000, "solo " * (width + 1))]
    deduped_df = remove_repeated_words(
        with_conflicting_columns(create_documents_df(spark, docs)), width, **sizes
    )
    assert_same_rows(
        deduped_df.drop("spans"), brute_force.without_repeated_words(docs, width)
    )


@pytest.mark.parametrize(
    ("remove", "kept"),
    [(remove_repeated_bytes, b"\xc3\x9c \t"), (remove_repeated_words, "Ü")],
)
def test_duplicate_longer_than_bucket_is_matched_as_single_span(spark, remove, kept):
    long_text = prose(random.Random(3), 40_000) + " again" * 20_000
    deduped_df = remove(
        create_documents_df(spark, [(2, f"Ü {long_text}\t"), (1, long_text)]),
        bucket_bytes=100_000,
    )
    [duplicate_row] = deduped_df.filter("doc_id = 2").collect()
    assert ([tuple(span) for span in duplicate_row.spans], duplicate_row[-1]) == (
        [(3, 3 + len(long_text.encode()))],
        kept,
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_dedup_handles_empty_input_and_null_text(spark, remove):
    assert remove(create_documents_df(spark, [])).isEmpty()
    assert_same_rows(
        remove(create_documents_df(spark, [(None, None)])).select(
            "doc_id", "n_removed"
        ),
        [(None, 0)],
    )


def test_paths_start_at_branches_and_source_discontinuities(spark):
    linear_edges = [(1, 2, 10), (2, 3, 11), (3, 4, 12)]
    branch_edges = [(3, 9, 40), (9, 8, 41)]
    new_source_edges = [(4, 5, 70), (5, 6, 71)]
    edges_df = create_small_dataframe(
        spark,
        linear_edges + branch_edges + new_source_edges,
        "from_node long, to_node long, source long",
    )
    assert sorted(
        column(substring_dedup._find_path_starts(edges_df), "path_start")
    ) == [10, 12, 40, 70]


def test_span_with_digest_mismatch_is_not_removed():
    starts = np.array([0, 3])
    lengths = np.array([2, 2])
    digests = substring_dedup._digest_word_spans(
        pa.array("a b c d OTHER".split()), starts, lengths
    )
    candidate_spans = substring_dedup._CANDIDATE_SPAN_CODEC.pack(
        0, np.zeros(2, int), position=starts, words=lengths, digest=digests
    )
    result = substring_dedup._verify_and_remove(
        0, pa.table({"doc_id": [1], "text": ["a  b c d e"]}), pa.table(candidate_spans)
    )
    assert result["kept_text"].to_pylist() == [b"c d e"]
