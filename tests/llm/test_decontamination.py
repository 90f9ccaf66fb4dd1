"""Tests for benchmark contamination detection."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakemart.llm.decontamination import find_contamination
from lakemart.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    BENCHMARK_SCHEMA,
    create_documents_df,
    prose,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 900, "benchmark_block_bytes": 2500}]
)
def test_contamination_matches_brute_force_regardless_of_shard_and_block_size(
    spark, sizes
):
    rng, docs = random.Random(1), generate_corpus_with_duplicates()
    long_texts = [text for _, text in docs if text and len(text) > 400]
    items = [
        (item_id, text[50 : rng.randrange(60, 400)].upper())
        for item_id, text in enumerate(long_texts[:30])
    ]
    items += [
        items[0],
        (2, "tick tock"),
        (100, items[1][1]),
        (101, "ONE!"),
        (None, "la la"),
        (102, None),
        (103, "?!"),
    ]
    docs += [
        docs[3],
        (None, items[4][1]),
        (7000, f"{prose(rng, 60_000)} {items[5][1]} {items[6][1]}"),
    ]

    benchmark = create_small_dataframe(spark, items, BENCHMARK_SCHEMA)
    result = find_contamination(
        with_conflicting_columns(create_documents_df(spark, docs)), benchmark, **sizes
    )
    rows = result.select(
        "doc_id", "n_words", "n_hit", F.array_join("items", ","), "spans", "key"
    ).collect()
    assert_same_rows([row[:4] for row in rows], brute_force.contamination(docs, items))
    assert all(
        prev.end_word < span.first_word
        for row in rows
        for prev, span in zip(row.spans, row.spans[1:])
    )
    assert {row.key for row in rows} == {"extra"}


def test_merges_spans_and_removes_only_matched_passages(spark):
    benchmark = create_small_dataframe(
        spark, [(1, "é b c d"), (2, "x y")], BENCHMARK_SCHEMA
    )
    texts = [
        "Ünd é, B c-d! und x\ny é b c.",
        "ends in x",
        "y begins",
        "x y" + " w" * 38,
        "x y" + " w" * 39,
        None,
    ]
    rows = (
        find_contamination(
            create_documents_df(spark, enumerate(texts)), benchmark, window=3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(span) for span in rows[0].spans] == [(5, 14, 1, 5), (20, 30, 6, 11)]
    assert (rows[0].clean_text, rows[0]["items"]) == ("Ünd ! und .", ["1", "2"])
    assert [row.contaminated for row in rows] == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert (rows[1].clean_text, rows[5].clean_text) == ("ends in x", "")


def test_empty_inputs_produce_no_matches(spark):
    docs = create_documents_df(spark, [(1, "some words")])
    benchmark = create_small_dataframe(spark, [(1, "words")], BENCHMARK_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert_same_rows(
        find_contamination(docs, benchmark.limit(0)).select("n_words", "n_hit"),
        [(2, 0)],
    )
