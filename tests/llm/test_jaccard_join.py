"""Tests for near-duplicate grouping."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from lakemart.llm import jaccard_join
from lakemart.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from lakemart.llm.linkage import LINKS_SCHEMA, find_connected_components
from lakemart.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    WORDS,
    create_documents_df,
    apply_random_edits,
    prose,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [
        (5, "0.75", {}),
        (5, "0.75", {"cell_sets": 1, "bucket_bytes": 20_000}),
        (2, "0.6", {"cell_sets": 12}),
    ],
)
def test_groups_match_brute_force(spark, width, threshold, sizes):
    rng = random.Random(4)
    docs = generate_corpus_with_duplicates()
    original = prose(rng, 120)
    long_text = prose(rng, 20_000)
    variants = [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(60)]
    chain = [" ".join(WORDS[start : start + 60]) for start in range(500, 640, 7)]
    # The pair with 30 and 40 shingles is exactly at the 0.75 threshold; the pair with 29 and 39 is just below it.
    borderline = [
        " ".join(WORDS[start : start + size])
        for start, size in ((0, 34), (0, 44), (99, 33), (99, 43))
    ]
    extra_texts = [
        *variants,
        *chain,
        *borderline,
        "ONE  two\n",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    docs += zip(
        rng.sample(range(5000, 9000), len(extra_texts)), extra_texts, strict=True
    )
    docs += [docs[0], (None, original), (docs[1][0], chain[0])]
    groups = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, docs)),
        width,
        float(threshold),
        **sizes,
    )
    assert_same_rows(
        groups, brute_force.near_duplicate_groups(docs, width, Fraction(threshold))
    )


def test_pairs_cover_all_similar_texts_and_link_exact_duplicates_to_lowest_id(spark):
    rng = random.Random(5)
    original = prose(rng, 120)
    docs = sorted(generate_corpus_with_duplicates()) + [
        (n, apply_random_edits(rng, original, rng.randrange(9)))
        for n in range(5000, 5060)
    ]
    min_ids = {
        text: doc_id
        for doc_id, text in reversed(docs)
        if brute_force.get_shingles(text)
    }
    expected = [
        (min_ids[text], doc_id, 1.0)
        for doc_id, text in docs
        if min_ids.get(text, doc_id) != doc_id
    ]
    shingle_sets = sorted(
        (doc_id, brute_force.get_shingles(text)) for text, doc_id in min_ids.items()
    )
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (
            similarity := len(left_set & right_set) / len(left_set | right_set)
        ) >= 0.75:
            expected.append((left_id, right_id, similarity))
    assert_same_rows(
        similar_pairs(create_documents_df(spark, docs), cell_sets=10), expected
    )


def test_large_group_avoids_pairwise_cell_comparisons(spark, monkeypatch):
    rng = random.Random(6)
    counts = []
    get_cell_pairs = jaccard_join._meetings
    original = prose(rng, 150)

    def spy_on_cell_pairs(cells, entries):
        counts.extend([cells.count(), get_cell_pairs(cells, entries).count()])
        return get_cell_pairs(cells, entries)

    monkeypatch.setattr(jaccard_join, "_meetings", spy_on_cell_pairs)
    docs = create_documents_df(
        spark, [(doc_id, f"{original} {doc_id}") for doc_id in range(1500)]
    )
    assert_same_rows(
        find_near_duplicate_groups(docs, cell_sets=30)
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert counts[0] >= 50 and counts[1] == 0


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(random.Random(7), 100)
    rows = [
        (9, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (4, "b"),
        (4, "a"),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [rows[1], (4, "a"), (5, None), (6, None), (None, text)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_finds_connected_components_within_and_across_tasks(spark, links_per_task):
    nodes = random.Random(8).sample(range(-100, 100), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [pair for chain in chains for pair in pairwise(chain)] + [(500, 500)]
    components = find_connected_components(
        create_small_dataframe(spark, edges, LINKS_SCHEMA), links_per_task
    )
    assert_same_rows(
        components,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )
