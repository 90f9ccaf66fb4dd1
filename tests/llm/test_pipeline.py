"""Test the corpus pipeline and check the queries against their SQL definitions."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from lakemart.llm import queries
from lakemart.llm.buckets import Buckets
from lakemart.llm.text import Texts, Words
from lakemart.session import shared_folder, create_small_dataframe
from lakemart.storage.files import Folder
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    export,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql_definition

QUERIES_WITH_SQL_DEFINITIONS = [
    queries.benchmark_overlap,
    queries.near_duplicates,
    queries.repeated_words,
    queries.common_lines,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, small_data, query):
    result = query(spark, small_data)
    expected = run_sql_definition(small_data, query.__name__)
    assert result.columns == list(expected[0].asDict())
    assert_same_rows(result, expected)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [prose(rng, 120) for _ in range(60)]
    footer = prose(rng, 100)
    question = prose(rng, 20)
    low_overlap_text = f"{prose(rng, 900)} {question}"
    rows = [
        (doc_id, f"{text}\n{footer}" if doc_id < 10 else text)
        for doc_id, text in enumerate(clean_texts)
    ]
    # Document 100 becomes a near duplicate of document 0 only after document 0's footer is removed.
    rows += [
        (100, apply_random_edits(rng, clean_texts[0], 1)),
        (101, clean_texts[20]),
        rows[21],
        (None, clean_texts[22]),
    ]
    rows += [(102, f"{prose(rng, 100)} {question}"), (103, low_overlap_text)]
    rows += [(-1, clean_texts[30].upper()), (-2, "too short"), (-3, None, None, None)]
    benchmark = create_small_dataframe(spark, [(1, question)], BENCHMARK_SCHEMA)
    data_dir = export(
        tmp_path,
        documents=with_conflicting_columns(create_documents_df(spark, rows)),
        benchmark=benchmark,
    )

    result = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = brute_force.tiktoken_encoding()
    expected = [
        *enumerate(clean_texts),
        (None, clean_texts[22]),
        (103, low_overlap_text),
    ]
    assert_same_rows(
        [(row.doc_id, tokenizer.decode(row.token_ids)) for row in result], expected
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)
    remaining_prefixes = {
        name.rpartition("-")[0]
        for name in Folder(spark, shared_folder(spark)).names_in("lakemart")
    }
    assert (
        "byte_bpe" in remaining_prefixes and "corpus-stages" not in remaining_prefixes
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    data_dir = export(
        tmp_path,
        benchmark=create_small_dataframe(
            spark, [(1, "two"), (None, None)], BENCHMARK_SCHEMA
        ),
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(random.Random(16), 30_000)]),
        (0, None),
        (None, None, None, None),
    ]
    docs = create_documents_df(spark, rows)
    result = stage(spark, with_conflicting_columns(docs), data_dir)
    expected_dropped = {
        "quality_rules": len(rows) - 1,
        "jaccard_join": 1,
        "decontamination": 1,
    }.get(name, 0)
    assert len(output_rows := result.collect()) == len(rows) - expected_dropped
    if name != "byte_bpe":
        assert result.dtypes == docs.dtypes and set(output_rows) <= set(docs.collect())
    assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_per_key_totals_are_correct_after_task_retries(spark):
    class FlakyWordCounter:
        def __init__(self, rows):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            self.words = Words.split(Texts(rows["text"]))
            self.keys, self.weights = self.words.hashes(), {
                "uses": self.words.starts >= 0
            }

    def get_word_totals(_, counter, totals):
        return {"word": counter.words.strings(), "uses": totals["uses"]}

    docs = create_documents_df(
        spark, [(doc_id, f"all own{doc_id} pair{doc_id // 2}") for doc_id in range(200)]
    )
    result = Buckets.of_documents(docs, 500).tally(
        FlakyWordCounter, ["uses"], get_word_totals, "word string, uses int"
    )
    expected = [
        row
        for doc_id in range(200)
        for row in (("all", 200), (f"own{doc_id}", 1), (f"pair{doc_id // 2}", 2))
    ]
    assert_same_rows(result, expected)
