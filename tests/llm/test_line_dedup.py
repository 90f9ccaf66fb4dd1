"""Tests for common line removal and the line index's persisted runs."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest

from lakemart.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    create_documents_df,
    prose,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column


@pytest.mark.parametrize(("batches", "fanout"), [(1, 2), (5, 2)])
def test_drop_common_lines_matches_brute_force_regardless_of_batching(
    spark, batches, fanout
):
    texts = ["Ten Times\n\nÉ A", " ten TIMES\r\n\né A"] * 5
    texts += ["nine times\nnine times"] * 9 + ["CAFÉ", "cafÉ\t"] * 5
    texts += [prose(random.Random(8), 100_000) + "\nten times\n"]
    docs = generate_corpus_with_duplicates() + list(enumerate(texts, 6000))
    docs += [
        (6010, texts[10]),
        (None, "ten times"),
        (None, "ten times"),
        (None, None),
        (6000, "another\nten times"),
    ]
    result = drop_common_lines(
        with_conflicting_columns(create_documents_df(spark, docs)),
        batches=batches,
        fanout=fanout,
    )
    expected = [(*row, "extra") for row in brute_force.remove_common_lines(docs)]
    assert_same_rows(
        result.select("doc_id", "n_lines", "n_dropped", "kept_text", "key"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(create_documents_df(spark, [])).isEmpty()


def test_index_preserves_counts_across_restarts_replays_and_compactions(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "it's runs")
    probe_df = create_documents_df(spark, [(0, "footer\nline 1")])
    Path(path, "run_0_9_level3_buckets4_abc").mkdir(parents=True)
    levels, kept_texts = [], []
    for batch_id in (0, 1, 1, 2, 3):
        with LineIndex(spark, path, min_docs=3, fanout=2) as index:
            index.add(
                create_documents_df(spark, [(batch_id, f"Footer\nline {batch_id}")]),
                batch_id,
            )
            levels.append([run.level for run in index.runs()])
            kept_texts += column(index.drop_common_lines(probe_df), "kept_text")
            index.drop_common_lines(probe_df).explain()
    assert levels == [[0], [1], [1], [1, 0], [2]]
    assert kept_texts == ["footer\nline 1"] * 3 + ["line 1"] * 2

    [last_batch_path] = Path(path).glob("run_3_3_*")
    assert column(spark.read.parquet(str(last_batch_path)), "n_docs") == [1]
    plans = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plans) and not re.search(
        "Python|Arrow|Pandas", plans
    )
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run_")
    ]
