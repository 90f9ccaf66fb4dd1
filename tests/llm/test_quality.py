"""Tests for the quality rules, robust covariance estimation and the quality classifier."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm import queries
from lakemart.llm.corpus import read_table
from lakemart.llm.quality_classifier import dual_coordinate_descent, train_quality_model
from lakemart.llm.quality_rules import drop_low_quality, evaluate_quality
from lakemart.llm.robust_covariance import (
    chi_squared_quantile,
    concentrate,
    estimate_robust_covariance,
)
from lakemart.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column

LABEL_SCHEMA = "doc_id long, label int"


def _generate_corrupted_text(chance: random.Random, words: int) -> str:
    """Generate low-quality text using one of four synthetic corruptions, chosen at random."""
    text = prose(chance, words)
    numeric_text = " ".join(str(chance.randrange(10**5)) for _ in range(words))
    return chance.choice(
        [
            text.replace(" ", "### "),
            text.replace(" ", " | "),
            text.upper(),
            numeric_text,
        ]
    )


def test_statistics_and_base_rules_match_brute_force(spark):
    rng = random.Random(10)
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "a\n a\na\n \n \na\r\n#<é>",
        prose(rng, 150_000),
    ]
    docs = [
        *generate_corpus_with_duplicates(),
        *enumerate(texts, 6000),
        (6000, texts[0]),
        (None, texts[1]),
    ]
    statistics = [(doc_id, *brute_force.base_statistics(text)) for doc_id, text in docs]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in statistics]
    quality_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, docs))
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(quality_df.select(*columns), expected)
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(11)
    uppercase_texts = [prose(rng, 150).upper() for _ in range(41)]
    clean = [
        (prose(rng, rng.randrange(60, 600)), lang, "web")
        for lang in ["en"] * 200 + [None] * 40
    ]
    clean += (
        [(text, "en", "telegrams") for text in uppercase_texts[1:]]
        + [(prose(rng, 90), "rare", None)]
        + clean[:1]
    )
    corrupted = [
        (_generate_corrupted_text(rng, 150), "en", "web") for _ in range(40)
    ] + [(uppercase_texts[0], "en", "web")] * 150
    corrupted += [
        (prose(rng, 90).replace(" ", "$$$ "), lang, "tiny")
        for lang in ("en", "rare", None)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean + corrupted)]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *rows,
                rows[0],
                (None, *clean[1]),
                (None, *corrupted[0]),
                (0, *corrupted[1]),
            ],
        )
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang", "source"),
        [*rows[: len(clean)], rows[0], (None, *clean[1])],
    )


def test_small_corpus_falls_back_to_base_rules(spark):
    docs_df = create_documents_df(
        spark, [(1, prose(random.Random(12), 80).upper()), (2, None)]
    )
    assert_same_rows(
        evaluate_quality(docs_df).select("doc_id", "distance", "kept"),
        [(1, None, True), (2, None, False)],
    )
    assert evaluate_quality(docs_df.limit(0)).collect() == []


def test_robust_covariance_tolerates_20_percent_outliers_in_multi_block_stratum(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 240, 0], [240, 225, 0], [0, 0, 100]])
    inliers = rng.multivariate_normal([5, -5, 0], covariance, 8000)
    outliers = rng.normal([90, -90, 0], 9, (2000, 3))
    points = [(1, point) for point in np.vstack([inliers, outliers]).tolist()]
    vectors_df = create_small_dataframe(
        spark, [*points, (2, [0, 0, 0])], "stratum long, vector array<double>"
    )
    [estimate] = estimate_robust_covariance(vectors_df, 3, block_rows=500).collect()
    whitening = np.reshape(estimate.whitening, (3, 3))
    assert np.allclose(estimate.center, [5, -5, 0], atol=1)
    variances = np.linalg.eigvalsh(whitening @ covariance @ whitening.T)
    assert 0.6 < variances.min() < variances.max() < 1.2 * variances.min()
    assert chi_squared_quantile(0.975, 7) == pytest.approx(16.013, rel=0.01)


def test_concentration_finds_minimum_covariance_determinant_subset():
    points = np.random.default_rng(1).standard_cauchy((12, 2)) * 1000
    best_subset = min(
        combinations(range(12), 9),
        key=lambda subset: np.linalg.det(np.cov(points[list(subset)].T)),
    )
    results = [
        concentrate(points, 0.75, np.array(initial_subset))
        for initial_subset in combinations(range(12), 3)
    ]
    assert tuple(min(results, key=lambda result: result[0])[1]) == best_subset


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(80, 3))
    labels = (points @ [1, -2, 0] + rng.normal(size=80) > 0.5).astype(int)
    rows = [(np.arange(3), point) for point in points]
    fitted_weights = dual_coordinate_descent(
        rows, labels, cost=1.0, tolerance=1e-4, passes=2000
    )[[0, 1, 2, -1]]

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + np.maximum(
                1 - (2 * labels - 1) * (points @ weights[:3] + weights[3]), 0
            ).sum()
        )

    assert all(
        objective(fitted_weights) < objective(fitted_weights + perturbation) + 1e-3
        for perturbation in rng.normal(0, 0.03, (500, 4))
    )


@pytest.mark.parametrize(
    "bounds", [{}, {"max_sample_rows": 150, "max_sample_features": 25_000}]
)
def test_classifier_separates_held_out_corrupted_text_from_prose(spark, bounds):
    rng = random.Random(13)
    labels = [int(rng.random() < 0.7) for _ in range(500)]
    rows = list(
        enumerate(
            (prose if is_clean else _generate_corrupted_text)(
                rng, rng.randrange(30, 200)
            )
            for is_clean in labels
        )
    )
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(rng, 200_000)], 1000),
        rows[0],
        (None, "no id"),
    ]
    train_labels = [
        *enumerate(labels[:300]),
        (0, labels[0]),
        (1, 1 - labels[1]),
        (2, None),
        (None, 1),
        (3, 7),
        (9999, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + edge_case_rows)
    )
    scored_rows = (
        train_quality_model(
            docs_df, create_small_dataframe(spark, train_labels, LABEL_SCHEMA), **bounds
        )
        .score(docs_df)
        .collect()
    )
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        np.mean(
            [(scores[doc_id] >= 0.3) == labels[doc_id] for doc_id in range(300, 500)]
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_scores_fall_back_to_base_rate_without_both_classes(spark, labels, expected):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    model = train_quality_model(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert column(model.score(docs_df), "score") == pytest.approx(
        [expected] * 2, abs=0.02
    )
    assert model.score(docs_df.limit(0)).collect() == []


def test_per_class_recall_on_held_out_sample_documents(spark, small_data):
    scored_df = queries.quality_scores(spark, small_data).join(
        read_table(spark, small_data, "labels"), "doc_id"
    )
    recall_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias(
        "right"
    )
    recalls = column(
        scored_df.filter("held_out").groupBy("quality").agg(recall_expr), "right"
    )
    assert len(recalls) == 2 and min(recalls) >= 0.85
