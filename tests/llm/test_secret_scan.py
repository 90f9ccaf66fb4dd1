"""Tests for the secret scanner. All credentials are synthetic and grant no access."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from lakemart.llm.secret_scan import (
    SecretScanner,
    dictionary_coverage,
    find_candidates,
    find_frequent_words,
    train_secret_scanner,
)
from lakemart.session import create_small_dataframe
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def _key(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(24, 40))
    )


def _generate_labeled_findings(seed: int, num_rounds: int) -> list[tuple]:
    """Generate labeled findings where each false positive differs from a true secret in only one feature type."""
    rng, rows = random.Random(seed), []
    for _ in range(num_rounds):
        words = "".join(rng.choices(WORDS[300:], k=7))[:30]
        suffix = f" {prose(rng, 3)}"
        letters = "".join(rng.choices(string.ascii_lowercase + "éßñ", k=30))
        prefix = f"{prose(rng, 3)} {rng.choice(['token', 'password'])} = "
        rows += [
            (_key(rng), prefix, suffix, "web", True),
            (letters, prefix, suffix, "app/settings.py", True),
        ]
        rows += [
            (_key(rng) * 9, prefix, suffix, "web", False),
            ("0" * 30, prefix, suffix, "web", False),
            (words, prefix, suffix, "app/settings.py", False),
            (_key(rng), prefix, suffix, "tests/fixture.py", False),
            (_key(rng), f"{prose(rng, 3)} checksum = ", suffix, "web", False),
        ]
    return rows


@pytest.fixture(scope="module")
def scanner(spark):
    findings = [
        *_generate_labeled_findings(0, 200),
        *_generate_labeled_findings(0, 1),
        (None, None, None, None, False),
        ("unreviewed", "", "", "", None),
    ]
    return train_secret_scanner(
        create_small_dataframe(spark, findings, FINDING_SCHEMA),
        frozenset(WORDS),
        max_findings=1200,
    )


def test_forest_separates_held_out_secrets_from_false_positives(spark, scanner):
    scored_df = scanner.score(
        create_small_dataframe(spark, _generate_labeled_findings(1, 60), FINDING_SCHEMA)
    )
    flagged_rates = dict(
        scored_df.groupBy("is_secret")
        .agg(F.avg((F.col("probability") >= 0.5).cast("int")))
        .collect()
    )
    assert flagged_rates[True] >= 0.95 and flagged_rates[False] <= 0.03


def test_redacts_only_true_secrets_across_edge_case_rows(spark, scanner):
    rng = random.Random(14)
    key = _key(rng)
    checksum_text = f"🙂 checksum = {_key(rng)}"
    long_text = prose(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f'{checksum_text} token = "{key}" and password = {key}',
        f"{long_text} token = {key}",
    ]
    rows = [
        *enumerate(texts),
        (11, texts[11]),
        (None, texts[11]),
        (99, texts[11], None, None),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = [
        (doc_id, (text or "").count(key), (text or "").replace(key, "[SECRET]"))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        scanner.scan(docs_df).select("doc_id", F.size("secrets"), "redacted_text"),
        expected,
    )
    assert scanner.scan(docs_df.limit(0)).collect() == []


def test_candidates_are_assigned_values_and_long_tokens(spark):
    text = (
        f"é pin=1234 pass: 'hunter2!x' see {'aB3' * 7}== or {'aB3' * 6} key={'c' * 25}"
    )
    candidates = find_candidates(
        create_documents_df(spark, [(1, text), (2, None)])
    ).collect()
    assert [row.value for row in candidates] == [
        "hunter2!x",
        "aB3" * 7 + "==",
        "c" * 25,
    ]
    assert all(
        text[row.start : row.end] == row.value
        and row.before + row.value + row.after in text
        for row in candidates
    )


def test_extracts_full_private_key_blocks_and_url_credentials(spark):
    def make_pem_block(key_type: str, newline: str) -> str:
        return newline.join(
            [
                f"-----BEGIN {key_type}-----",
                "Proc-Type: 4",
                "aB3/" * 16,
                "Zz==",
                f"-----END {key_type}-----",
            ]
        )

    key = make_pem_block("RSA PRIVATE KEY", "\n")
    escaped_key = make_pem_block("PRIVATE KEY", "\\n")
    expected = {
        f"é\n{key}\n{key}": [key, key],
        f'{{"private_key": "{escaped_key}"}}': [escaped_key],
        key[:-20]: ["aB3/" * 16],
        'url = "postgresql+pg://me:p@ss@db/shop"': ["p@ss"],
        "redis://:é1@cache and https://example.org:443/a?token=abcd1234": [
            "é1",
            "abcd1234",
        ],
        "see https://example.org/a or write to me@example.org": [],
    }
    candidates = find_candidates(
        create_documents_df(spark, enumerate(expected))
    ).collect()
    for doc_id, (text, values) in enumerate(expected.items()):
        rows = [row for row in candidates if row.doc_id == doc_id]
        assert [row.value for row in rows] == values
        assert [text.encode()[slice(*row.byte_span)].decode() for row in rows] == values


def test_redacts_all_secrets_in_long_document(spark):
    docs_df = create_documents_df(
        spark, [(1, f"é token = {_key(random.Random(17))}\n" * 50_000)]
    )
    [row] = (
        SecretScanner(None, frozenset())
        .scan(docs_df, mask="*")
        .select("n_candidates", "redacted_text")
        .collect()
    )
    assert row == (50_000, "é token = *\n" * 50_000)


def test_redacts_all_candidates_when_trained_without_both_classes(spark):
    untrained_scanner = train_secret_scanner(
        create_small_dataframe(spark, [], FINDING_SCHEMA), frozenset()
    )
    assert_same_rows(
        untrained_scanner.scan(create_documents_df(spark, [(1, "a" * 20)])).select(
            "redacted_text"
        ),
        [("[SECRET]",)],
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs_df = create_documents_df(
        spark, [(1, "Your key, your KEY: no here"), (2, "zoo your no no"), (3, None)]
    )
    dictionary = find_frequent_words(docs_df, size=3)
    assert dictionary == {"your", "key", "here"}
    assert dictionary_coverage("YourApiKey_here1", dictionary) == 11 / 16
    assert find_frequent_words(docs_df.limit(0)) == frozenset()
