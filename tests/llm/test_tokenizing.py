"""Tests comparing token counts and byte-level BPE against the tokenizers and tiktoken libraries."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemart.llm.arrays import from_binary_array
from lakemart.llm.byte_bpe import Vocabulary, decode, encode
from lakemart.llm.pretokenizer import (
    SPLIT_PATTERN,
    Pretokenizer,
    resolve_vocabulary_path,
)
from lakemart.llm.token_counts import TokenCounter, count_tokens
from lakemart.session import create_small_dataframe
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"'''   \n\t\r\x1c\x85\xa0　stmdSe1²٣é中🙂.-\0́",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def awkward_docs() -> list[tuple[int | None, str | None]]:
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(2000)
    ]
    texts += [
        "".join(rng.choices("abet", k=length))
        for length in (*range(1, 70), 255, 1024, 1025, 50_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endof",
        "text|>",
        " " * 5000,
        "=" * 999,
        prose(rng, 400_000),
    ]
    return [*enumerate(texts), (0, texts[0]), (None, "no id")]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join), max_size=5
    ),
    st.just(Pretokenizer()),
)
def test_pretokenizer_matches_split_pattern(texts, pretokenizer):
    pieces, offsets = pretokenizer.split(
        *from_binary_array(pa.array(texts, pa.string()))
    )
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_token_counts_match_tokenizers_library(spark, awkward_docs):
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in awkward_docs
    ]
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, awkward_docs))
    )
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="only byte-level BPE"):
        TokenCounter(resolve_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "ranks_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, awkward_docs, ranks_file):
    reference_tokenizer = tiktoken_encoding(ranks_file)
    vocabulary = Vocabulary(ranks_file)
    rows = decode(
        encode(
            with_conflicting_columns(create_documents_df(spark, awkward_docs)),
            vocabulary,
        ),
        vocabulary,
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text in awkward_docs]
    expected = [
        (doc_id, tuple(reference_tokenizer.encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    ]
    assert_same_rows(
        [(row.doc_id, tuple(row.token_ids), row.decoded) for row in rows], expected
    )


def test_unicode_character_classes_match_reference_libraries():
    characters = [
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    # A contraction is split off after a letter or a number, but not after any other character.
    texts = [
        "'s ".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    assert Vocabulary().encode(
        pa.array(texts)
    ).to_pylist() == tiktoken_encoding().encode_ordinary_batch(texts)
    encoded = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    ).encode_batch(texts, add_special_tokens=False)
    counts = TokenCounter(resolve_vocabulary_path("byte_bpe_50k.json")).count(
        pa.array(texts)
    )["n_tokens"]
    assert counts.tolist() == list(map(len, encoded))


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark):
    vocabulary = Vocabulary()
    empty_df = create_documents_df(spark, [])
    token_ids_df = create_small_dataframe(
        spark,
        enumerate([[64, 65], [], None, [64, 10**6], [-1], [None]]),
        "n int, token_ids array<int>",
    )
    assert_same_rows(
        decode(token_ids_df, vocabulary).drop("token_ids"),
        enumerate([b"ab", b"", b"", None, None, None]),
    )
    assert (
        decode(encode(empty_df, vocabulary), vocabulary).collect()
        == count_tokens(empty_df).collect()
        == []
    )
