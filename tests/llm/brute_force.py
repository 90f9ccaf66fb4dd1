"""Brute-force reference implementations of the exact operators. Documents are (ID, text) pairs."""

from __future__ import annotations

import base64
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby

import tiktoken

from lakemart.llm.pretokenizer import SPLIT_PATTERN, resolve_vocabulary_path

Documents = Sequence[tuple[int | None, str | None]]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def sliding_windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def _sort_by_id(docs: Documents) -> Documents:
    return sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))


def contamination(
    docs: Documents, benchmark: Documents, width: int = 13
) -> Iterable[tuple]:
    """Yield each document's ID, word count, matched word count and sorted IDs of matching benchmark items."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        for ngram in (
            sliding_windows(tokenize(text), min(width, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            items_by_ngram[ngram] |= set() if item_id is None else {str(item_id)}
    lengths = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), ",".join(sorted(item_ids))


def base_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def without_repeated_bytes(docs: Documents, width: int = 50) -> Iterable[tuple]:
    """Yield each document's ID, byte count, removed byte count, removed span count and deduplicated bytes."""
    seen = set()
    for doc_id, group in groupby(_sort_by_id(docs), key=lambda doc: doc[0]):
        texts = [(text or "").encode() for _, text in group]
        for data in texts:
            removed_mask = bytearray(len(data))
            for start in range(len(data) - width + 1):
                if data[start : start + width] in seen:
                    removed_mask[start : start + width] = b"\1" * width
            kept_bytes = bytes(
                byte
                for byte, is_removed in zip(data, removed_mask, strict=True)
                if not is_removed
            )
            yield doc_id, len(data), sum(removed_mask), len(
                re.findall(b"\1+", removed_mask)
            ), kept_bytes
        seen.update(
            data[start : start + width]
            for data in texts
            for start in range(len(data) - width + 1)
        )


def without_repeated_words(docs: Documents, width: int = 20) -> Iterable[tuple]:
    """Yield each document's ID, word count, removed word count and deduplicated text."""
    seen = set()
    for doc_id, text in _sort_by_id(docs):
        words, removed = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, width)):
            if ngram in seen:
                removed.update(range(start, start + width))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def near_duplicate_groups(
    docs: Documents, width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> Iterable[tuple]:
    """Return each document's ID, its shingle count and the smallest ID in its near-duplicate group."""
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    labels = {doc_id: doc_id for doc_id, _ in docs}
    candidates = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(docs, shingle_sets)
        if shingles and doc_id is not None
    ]
    numerator, denominator = threshold.as_integer_ratio()
    for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2):
        overlap = (
            len(left_set & right_set) if labels[left_id] != labels[right_id] else 0
        )
        if denominator * overlap >= numerator * (
            len(left_set) + len(right_set) - overlap
        ):
            smaller, larger = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: smaller if label == larger else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id])
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def remove_common_lines(docs: Documents, min_docs: int = 10) -> Iterable[tuple]:
    """Yield each document's ID, line count, dropped line count and remaining text."""

    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    distinct_docs = {(doc_id, text or "") for doc_id, text in docs}
    doc_freq = Counter(
        key
        for _, text in distinct_docs
        for key in set(map(normalize, text.split("\n")))
        if key
    )
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if doc_freq[normalize(line)] < min_docs]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def tiktoken_encoding(ranks_file: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    with open(resolve_vocabulary_path(ranks_file), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        ranks_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
