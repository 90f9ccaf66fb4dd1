"""Detect credentials in text using high-recall regexes and a random forest that filters out false positives."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm import arrays
from lakemart.llm.corpus import (
    BLOCK_BYTES,
    Columns,
    limit_arrow_batches,
    sample_by_hash,
    row_key,
    replace_spans,
    sanitized_text,
    with_batch_columns,
    join_results,
    with_text_columns,
)
from lakemart.llm.text import Texts, Words, blocks
from lakemart.session import cached, checkpoint

# A candidate is a full ASCII-armoured private key, a URL password, an assigned value of at least 8 characters, or a
# standalone token of at least 20. URLs are excluded from assigned values so that their parts are scored separately.
PRIVATE_KEY_PATTERN = re.compile(
    r"(-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]|-(?!----))*+-----END \2-----)"
)
URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]*+:([^\s/?#]+)@")
ASSIGNED_VALUE_PATTERN = re.compile(
    r"""[=:](?!(?<=:)(?:/|\d{1,5})/)[ \t]{0,3}["']?(?![\w+]{1,24}://)([^\s"'=:,;()<>][^\s"',;()<>]{7,})"""
)
LONG_TOKEN_PATTERN = re.compile(
    r"(?<![A-Za-z0-9_+/-])([A-Za-z0-9_+/-]{20,}(?:\.[A-Za-z0-9_+/-]{8,})*={0,2})"
)
CONTEXT_CHARS = 48
# Length bounds for the dictionary words that count towards coverage.
SHORTEST_WORD, LONGEST_WORD = 3, 16
_NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Character classes: lowercase, uppercase and digits. Everything else falls into a fourth class.
_CHARACTER_SETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_BYTE_CLASSES = np.array(
    [
        next(
            (i for i, charset in enumerate(_CHARACTER_SETS) if chr(byte) in charset), 3
        )
        for byte in range(256)
    ]
)
_CANDIDATES_TYPE = (
    "array<struct<start: long, end: long, byte_span: struct<start: long, end: long>, "
    "value: string, before: string, after: string>>"
)
_SHAPE_FEATURES = 19
_HASHED_FEATURES = {"path_words": 64, "neighbours": 256}


def find_frequent_words(docs: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Return the ``size`` most frequent lowercased words for use as a dictionary, breaking ties alphabetically."""

    def count_block_words(block: pa.Array) -> pa.Table:
        words = Words.split(Texts(block, lower_case=True), _NOT_LETTERS)
        lengths = words.ends - words.starts
        valid_words = words.strings().filter(
            (lengths >= SHORTEST_WORD) & (lengths <= LONGEST_WORD)
        )
        return pa.Table.from_struct_array(pc.value_counts(valid_words))

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tables in batched(
            (
                count_block_words(block)
                for batch in batches
                for block in blocks(batch[0], BLOCK_BYTES)
            ),
            32,
        ):
            totals = (
                pa.concat_tables(tables)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            yield from pa.table(
                {"word": totals["values"].cast(pa.string()), "n": totals["counts_sum"]}
            ).to_batches()

    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition_words, "word string, n long"
    )
    word_counts = checkpoint(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Derive the cutoff from the small frequency histogram so that tasks do not send words that fall below it.
    histogram = (
        word_counts.groupBy("n").count().orderBy(F.desc("n")).limit(size).collect()
    )
    cumulative_counts = zip(
        histogram, accumulate(n_words for _, n_words in histogram), strict=True
    )
    frequent_words = word_counts.filter(
        F.col("n")
        >= next((row["n"] for row, n_words in cumulative_counts if n_words >= size), 0)
    )
    return frozenset(
        row["word"]
        for row in frequent_words.orderBy(F.desc("n"), "word").limit(size).collect()
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate secret in ``text``, keeping the other input columns unless their names collide.

    Adds the half-open character offsets ``start`` and ``end``, the equivalent UTF-8 offsets as ``byte_span``, the
    matched ``value``, and the context ``before`` and ``after`` it. Candidates never overlap: private keys and URL
    passwords take precedence, then the earliest match, then the longest. Null or empty texts produce no rows, and
    long texts are scanned without truncation.
    """

    def extract_candidates(block: pa.Array) -> Columns:
        return {
            "text": pa.array(
                [list(_iter_candidates(text)) for text in block.to_pylist()]
            )
        }

    candidates = with_text_columns(
        docs, extract_candidates, f"text {_CANDIDATES_TYPE}"
    ).withColumn("text", F.explode("text"))
    return candidates.withColumns(
        {name: F.col("text")[name] for name in candidates.schema["text"].dataType.names}
    ).drop("text")


def _iter_candidates(text: str) -> Iterator[dict]:
    prev_end = byte_end = 0
    for start, end in _iter_match_spans(
        text,
        0,
        len(text),
        [PRIVATE_KEY_PATTERN, URL_PASSWORD_PATTERN],
        [ASSIGNED_VALUE_PATTERN, LONG_TOKEN_PATTERN],
    ):
        byte_start = byte_end + len(text[prev_end:start].encode())
        prev_end = end
        byte_end = byte_start + len(text[start:end].encode())
        yield {
            "start": start,
            "end": end,
            "byte_span": {"start": byte_start, "end": byte_end},
            "value": text[start:end],
            "before": text[max(start - CONTEXT_CHARS, 0) : start],
            "after": text[end : end + CONTEXT_CHARS],
        }


def _iter_match_spans(
    text: str, pos: int, end_pos: int, *pattern_tiers: list[re.Pattern]
) -> Iterator[tuple[int, int]]:
    """Yield disjoint match spans from ``pos`` to ``end_pos`` in order. Each tier searches the gaps left by earlier ones."""
    if not pattern_tiers:
        return
    spans = (
        match.span(1)
        for pattern in pattern_tiers[0]
        for match in pattern.finditer(text, pos, end_pos)
    )
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= pos:
            yield from _iter_match_spans(text, pos, start, *pattern_tiers[1:])
            yield start, end
            pos = end
    yield from _iter_match_spans(text, pos, end_pos, *pattern_tiers[1:])


@dataclass(frozen=True)
class SecretScanner:
    """Secret classifier that pairs a trained random forest with the dictionary used for its coverage feature."""

    forest: PipelineModel | None
    dictionary: frozenset[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each finding (``value``, ``before``, ``after``, ``path``) is a real secret."""
        if self.forest is None:
            return findings.withColumn("probability", F.lit(1.0))
        scored = self.forest.transform(
            _build_features(findings.drop("probability"), self.dictionary)
        )
        return scored.select(
            "finding.*", vector_to_array(F.col("probability"))[1].alias("probability")
        )

    def scan(
        self,
        docs: DataFrame,
        path_col: str = "source",
        threshold: float = 0.5,
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Add ``n_candidates``, the detected ``secrets`` (``start``, ``end``, ``probability``) and ``redacted_text``.

        ``path_col`` names the column holding each text's source path. Candidates with a probability of at least
        ``threshold`` are classified as secrets and replaced with ``mask``. Null texts and paths are treated as empty.
        Duplicate rows and rows without a ``doc_id`` each get their own result. Empty input produces empty output.
        Input columns with the same names as the result columns are overwritten.
        """
        join_key = row_key(sanitized_text(), path_col)
        candidates = find_candidates(
            docs.select(join_key.alias("key"), F.col(path_col).alias("path"), "text")
        ).distinct()

        def collect_secrets(value: Column) -> Column:
            return F.sort_array(
                F.collect_list(F.when(F.col("probability") >= threshold, value))
            )

        # Store the byte spans in ``redacted_text`` for now, since a temporary column could collide with an input column.
        scored = self.score(candidates)
        results_by_key = scored.groupBy("key").agg(
            F.count("*").alias("n_candidates"),
            collect_secrets(F.struct("start", "end", "probability")).alias("secrets"),
            collect_secrets(F.col("byte_span")).alias("redacted_text"),
        )
        result_columns = {
            "n_candidates": F.coalesce("n_candidates", F.lit(0)),
            "secrets": F.coalesce("secrets", F.array()),
            "redacted_text": replace_spans(
                F.coalesce("redacted_text", F.array()), mask
            ),
        }
        return join_results(docs, join_key, results_by_key).withColumns(result_columns)


def train_secret_scanner(
    findings: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 12,
) -> SecretScanner:
    """Train a random forest on labelled ``findings``: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Features are the value's length, its character-class transition frequencies, the fraction of it covered by
    ``dictionary`` words, and hashed tokens from the path and surrounding context. Training uses at most
    ``max_findings`` distinct findings, sampled by hash.

    Unlabelled findings are ignored, and other nulls are treated as empty strings. If the sample does not contain
    both real secrets and false positives, no model is trained and the scanner flags every candidate.
    """
    labelled = findings.select("value", "before", "after", "path", "is_secret").dropna(
        subset="is_secret"
    )
    sample = sample_by_hash(
        checkpoint(labelled.distinct()), F.xxhash64(*labelled.columns), max_findings
    )
    sample = _build_features(sample, dictionary)
    with cached(
        sample.withColumn("label", F.col("finding.is_secret").cast("double"))
    ) as training_data:
        if training_data.select("label").distinct().count() < 2:
            return SecretScanner(None, dictionary)
        hashers = [
            HashingTF(
                inputCol=name, outputCol=f"{name}_hashed", numFeatures=size, binary=True
            )
            for name, size in _HASHED_FEATURES.items()
        ]
        assembler = VectorAssembler(
            inputCols=["shape", *[hasher.getOutputCol() for hasher in hashers]],
            outputCol="features",
        )
        # Most features are sparse token hashes, so each split needs a larger subset than usual to sample the dense ones.
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            maxMemoryInMB=64,
            seed=0,
        )
        # Copying drops the training summary, which references the SparkSession and cannot be serialized for tasks.
        return SecretScanner(
            Pipeline(stages=[*hashers, assembler, classifier])
            .fit(training_data)
            .copy(),
            dictionary,
        )


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of ``value`` covered by dictionary words, using greedy longest matching from the left."""
    n_covered = 0
    for letters in re.findall(r"[^\W\d_]+", value.lower()):
        start = 0
        while start < len(letters):
            lengths = range(
                min(LONGEST_WORD, len(letters) - start), SHORTEST_WORD - 1, -1
            )
            length = next(
                (
                    length
                    for length in lengths
                    if letters[start : start + length] in dictionary
                ),
                0,
            )
            n_covered, start = n_covered + length, start + max(length, 1)
    return n_covered / max(len(value), 1)


def _compute_shape_features(values: pa.Array, dictionary: frozenset[str]) -> pa.Array:
    """Compute each value's length, coverage, repeated-byte frequency and 16 character-class transition frequencies."""
    data, offsets = arrays.from_binary_array(values)
    lengths = np.diff(offsets)
    pair_counts = np.maximum(lengths - 1, 0)
    row_ids = arrays.segment_ids(pair_counts)
    pos = arrays.concat_ranges(offsets[:-1], pair_counts)
    transitions = np.bincount(
        16 * row_ids + 4 * _BYTE_CLASSES[data[pos]] + _BYTE_CLASSES[data[pos + 1]],
        minlength=16 * len(values),
    )
    repeats = np.bincount(row_ids, data[pos] == data[pos + 1], len(values))
    frequencies = (
        np.column_stack([repeats, transitions.reshape(-1, 16)])
        / np.maximum(pair_counts, 1)[:, None]
    )
    coverage = [dictionary_coverage(value, dictionary) for value in values.to_pylist()]
    features = np.column_stack([lengths, coverage, frequencies])
    return arrays.lists(
        features.ravel(), np.arange(len(values) + 1) * features.shape[1]
    )


def _build_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Build the model's feature columns, preserving each input row in a ``finding`` struct."""

    def tokenize(col_name: str) -> Column:
        return F.regexp_extract_all(
            F.lower(F.coalesce(F.col(col_name).cast("string"), F.lit(""))),
            F.lit(r"(\p{L}+|[=:])"),
        )

    def compute_batch_features(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            {"shape": _compute_shape_features(values, dictionary)} for values in batches
        )

    next_tokens = F.transform(
        F.slice(tokenize("after"), 1, 2), lambda token: F.concat(F.lit("then "), token)
    )
    context_tokens = F.concat(F.slice(F.reverse(tokenize("before")), 1, 3), next_tokens)
    features = findings.select(
        F.struct("*").alias("finding"),
        tokenize("path").alias("path_words"),
        context_tokens.alias("neighbours"),
    )
    features = with_batch_columns(
        features,
        F.coalesce("finding.value", F.lit("")),
        compute_batch_features,
        "shape array<double>",
    )
    size_hint = VectorSizeHint(
        inputCol="shape", size=_SHAPE_FEATURES, handleInvalid="optimistic"
    )
    return size_hint.transform(
        features.withColumn("shape", array_to_vector(F.col("shape")))
    )
