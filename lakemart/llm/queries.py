"""Queries that run each corpus operator on a data directory's full ``documents`` table, with text outputs hashed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.byte_bpe import Vocabulary, decode, encode
from lakemart.llm.corpus import read_documents, read_table
from lakemart.llm.decontamination import find_contamination
from lakemart.llm.jaccard_join import find_near_duplicate_groups
from lakemart.llm.line_dedup import drop_common_lines
from lakemart.llm.quality_classifier import train_quality_model
from lakemart.llm.quality_rules import evaluate_quality
from lakemart.llm.substring_dedup import remove_repeated_words
from lakemart.llm.suffix_dedup import remove_repeated_bytes
from lakemart.llm.token_counts import count_tokens

CONTEXT_TOKENS = 512
MIN_QUALITY_SCORE = 0.3
FOLDS = 5


def _digest(column: str | Column, name: str) -> Column:
    return F.sha2(column, 256).alias(name)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    result = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("items").cast("long").alias("n_items")
    items_digest = _digest(F.array_join("items", ","), "items_sha256")
    return result.select(
        "doc_id", "n_words", "n_hit", n_items, items_digest, "contaminated"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the outlier test."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result = evaluate_quality(read_documents(spark, data_dir))
    return result.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding one of five folds out of training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = train_quality_model(docs, labels).score(docs)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that appear in earlier documents."""
    result = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return result.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _digest("kept", "kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    result = count_tokens(read_documents(spark, data_dir))
    return result.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences that appear earlier in the corpus."""
    result = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", _digest("kept_text", "kept_sha256")
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in ten or more documents."""
    result = drop_common_lines(read_documents(spark, data_dir))
    return result.select(
        "doc_id", "n_lines", "n_dropped", _digest("kept_text", "kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary()
    result = decode(
        encode(read_documents(spark, data_dir).select("doc_id", "text"), vocabulary),
        vocabulary,
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    ids_digest = _digest(
        F.array_join(F.col("token_ids").cast("array<string>"), " "), "ids_sha256"
    )
    return result.select(
        "doc_id", n_tokens, ids_digest, _digest("decoded", "decoded_sha256")
    )
