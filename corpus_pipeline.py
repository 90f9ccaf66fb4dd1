"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage reads the previous stage's output from Parquet in the shared folder and ignores any extra columns.
The first stage drops null and empty texts. The third deduplicates rows by ``doc_id``, keeping rows with a
null id. Texts are never truncated, and an empty input produces an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.byte_bpe import Vocabulary, decode, encode
from lakemart.llm.corpus import (
    read_documents,
    read_table,
    scratch_folder,
    stored,
    sanitized_text,
)
from lakemart.llm.decontamination import find_contamination
from lakemart.llm.jaccard_join import drop_near_duplicates
from lakemart.llm.line_dedup import drop_common_lines
from lakemart.llm.quality_rules import drop_low_quality
from lakemart.session import get_session, work_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty ones), too repetitive, or outliers."""
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS))


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No rows are dropped, and null texts stay null."""
    stripped = drop_common_lines(docs.select(DOCUMENT_COLUMNS))
    is_changed = F.col("n_dropped") > 0
    text = F.when(is_changed, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(is_changed, F.length("kept_text")).otherwise(F.col("n_chars"))
    return stripped.withColumns({"text": text, "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words never match."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Other rows are unchanged."""
    contamination = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids round-trip exactly. Null texts produce no tokens."""
    vocabulary = Vocabulary()
    tokens = decode(encode(docs.select(DOCUMENT_COLUMNS), vocabulary), vocabulary)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    round_trips = (F.col("decoded") == sanitized_text().cast("binary")).alias(
        "round_trips"
    )
    return tokens.select("doc_id", "lang", "source", n_tokens, "token_ids", round_trips)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_common_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``benchmark``.

    Only the final stage's table is retained. Intermediate outputs are deleted when the run ends.
    """
    docs, (*intermediate_stages, (last_name, last_stage)) = (
        read_documents(spark, sf_dir),
        STAGES,
    )
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = stored(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return stored(last_stage(spark, docs, sf_dir), work_folder(spark, last_name))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder holding documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token table")
    options = parser.parse_args()
    run(get_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
