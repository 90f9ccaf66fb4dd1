"""Document quality filtering using base rules and robust multivariate outlier detection per language and source."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import factorize, segment_ids, segment_sums, window_codes
from lakemart.llm.corpus import (
    Columns,
    row_key,
    stored,
    sanitized_text,
    join_results,
    with_text_columns,
)
from lakemart.llm.robust_covariance import (
    chi_squared_quantile,
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from lakemart.llm.text import WHITESPACE, Texts, Words
from lakemart.operators.joins import join_aggregated
from lakemart.session import work_folder

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
# Fraction of each stratum used to fit its estimate. The remaining rows can all be outliers without distorting it.
SUPPORT_FRACTION = 0.6
# Byte values counted by each character statistic. Every byte except a UTF-8 continuation byte starts a code point.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in WHITESPACE and byte & 0xC0 != 0x80
    ),
    "n_symbols": SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in SYMBOLS
    ).encode(),
}
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")
# (numerator, denominator, scale) per ratio. The scale is the post-transform variation tolerated in any stratum.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.06),
    ("n_digits", "word_chars", 0.10),
    ("n_punctuation", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.25),
    ("n_repeat_words", "n_words", 0.25),
)
_LOG_WORD_LENGTH_UNIT = 0.10
_DIMENSIONS = len(_RATIO_FEATURES) + 1


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_alarm_rate: float = 1e-6,
    min_stratum_rows: int = 30,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` of ``text``, the quality results and a join ``key`` for each input row.

    ``base_failed`` flags documents with fewer than ``min_words`` words or more than ``max_repeat_percent`` of their
    words in repeated trigrams. Other documents get a feature vector of log mean word length and six ratios with an
    arcsine square root transform. ``distance`` is the vector's Mahalanobis distance from the minimum covariance
    determinant estimate for its ``lang`` and ``source``, fitted on all their distinct vectors. ``kept`` is true if
    the base rules pass and the distance's p-value, assuming normality, is above ``false_alarm_rate``.

    A source with fewer than ``min_stratum_rows`` vectors falls back to its language's estimate, and then to the
    corpus-wide estimate. If the corpus is also too small, distances are null and only the base rules apply.

    A null language or source is treated as a regular value. Null or empty text has no words and fails; long text
    is never truncated. Duplicates count once when fitting and get the same result, regardless of id. Empty input
    produces empty output. Other input columns are ignored.
    """
    df = with_statistics(
        docs.select("doc_id", _row_key().alias("key"), "lang", "source", "text")
    ).drop("text")
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    df = df.withColumn(
        "base_failed", (F.col("n_words") < max(min_words, 1)) | too_repetitive
    )
    df = df.withColumns(
        {
            "vector": F.when(~F.col("base_failed"), _feature_vector()),
            "origin": F.struct("lang", "source"),
        }
    )
    df = stored(
        df.drop("lang", "source"), work_folder(docs.sparkSession, "text-statistics")
    )

    df = join_aggregated(
        df,
        _estimates_by_lang_and_source(
            df.filter(~F.col("base_failed")), min_stratum_rows
        ),
        "origin",
    )
    df = df.withColumn("distance", F.sqrt(squared_mahalanobis_distance(_DIMENSIONS)))
    is_outlier = F.col("distance") ** 2 > chi_squared_quantile(
        1 - false_alarm_rate, _DIMENSIONS
    )
    passes_checks = ~F.col("base_failed") & ~is_outlier.eqNullSafe(True)
    return df.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "distance",
        passes_checks.alias("kept"),
        "key",
    )


def drop_low_quality(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_quality``, preserving all columns."""
    return join_results(
        docs,
        _row_key(),
        evaluate_quality(docs, **thresholds).filter("kept").select("key"),
        "left_semi",
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each ``text``, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``SYMBOLS``. ``n_capitals``,
    ``n_digits`` and ``n_punctuation`` (excluding ``SYMBOLS``) count ASCII only. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    trigram that occurs more than once in the text.
    """
    return with_text_columns(
        docs,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        1 << 19,
    )


def _row_key() -> Column:
    return row_key(sanitized_text(), "lang", "source")


def _estimates_by_lang_and_source(df: DataFrame, min_rows: int) -> DataFrame:
    """Return the estimate from the most specific available stratum for each language and source."""
    levels = (F.col("origin"), F.struct("origin.lang"), F.struct())
    strata = F.array(
        *[
            F.xxhash64(F.lit(index), F.to_json(level))
            for index, level in enumerate(levels)
        ]
    )
    vectors = df.select(F.explode(strata).alias("stratum"), "vector").distinct()
    candidates = (
        df.select("origin")
        .distinct()
        .select("origin", F.posexplode(strata).alias("level", "stratum"))
    )
    candidates = candidates.join(
        estimate_robust_covariance(vectors, _DIMENSIONS, SUPPORT_FRACTION, min_rows),
        "stratum",
    )
    most_specific = F.min_by(F.struct("center", "whitening"), "level").alias("estimate")
    return (
        candidates.groupBy("origin").agg(most_specific).select("origin", "estimate.*")
    )


def _feature_vector() -> Column:
    ratios = [
        F.asin(F.sqrt(F.try_divide(numer, denom))) / scale
        for numer, denom, scale in _RATIO_FEATURES
    ]
    return F.array(
        F.log(F.try_divide("word_chars", "n_words")) / _LOG_WORD_LENGTH_UNIT, *ratios
    )


def _compute_statistics(block: pa.Array) -> Columns:
    texts = Texts(block)
    words = Words.split(texts)
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        **{
            name: texts.count(texts.among(byte_values))
            for name, byte_values in _COUNTED_BYTES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = Words.split(words.texts, b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    lines = Words(words.texts, lines.starts[has_word], lines.ends[has_word])
    distinct_keys = np.unique(segment_ids(lines.counts) << 32 | lines.numbered()[0])
    return lines.counts, np.bincount(distinct_keys >> 32, minlength=len(words.texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids, _ = factorize(window_codes(words.numbered()[0], REPEAT_WINDOW)[starts])
    text_ngram_ids, _ = factorize(
        segment_ids(words.window_counts(REPEAT_WINDOW)) * len(starts) + ngram_ids
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(text_ngram_ids)[text_ngram_ids] > 1, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.offsets)
