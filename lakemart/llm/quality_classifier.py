"""Document quality classifier using NBSVM, an SVM on Naive Bayes features (Wang and Manning, 2012)."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm import arrays
from lakemart.llm.corpus import (
    Columns,
    sample_by_hash,
    scratch_folder,
    stored,
    sanitized_text,
    with_text_columns,
)
from lakemart.llm.text import WHITESPACE, Texts, Words
from lakemart.operators.joins import MAX_BROADCAST_KEYS

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
# Minimum document frequency in the training set for an n-gram to be used.
MIN_DOCUMENTS = 3
_CALIBRATION_FOLDS = 3
_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte in WHITESPACE
        else (
            _LETTER
            if byte > 127 or chr(byte).isalpha()
            else _MARK - chr(byte).isdigit()
        )
    )
    for byte in range(256)
)
_DIGITS_AS_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, plus the Platt scaling parameters that map margins to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1, using only the full ``text`` and no shuffle.

        Null text is treated as empty. Rows are scored independently, including duplicates and rows without an id.
        Empty input produces empty output. An existing ``score`` column is replaced.
        """

        def score_batch(texts: pa.Array) -> Columns:
            margins = _ScaledRows(*extract_ngram_features(texts), self.ratios).margins(
                self.weights
            )
            return {"score": _logistic(self.slope * margins + self.intercept)}

        return with_text_columns(docs, score_batch, "score double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_sample_rows: int = 10_000,
    max_sample_features: int = 8_000_000,
) -> QualityModel:
    """Train a classifier on the ``text`` of documents with a ``label`` of 0 or 1, joined on ``doc_id``.

    Spark computes each n-gram's per-class document frequency over all labelled documents. Its binary feature is
    scaled by the log ratio of the two smoothed relative frequencies. Dual coordinate descent then minimizes the
    hinge loss, weighted by ``cost``, on a hash-based sample of at most ``max_sample_rows`` documents and
    ``max_sample_features`` feature entries. Scores are calibrated on cross-validated margins from that sample.

    Null ids, null labels and unmatched labels are ignored. Null text is treated as empty. Examples are deduplicated
    on (text, label), so a text with both labels counts once per class. With fewer than two classes, every score is
    the smoothed prior of label 1. Other input columns are ignored.
    """
    labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    labels = F.broadcast(labels) if labels.count() <= MAX_BROADCAST_KEYS else labels
    examples = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(labels, "doc_id")
        .select("text", "label")
    )
    examples = with_text_columns(
        examples.distinct(),
        lambda texts: {"features": arrays.lists(*extract_ngram_features(texts))},
        "features array<int>",
    )
    examples = examples.selectExpr(
        "xxhash64(text, label) AS draw", "label", "features", "size(features) AS size"
    )
    with scratch_folder(docs.sparkSession, "quality-examples") as scratch:
        examples = stored(examples, f"{scratch}/features")
        counts = _count_features_by_class(examples)
        sample = _bounded_sample(examples, max_sample_rows, max_sample_features)
    return _fit_model(counts, sample, cost)


def extract_ngram_features(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a flat array, along with per-text offsets.

    Tokens are runs of letters, digits (normalized to 0) or punctuation and symbols. Features are hashes of token
    unigrams, token bigrams, token shape trigrams and the text's length bucket.
    """
    texts = Texts(block)
    texts.data = texts.translated(_DIGITS_AS_ZERO)
    byte_classes = texts.translated(_BYTE_CLASSES)
    starts, lengths = arrays.runs(arrays.run_start_mask(byte_classes))
    is_token = byte_classes[starts] != _SPACE
    tokens = Words(texts, starts[is_token], (starts + lengths)[is_token])
    hashes = tokens.hashes()
    starts_upper, ends_upper = (
        texts.data[pos] - ord("A") < 26 for pos in (tokens.starts, tokens.ends - 1)
    )
    is_run_start = arrays.run_start_mask(hashes, arrays.segment_ids(tokens.counts))
    shapes = arrays.mix64(
        byte_classes[tokens.starts] * 8
        + starts_upper * 4
        + ends_upper * 2
        + is_run_start
    )

    def pack_keys(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        return rows << FEATURE_BITS | arrays.hash_to_range(features, FEATURES)

    length_bucket = arrays.mix64(~(2 * np.log2(tokens.counts + 1)).astype(np.int64))
    keys = [pack_keys(np.arange(len(texts)), length_bucket)]
    for symbols, ngram_size in ((hashes, 1), (hashes, 2), (shapes, 3)):
        ngrams = arrays.window_hashes(symbols, ngram_size)[
            tokens.window_starts(ngram_size)
        ]
        keys.append(
            pack_keys(arrays.segment_ids(tokens.window_counts(ngram_size)), ngrams)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys.compress(arrays.run_start_mask(keys))
    return (keys % FEATURES).astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )


def _count_batch_features(examples: pa.RecordBatch) -> np.ndarray:
    """Count the examples containing each feature, separately for class 0 and class 1."""
    classes = np.repeat(
        examples["label"].to_numpy(), examples["features"].value_lengths().to_numpy()
    )
    flat_indices = classes * FEATURES + examples["features"].flatten().to_numpy()
    return np.bincount(flat_indices, minlength=2 * FEATURES).reshape(2, FEATURES)


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(sum(map(_count_batch_features, batches)))
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "count": counts[flat_indices]})

    partial_counts = examples.select("label", "features").mapInArrow(
        count_partition, "cell long, count long"
    )
    # Safe to collect: there are at most two rows per feature, regardless of corpus size.
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), 2 * FEATURES
    ).reshape(2, FEATURES)


def _bounded_sample(
    examples: DataFrame, max_rows: int, max_features: int
) -> pa.RecordBatch:
    candidates = sample_by_hash(
        examples.select("draw", "size"), F.col("draw"), max_rows
    ).collect()
    n_selected = sum(
        total <= max_features for total in accumulate(row["size"] for row in candidates)
    )
    sample = examples.filter(
        F.col("draw") <= candidates[n_selected - 1]["draw"]
        if n_selected
        else F.lit(False)
    )
    table = sample.toArrow().sort_by("draw")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("label", "features")}
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to class 0, or 0 for rare features.

    Each feature gets two pseudocounts, split in proportion to class size so that smoothing favours neither class.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    freqs = counts / totals + 2 / totals.sum()
    return np.where(
        counts.sum(axis=0) >= MIN_DOCUMENTS, np.log(freqs[1] / freqs[0]), 0
    ).astype(np.float32)


class _ScaledRows:
    """Sparse binary feature rows, scaled by log-count ratios and L2-normalized. Rows must have at least one feature."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray):
        self.features = features
        self.offsets = offsets
        self.values = ratios[features]
        norms = np.sqrt(np.add.reduceat(self.values**2, offsets[:-1]))
        self.values /= np.repeat(np.maximum(norms, 1e-9), np.diff(offsets))

    @classmethod
    def of(cls, examples: pa.RecordBatch, ratios: np.ndarray) -> _ScaledRows:
        features = examples["features"]
        return cls(
            features.flatten().to_numpy(),
            arrays.lengths_to_offsets(features.value_lengths().to_numpy()),
            ratios,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's margin. The last element of ``weights`` is the bias."""
        return (
            np.add.reduceat(
                self.values * weights[self.features], self.offsets[:-1]
            ).astype(float)
            + weights[-1]
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.features[start:end], self.values[start:end])
            for start, end in pairwise(self.offsets)
        )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    passes: int = 30,
) -> np.ndarray:
    """Fit a hinge-loss linear SVM on sparse (features, values) rows and return its weights, with the bias last.

    Follows Hsieh et al. (2008): each step solves the dual exactly for one example's Lagrange multiplier.
    """
    weights = np.zeros(FEATURES + 1, np.float32)
    signs = (2 * labels - 1).tolist()
    hessian_diag = [1 + float(values @ values) for _, values in rows]
    multipliers = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(passes):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values = rows[row]
            gradient = signs[row] * float(weights[features] @ values + weights[-1]) - 1
            step = (
                min(max(multipliers[row] - gradient / hessian_diag[row], 0.0), cost)
                - multipliers[row]
            )
            if step:
                max_gradient = max(max_gradient, abs(gradient))
                multipliers[row] += step
                weights[features] += step * signs[row] * values
                weights[-1] += step * signs[row]
        if max_gradient < tolerance:
            break
    return weights


def _fit_model(counts: np.ndarray, sample: pa.RecordBatch, cost: float) -> QualityModel:
    def fit_weights(examples: pa.RecordBatch, ratios: np.ndarray) -> np.ndarray:
        return dual_coordinate_descent(
            list(_ScaledRows.of(examples, ratios)), examples["label"].to_numpy(), cost
        )

    labels = sample["label"].to_numpy()
    margins = np.zeros(len(labels))
    folds = np.empty(len(labels), np.int64)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % _CALIBRATION_FOLDS
    )
    for fold in range(_CALIBRATION_FOLDS if 0 < labels.sum() < len(labels) else 0):
        held_out = sample.filter(folds == fold)
        ratios = log_count_ratios(counts - _count_batch_features(held_out))
        weights = fit_weights(sample.filter(folds != fold), ratios)
        margins[folds == fold] = _ScaledRows.of(held_out, ratios).margins(weights)
    ratios = log_count_ratios(counts)
    return QualityModel(
        ratios, fit_weights(sample, ratios), *_fit_platt_scaling(margins, labels)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to smoothed labels using Newton's method and return the slope and intercept."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        probs = _logistic(inputs @ coefs)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + ridge * np.eye(
            2
        )
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets) + ridge * coefs)
    return float(coefs[0]), float(coefs[1])
