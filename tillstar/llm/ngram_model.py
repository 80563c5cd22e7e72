"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame

from tillstar.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_windows,
    is_run_start,
    segment_sums,
)
from tillstar.llm.corpus import sample_labelled_documents
from tillstar.llm.texts import Words, code_points, map_texts
from tillstar.sources.scratch import checkpoint, checkpoint_with_metrics

WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (3,)

# Each n-gram type is hashed into its own range of buckets.
BUCKET_BITS = 16
NUM_FEATURES = (len(WORD_NGRAMS) + len(CHARACTER_NGRAMS)) << BUCKET_BITS

# One fold of the labelled documents is held out for probability calibration.
CALIBRATION_FOLDS = 4
TRAINING_TASKS = 4


class NgramModel(NamedTuple):
    """Linear model whose log-odds of label 1 are `intercept` plus the dot product of the features and `weights`."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        buckets, values, offsets = hashed_features(texts)
        return self.intercept + segment_sums(self.weights[buckets] * values, offsets)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.log_odds(texts))


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR form, as (buckets, values, offsets).

    Each value is the square root of the bucket's relative frequency within its n-gram type.
    """
    flat_indices, ngram_totals = [], []
    # Use 32-bit indices when they fit, as they do for a typical batch: they sort twice as fast.
    row_starts = (
        np.arange(
            len(texts),
            dtype=np.uint32 if len(texts) * NUM_FEATURES < 2**32 else np.int64,
        )
        * NUM_FEATURES
    )
    for ngram_type, (tokens, offsets, width) in enumerate(_iter_ngram_inputs(texts)):
        hashes, is_valid = hash_windows(tokens, offsets, width)
        buckets = (hashes >> 64 - BUCKET_BITS).astype(np.uint32)
        flat_indices.append(
            (
                np.repeat(row_starts + (ngram_type << BUCKET_BITS), np.diff(offsets))
                + buckets
            )[is_valid]
        )
        ngram_totals.append(np.diff(offsets) - (width - 1))
    sorted_indices = np.sort(np.concatenate(flat_indices))
    run_starts = np.flatnonzero(is_run_start(sorted_indices))
    unique_indices = sorted_indices[run_starts]
    frequencies = (
        np.diff(run_starts, append=len(sorted_indices))
        / np.column_stack(ngram_totals).ravel()[unique_indices >> BUCKET_BITS]
    )
    offsets = np.append(
        np.searchsorted(unique_indices, row_starts), len(unique_indices)
    )
    return (
        (unique_indices % NUM_FEATURES).astype(np.int32),
        np.sqrt(frequencies),
        offsets,
    )


def train_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 4_000,
    penalty: float = 1e-4,
) -> NgramModel:
    """Train a calibrated model on `labels` (`doc_id`, `label`) and the full text of up to `max_training_rows` documents.

    If either class is missing, the model always predicts the smoothed positive rate, or 0.5 with no examples at all.
    """
    sample = sample_labelled_documents(docs, labels, max_training_rows).repartition(
        TRAINING_TASKS
    )
    sample, class_counts = checkpoint_with_metrics(
        sample.selectExpr(
            "label", "text", f"pmod(hash(doc_id), {CALIBRATION_FOLDS}) > 0 AS fitted"
        ),
        ones="count_if(fitted AND label = 1)",
        zeros="count_if(fitted AND label = 0)",
    )
    if not all(class_counts.values()):
        return NgramModel(
            np.zeros(NUM_FEATURES),
            math.log((class_counts["ones"] + 1) / (class_counts["zeros"] + 1)),
        )
    features_col = map_texts("text", _sparse_vectors, VectorUDT()).alias("features")
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=30, tol=1e-4
    )
    lr_model = estimator.fit(
        checkpoint(sample.filter("fitted").select("label", features_col))
    )
    uncalibrated_model = NgramModel(lr_model.coefficients.toArray(), lr_model.intercept)
    margin_col = map_texts(
        "text", lambda texts: pa.array(uncalibrated_model.log_odds(texts)), "double"
    )
    holdout = np.array(
        sample.filter("NOT fitted").select(margin_col, "label").collect()
    ).reshape(-1, 2)
    slope, intercept = fit_platt_scaling(*holdout.T)
    return NgramModel(
        slope * uncalibrated_model.weights,
        slope * uncalibrated_model.intercept + intercept,
    )


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, iterations: int = 500
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds (Platt, 1999).

    Return the identity mapping if either class is missing.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not (n_positive and n_negative):
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack((margins, np.ones(len(margins))))
    # Scale steps by the 1/4 bound on the loss's curvature so they cannot overshoot, even on separable data.
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(iterations):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def _iter_ngram_inputs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    words = Words(texts)
    characters, character_offsets = code_points(texts)
    yield from ((words.hashes, words.bounds, width) for width in WORD_NGRAMS)
    yield from ((characters, character_offsets, width) for width in CHARACTER_NGRAMS)


def _sparse_vectors(texts: pa.Array) -> pa.Array:
    """Return the hashed features as structs matching Spark ML's sparse vector schema."""
    buckets, values, offsets = hashed_features(texts)
    return to_struct_array(
        type=np.zeros(len(texts), np.int8),
        size=np.full(len(texts), NUM_FEATURES, np.int32),
        indices=to_list_array(buckets, offsets),
        values=to_list_array(values, offsets),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
