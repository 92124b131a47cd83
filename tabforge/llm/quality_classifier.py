"""Document quality classifier using regularized quadratic discriminant analysis (Friedman 1989) on text statistics.

Each class is modeled as a Gaussian with its own covariance. This suits quality classification because
good prose clusters tightly in feature space, while low-quality text deviates in many directions.
Fitting needs only one moment matrix per class, aggregated across tasks over all labeled rows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, posexplode

from tabforge.functions.columns import col
from tabforge.llm.arrays import byte_counts
from tabforge.llm.columns import map_texts
from tabforge.llm.quality_rules import SYMBOLS
from tabforge.llm.repetition import TokenizedBatch, count_duplicate_lines, share
from tabforge.runtime import materialize

_CHARACTER_CLASSES = (
    SYMBOLS,
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
)
_REPEAT_LENGTHS = (1, 2, 5)


def text_statistics(text: str | Column) -> Column:
    """Return a feature vector of whole-text statistics, transformed to be approximately normal.

    The features are the log1p of word count, mean word length and mean line length, followed by the
    square roots of the fractions of symbols, uppercase letters, digits, plain and emphatic punctuation,
    duplicate lines, and repeated 1-, 2- and 5-grams. A null or empty text yields all zeros.
    """
    return map_texts(text, lambda: _compute_statistics, "array<double>")


def _compute_statistics(texts: pa.StringArray) -> pa.ListArray:
    words = TokenizedBatch(texts)
    byte_histogram = byte_counts(texts)
    line_counts, _, dup_line_fraction = count_duplicate_lines(texts)
    length_features = [
        words.counts,
        share(words.chars, words.counts),
        share(words.counts, line_counts),
    ]
    fractions = [
        share(byte_histogram[:, list(char_class)].sum(axis=1), words.chars)
        for char_class in _CHARACTER_CLASSES
    ]
    fractions.append(dup_line_fraction)
    for n, starts, *_ in words.repeats(max(_REPEAT_LENGTHS)):
        if n in _REPEAT_LENGTHS:
            fractions.append(share(words.covered(starts, n)[1], words.chars))
    features = np.vstack([np.log1p(length_features), np.sqrt(fractions)]).T
    return pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1]).cast(
        pa.list_(pa.float64())
    )


@dataclass(frozen=True)
class ClassDensity:
    """Prior and Gaussian parameters of one class. The covariance is factorized once, as ``cholesky @ cholesky.T``."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_joint(self, vectors: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (vectors - self.mean).T)
        return (
            np.log(self.prior)
            - np.log(np.diag(self.cholesky)).sum()
            - (whitened**2).sum(axis=0) / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Binary QDA model with one density for each label (0 or 1) present in the training data."""

    densities: dict[int, ClassDensity]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features_col: str,
        label_col: str,
        pooling: float = 0.1,
        shrinkage: float = 0.1,
    ) -> "QuadraticDiscriminant":
        """Fit the model on all rows labeled 0 or 1.

        Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward the
        diagonal matrix of overall variances by ``shrinkage``. This keeps it invertible even when a
        class has a single row or a feature is constant.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        class_moments = _compute_class_moments(
            train_df.filter(col(label_col).isin(0, 1)).select(
                col(features_col), col(label_col).cast("int")
            )
        )
        if not class_moments:
            return cls({})
        total_moments = sum(class_moments.values())
        total_count = total_moments[0, 0]
        pooled_cov = (
            sum(_scatter_matrix(moments) for moments in class_moments.values())
            / total_count
        )
        variances = np.diag(_scatter_matrix(total_moments)) / total_count
        shrinkage_target = np.diag(np.where(variances > 1e-10, variances, 1.0))
        densities = {}
        for label, moments in class_moments.items():
            count = moments[0, 0]
            blended_cov = (1 - pooling) * _scatter_matrix(
                moments
            ) / count + pooling * pooled_cov
            covariance = (1 - shrinkage) * blended_cov + shrinkage * shrinkage_target
            densities[label] = ClassDensity(
                count / total_count,
                moments[0, 1:] / count,
                np.linalg.cholesky(covariance),
            )
        return cls(densities)

    def probability(self, features_col: str | Column) -> Column:
        """Return the probability of label 1: the label itself if training saw only one, or 0.5 if it saw none."""
        if len(self.densities) < 2:
            return lit(float(next(iter(self.densities), 0.5)))
        negative = self.densities[0]
        positive = self.densities[1]

        @arrow_udf("double")
        def posterior(vectors: pa.Array) -> pa.Array:
            features = _to_matrix(vectors)
            return pa.array(
                np.exp(
                    -np.logaddexp(
                        0, negative.log_joint(features) - positive.log_joint(features)
                    )
                )
            )

        return posterior(col(features_col))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """Train on the documents labeled 0 or 1 in ``labels``, and return the key and a ``score`` for every input row.

    The score is the probability of label 1 and depends only on the text; null text is scored as empty.
    Null labels and labels with a null or unmatched key are ignored. Labels are deduplicated, and a
    document with both labels contributes to both classes. Each text is read once, without truncation.
    Other columns are ignored, whatever their names, and empty input produces empty output.
    """
    features_df = materialize(
        documents.select(
            col(key).alias("id"), text_statistics(text).alias("statistics")
        )
    )
    labels_df = labels.select(
        col(key).alias("id"), col(label).alias("label")
    ).distinct()
    model = QuadraticDiscriminant.fit(
        features_df.distinct().join(labels_df, "id"), "statistics", "label"
    )
    return features_df.select(
        F.col("id").alias(key), model.probability("statistics").alias("score")
    )


def _compute_class_moments(df: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of (1, vector) per label, giving the count, sums and cross products in one matrix."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for vectors, labels in (batch.columns for batch in batches if batch.num_rows):
            augmented = np.column_stack([np.ones(len(vectors)), _to_matrix(vectors)])
            for label in np.unique(labels):
                class_rows = augmented[labels.to_numpy() == label]
                yield pa.record_batch(
                    {
                        "label": [int(label)],
                        "cells": [(class_rows.T @ class_rows).ravel()],
                    }
                )

    partial_df = df.mapInArrow(
        compute_partial_moments, "label bigint, cells array<double>"
    )
    sums = (
        partial_df.select("label", posexplode("cells"))
        .groupBy("label", "pos")
        .sum("col")
        .collect()
    )
    flat_moments: dict[int, list[float]] = {}
    for label, _, total in sorted(sums):
        flat_moments.setdefault(label, []).append(total)
    return {
        label: np.reshape(flat, (round(len(flat) ** 0.5), -1))
        for label, flat in flat_moments.items()
    }


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    """Return the scatter matrix (mean-centered cross products) from a moment matrix."""
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
