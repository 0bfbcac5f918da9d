"""Document quality classifier based on regularized quadratic discriminant analysis.

Each class is modeled as a Gaussian over thirteen features that need no word list, so they work for any space-delimited
language. Class covariances are shrunk towards the pooled covariance and the diagonal (Friedman, 1989). Fitting only
requires sums, so it uses every labeled document while collecting just one small matrix per class.
"""

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tablewright.llm.texts import map_texts
from tablewright.llm.vectors import to_matrix
from tablewright.sources.scratch import stored

FEATURE_NAMES = (
    "length",
    "shortness",
    "word_length",
    "line_length",
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
)
QUALITY_THRESHOLD = 0.3

PROSE_PUNCTUATION = ".,;:'\"()-?"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    set(string.punctuation) - set(PROSE_PUNCTUATION),
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in CHARACTER_CLASSES], float
)

# Smooth repetition ratios with this many extra unique words, since one repeat in a short text is weak evidence.
PRIOR_WORDS = 50

# Keeps the covariances invertible when a feature is constant across the training rows.
MIN_VARIANCE = 1e-4


def text_statistics(text: bytes) -> list[float]:
    """Compute the ``FEATURE_NAMES`` features, using log counts and square-root ratios to make them more Gaussian."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(len(words), 1)
    n_bytes = max(int(word_lengths.sum()), 1)
    trigrams = set(map(hash, zip(words, words[1:], words[2:])))
    line_bytes = sum(map(len, lines))
    char_class_counts = BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        math.log(n_words),
        1 / math.sqrt(n_words),
        math.log(n_bytes / n_words),
        math.log(n_words / max(len(lines), 1)),
        math.sqrt(np.count_nonzero(word_lengths <= 3) / n_words),
        1 - math.log1p(len(set(words))) / math.log1p(n_words),
        sum(map(operator.eq, words, words[1:])) / n_words,
        math.sqrt((max(len(words) - 2, 0) - len(trigrams)) / (n_words + PRIOR_WORDS)),
        math.sqrt(
            (line_bytes - sum(map(len, set(lines))))
            / max(line_bytes, 1)
            * n_words
            / (n_words + PRIOR_WORDS)
        ),
        *np.sqrt(char_class_counts / n_bytes).tolist(),
    ]


def extract_quality_features(text: Column | str) -> Column:
    """Return an array of the ``FEATURE_NAMES`` features of each full text, finite even for null or empty texts."""
    return map_texts(text_statistics, text, "array<double>")


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal that stores its covariance's inverse Cholesky factor to avoid factorizing when scoring."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant that depends only on the number of dimensions."""
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return np.log(np.diag(self.inverse_factor)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for bad (label 0) and good (label 1) documents, and the prior log odds of the good class."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from ``moments[label]``, the per-class sum of ``outer(x, x)`` with ``x = [1, *features]``."""
        counts = moments[:, 0, 0]
        prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            standard_normal = Gaussian.of(
                np.zeros(moments.shape[1] - 1), np.eye(moments.shape[1] - 1)
            )
            return cls(standard_normal, standard_normal, prior_log_odds)
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
        ridge = MIN_VARIANCE * np.eye(len(pooled))
        bad, good = (
            Gaussian.of(
                mean,
                (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled)
                + shrinkage * diagonal
                + ridge,
            )
            for mean, cov in zip(means, covariances)
        )
        return cls(bad, good, prior_log_odds)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = (
            self.good.log_density(features)
            - self.bad.log_density(features)
            + self.prior_log_odds
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column | str) -> Column:
        """Return the probability that a document with the given features is good."""

        def quality_score(batch: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(to_matrix(batch, len(self.good.mean))))

        return arrow_udf(quality_score, "double")(features)


def fit_quality_model(
    train_df: DataFrame, pooling: float = 0.5, shrinkage: float = 0.02
) -> QualityModel:
    """Fit a model on all rows of ``train_df``, which must have the columns ``statistics`` and ``label``.

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the weight of the
    overall variances in the result. Labels other than 0 and 1, including null, are ignored. If either class has no
    examples, every score is the smoothed fraction of good examples, which is 0.5 for an empty training set.
    """
    valid_df = train_df.filter(col("label").isin(0, 1)).select(
        "statistics", col("label").cast("int")
    )
    partial_sums_df = valid_df.mapInArrow(_sum_moments, "cell int, total double")
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for flat_index, total in (
        partial_sums_df.groupBy("cell").agg(F.sum("total")).collect()
    ):
        moments.flat[flat_index] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the documents in ``labels_df`` (id and ``label``), then return the id and ``score`` of every row.

    Texts are read once and never shuffled. Scores depend only on the text, so duplicate rows and rows with a null id
    are scored like any other. Duplicate labels are counted once.
    """
    features_df = stored(
        docs_df.select(id_column, extract_quality_features(text).alias("statistics")),
        "statistics",
    )
    model = fit_quality_model(
        features_df.join(labels_df.select(id_column, "label").distinct(), id_column)
    )
    return features_df.select(id_column, model.score("statistics").alias("score"))


def filter_by_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the unmodified rows of ``docs_df`` whose :func:`score_documents` score is at least ``threshold``.

    Features are recomputed for the filter to avoid shuffling the corpus.
    """
    features_df = docs_df.select(
        id_column, extract_quality_features(text).alias("statistics")
    )
    train_df = features_df.join(
        labels_df.select(id_column, "label").distinct(), id_column
    ).select("statistics", "label")
    # Extracting features and fitting in one task starts two Python workers, which the executor keeps for all later jobs.
    model = fit_quality_model(stored(train_df, "examples"))
    return docs_df.filter(model.score(extract_quality_features(text)) >= threshold)


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for batch in batches:
        design_matrix = np.insert(
            to_matrix(batch["statistics"], len(FEATURE_NAMES)), 0, 1, axis=1
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch(
        {"cell": np.arange(moments.size, dtype=np.int32), "total": moments.ravel()}
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
