"""Document quality classifier using regularized quadratic discriminant analysis of text statistics.

Each class is a Gaussian over transformed statistics. Spark sums the first and second moments of all
labeled rows, so fitting takes one aggregation and no sampling. Each covariance is shrunk towards the
pooled covariance and then towards a diagonal matrix (Friedman, "Regularized Discriminant Analysis", 1989).
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, exp, expr

from spokewise.llm.text_statistics import measure
from spokewise.plans.joins import salted_join

# Log transforms reduce skew in lengths, and square roots do the same for proportions. The constants are
# pseudocounts equivalent to a few words of typical prose, which smooth the noisy ratios of very short texts.
FEATURES = {
    "length": "ln(n_words + 10)",
    "word_length": "ln((word_chars + 50) / (n_words + 10))",
    "line_length": "ln((n_words + 40) / (n_lines + 1))",
    "variety": "ln((n_distinct_words + 10) / (n_words + 10))",
    "repeated_phrases": "n_repeat_words / (n_words + 10)",
    "repeated_lines": "n_dup_lines / (n_lines + 5)",
    "unfinished_lines": "(n_lines - n_finished_lines) / (n_lines + 5)",
    "symbols": "sqrt(n_symbols / (word_chars + 50))",
    "capitals": "sqrt((n_capitals + 1) / (word_chars + 50))",
    "punctuation": "sqrt((n_non_letters - n_digits - n_symbols + 1) / (word_chars + 50))",
}
_NUM_FEATURES = len(FEATURES)
# Keeps the covariance matrix invertible when a feature is constant.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """The prior probability, feature mean and feature covariance of one class."""

    prior: float
    mean: list[float]
    covariance: list[list[float]]

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The lower-triangular Cholesky factor of the covariance, computed once per model."""
        return np.linalg.cholesky(self.covariance)

    @cached_property
    def log_density_sql(self) -> str:
        """The SQL expression for ``log(prior * density)``, up to a constant shared by all classes.

        The inverse Cholesky factor whitens the features, so the squared Mahalanobis distance is a sum of squares.
        """
        centered = [f"({name} - {mean!r}D)" for name, mean in zip(FEATURES, self.mean)]
        whitened = (
            " + ".join(
                f"{weight!r}D * {value}"
                for weight, value in zip(row[: axis + 1], centered)
            )
            for axis, row in enumerate(np.linalg.inv(self.cholesky).tolist())
        )
        constant = math.log(self.prior) - float(np.log(np.diag(self.cholesky)).sum())
        return f"({constant!r}D - ({' + '.join(f'pow({component}, 2)' for component in whitened)}) / 2)"


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional Gaussians for poor (label 0) and good (label 1) documents."""

    poor: Gaussian
    good: Gaussian

    def score(self, features: DataFrame) -> DataFrame:
        """Score each row of the output of ``extract_document_features``.

        Returns ``doc_id``, the ``log_odds`` that the document is good, and the corresponding probability as ``score``.
        """
        log_odds = features.selectExpr(
            "doc_id",
            f"{self.good.log_density_sql} - {self.poor.log_density_sql} AS log_odds",
        )
        return log_odds.withColumn("score", 1 / (1 + exp(-col("log_odds"))))

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Deserialize a model from the output of ``to_json``."""
        return cls(
            **{name: Gaussian(**fields) for name, fields in json.loads(text).items()}
        )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``FEATURES`` of each row of ``docs``, computed from its full ``text``.

    No other column is read. All features are finite, even for null text, which is treated as empty.
    """
    return measure(docs, "doc_id").selectExpr(
        "doc_id", *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, features)`` per label, giving the count, sums and sums of products."""
    terms = ["1D", *FEATURES]
    sums = array(
        *(expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(terms, 2))
    )
    moments = np.zeros((2, len(terms), len(terms)))
    upper_indices = np.triu_indices(len(terms))
    for label, values in examples.groupBy("label").agg(sums).collect():
        moments[label][upper_indices] = moments[label].T[upper_indices] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def fit(
    features: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model to the rows from ``extract_document_features`` whose ``doc_id`` has a ``label`` of 0 or 1.

    ``pooling`` shrinks each class covariance towards the pooled covariance, and ``shrinkage`` towards the
    overall feature variances. Other labels and null ids are ignored, labels are deduplicated, and documents
    with conflicting labels are excluded. A class without examples uses the other class's mean and covariance,
    so every document's score equals the prior, which is 0.5 if there are no labels at all.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    mean_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    consistent_labels = mean_labels.where(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )
    moments = _compute_moments(salted_join(features, consistent_labels, ["doc_id"]))

    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    class_stats = [
        _mean_and_covariance(class_moments if count else total_moments)
        for class_moments, count in zip(moments, counts)
    ]
    pooled_covariance = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_stats)
    )
    variances = np.diag(np.diag(_mean_and_covariance(total_moments)[1]))

    def regularize(covariance: np.ndarray) -> list[list[float]]:
        blended = (1 - pooling) * covariance + pooling * pooled_covariance
        return (
            (1 - shrinkage) * blended
            + shrinkage * variances
            + _MIN_VARIANCE * np.eye(_NUM_FEATURES)
        ).tolist()

    return QualityModel(
        *(
            Gaussian(float(prior), mean.tolist(), regularize(cov))
            for prior, (mean, cov) in zip(priors, class_stats)
        )
    )
