"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over statistics that are transformed to be roughly symmetric. Its
covariance is shrunk towards the pooled covariance and the pooled diagonal (Friedman, JASA 1989).
Spark aggregates the moments over all labelled documents, without sampling.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lendlake.llm import arrays
from lendlake.llm.arrays import Ragged, Words
from lendlake.llm.batches import apply_text_udf
from lendlake.llm.corpus import Corpus, text_or_empty
from lendlake.llm.learning import clean_binary_labels, sigmoid
from lendlake.operators.joins import prefilter
from lendlake.sources.folders import materialize

STATISTICS = (
    "words",
    "characters_per_word",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "symbol_ended_word_share",
    "repeated_word_share",
    "stuttered_word_share",
    "repeated_phrase_share",
)
_PHRASE_WORDS = 3
# Keeps a statistic that is constant among the labelled documents from ruling out all other values.
_MIN_VARIANCE = 1e-4


def compute_statistics(texts: list[str]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text.

    Sizes are log-transformed, and proportions use the arcsine square root transform.
    """
    chars = arrays.to_code_points(texts)
    char_classes = arrays.classify_code_points(chars.values)
    words = Words.of_code_points(chars)
    hashes = words.hashes
    phrases = words.shingles(_PHRASE_WORDS)
    n_words, rows = hashes.lengths, hashes.rows

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), chars.bounds))

    def scale_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + 2)))

    n_visible = chars.lengths - count_chars(char_classes == arrays.SPACE)
    end_classes = char_classes[words.ends.values + chars.bounds[rows] - 1]
    repeats_previous = (np.diff(hashes.values) == 0) & (np.diff(rows) == 0)
    special_classes = (arrays.UPPER, arrays.DIGIT, arrays.PUNCTUATION, arrays.SYMBOL)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((n_visible + 5) / (n_words + 1)),
            np.log1p(n_words / count_chars(chars.values == ord("\n"))),
            *(
                scale_ratio(count_chars(char_classes == c), n_visible)
                for c in special_classes
            ),
            scale_ratio(
                np.bincount(rows[end_classes == arrays.SYMBOL], minlength=len(texts)),
                n_words,
            ),
            scale_ratio(_count_duplicates(hashes), n_words),
            scale_ratio(
                np.bincount(rows[1:][repeats_previous], minlength=len(texts)), n_words
            ),
            scale_ratio(_count_duplicates(phrases), phrases.lengths),
        ]
    )


def _count_duplicates(hashes: Ragged) -> np.ndarray:
    """Count the duplicate values in each row, excluding first occurrences."""
    sorted_keys = np.sort(hashes.rows << 40 | hashes.values & (1 << 40) - 1)
    return np.bincount(
        sorted_keys[1:][np.diff(sorted_keys) == 0] >> 40, minlength=len(hashes)
    )


@dataclass(frozen=True)
class Gaussian:
    """A class density weighted by its prior, with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from each class's Gram matrix of ``[1, *statistics]`` rows."""
        counts, sums = moments[:, 0, 0], moments[:, 0, 1:]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            dim = sums.shape[1]
            return cls(
                *(Gaussian.of(np.zeros(dim), np.eye(dim), prior) for prior in priors)
            )
        means = sums / counts[:, None]
        scatters = moments[:, 1:, 1:] - sums[:, :, None] * means[:, None, :]
        pooled = scatters.sum(axis=0) / counts.sum()
        blended = (1 - pooling) * scatters / counts[:, None, None] + pooling * pooled
        diagonal = np.diag(shrinkage * np.diag(pooled) + _MIN_VARIANCE)
        return cls(
            *map(Gaussian.of, means, (1 - shrinkage) * blended + diagonal, priors)
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a quality model on all documents that ``labels`` marks 0 (poor) or 1 (good).

    ``pooling`` and ``shrinkage`` are the weights of the pooled covariance and of its diagonal.
    Null and conflicting labels are ignored. Documents are deduplicated by statistics and label so
    that a large group of duplicates cannot dominate its class. If a class has no examples, the
    model scores every text with the smoothed proportion of good documents.
    """
    dim = len(STATISTICS) + 1

    def extract_features(texts: list[str]) -> pa.Array:
        rows = np.column_stack([np.ones(len(texts)), compute_statistics(texts)])
        return Ragged.of_lengths(rows.ravel(), [dim] * len(texts)).to_arrow()

    valid_labels = materialize(clean_binary_labels(labels, id_column, label_column))
    texts = prefilter(
        Corpus(docs, id_column, text_column).by_id(), valid_labels, "doc_id"
    )
    features = texts.select(
        "doc_id",
        apply_text_udf(extract_features, "array<double>", col("text")).alias("x"),
    )
    labelled = features.join(valid_labels, "doc_id").select("label", "x").distinct()

    index_pairs = list(combinations_with_replacement(range(dim), 2))
    products = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in index_pairs)
    rows, columns = np.transpose(index_pairs)
    moments = np.zeros((2, dim, dim))
    for label, sums in (
        labelled.groupBy("label").agg(expr(f"array({products})")).collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``quality_score``, the probability that the whole text is good.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts
    are scored as texts with no words. Long texts are never truncated, and an empty input returns
    an empty DataFrame.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        return pa.array(model.probabilities(compute_statistics(texts)))

    return docs.withColumn(
        "quality_score",
        apply_text_udf(score_batch, "double", text_or_empty(text_column)),
    )
