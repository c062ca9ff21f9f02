"""Shared classifier training utilities: bounded label sampling and gradient descent in NumPy."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def clean_binary_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return ``(doc_id, label)`` for ids labelled 0 or 1, dropping nulls and conflicting labels."""
    rows = labels.select(col(id_column).cast("bigint"), col(label_column).cast("int"))
    valid = rows.toDF("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_ranges.filter("label = top").drop("top")


def sample_per_label(rows: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic pseudorandom sample of up to ``limit`` rows per label (0 and 1)."""
    sort_keys = [xxhash64(*rows.columns), *rows.columns]
    negatives, positives = (
        rows.filter(f"label = {label}").orderBy(*sort_keys) for label in (0, 1)
    )
    return negatives.limit(limit).union(positives.limit(limit))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Run Adam in place, decaying the learning rate to zero over the second half of the steps."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = rate * min(1, 2 * (1 - step / (steps + 1))) / (1 - 0.9**step)
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
