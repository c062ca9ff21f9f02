"""Outlier scoring of applicants by Mahalanobis distance from earlier approvals.

Earlier approvals are modeled by their mean and covariance. Both can be derived from sums, so a
single aggregation yields a point-in-time model for every day, with no leakage of future data.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs, literals, with_computed
from lendlake.functions.times import day_of
from lendlake.operators.joins import lookup_join
from lendlake.plans.decisions.evidence import (
    SIGNALS,
    all_snapshots,
    signals_at_approval,
)
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

_TIME_OF_DAY = "2 * pi() * pmod(unix_seconds(requested_at), 86400) / 86400"

# Features are scaled to roughly unit variance and clipped so that one extreme value cannot
# distort the model. Missing values are imputed with a typical value.
FEATURES = {
    "amount": "log10(greatest(coalesce(requested_amount, 3000), 1)) - 3.5",
    "bureau_score": "(least(greatest(coalesce(bureau_score, 650), 0), 1300) - 650) / 100",
    "arrears": "least(greatest(arrears_count, 0), 10)",
    "fraud_score": "(least(greatest(coalesce(fraud_score, 250), -500), 1500) - 250) / 150",
    "fraud_reasons": "least(coalesce(reason_count, 1), 10) - 1",
    "screening_hit": "int((aml_status IN ('potential_match', 'match')) IS TRUE)",
    "time_of_day_sine": f"sin({_TIME_OF_DAY})",
    "time_of_day_cosine": f"cos({_TIME_OF_DAY})",
}

# Number of unit-variance pseudo-observations that regularize the covariance to keep it invertible.
MIN_PRIOR_APPROVALS = 10

# The 99.9th percentile distance if the eight features are normal (sqrt of the chi-squared value).
OUTLIER_DISTANCE = 5.11

_FEATURE_INDICES = range(len(FEATURES))
_MODEL_COLUMNS = """
    product_type string, day date, earlier_approvals bigint, mean array<double>,
    precision array<double>"""


def _fit_expanding_models(daily: pd.DataFrame) -> pd.DataFrame:
    """Fit each day's mean and inverse covariance on all earlier days, for one product type."""
    daily, n_features = daily.sort_values("day"), len(FEATURES)

    def exclusive_cumsum(column: str) -> np.ndarray:
        values = np.stack(daily[column].to_numpy())
        return np.concatenate([np.zeros_like(values[:1]), values.cumsum(axis=0)[:-1]])

    counts = exclusive_cumsum("approvals")
    sums = exclusive_cumsum("sums")
    products, (i, j) = np.zeros((len(daily), n_features, n_features)), np.triu_indices(
        n_features
    )
    products[:, i, j] = products[:, j, i] = exclusive_cumsum("products")
    means = sums / np.maximum(counts, 1)[:, None]
    scatter = products - sums[:, :, None] * means[:, None, :]
    covariances = (scatter + MIN_PRIOR_APPROVALS * np.eye(n_features)) / (
        counts + MIN_PRIOR_APPROVALS
    )[:, None, None]
    return daily[["product_type", "day"]].assign(
        earlier_approvals=counts,
        mean=list(means),
        precision=list(np.linalg.inv(covariances).reshape(len(daily), -1)),
    )


def _daily_models(applicants: DataFrame) -> DataFrame:
    """Aggregate the approved feature vectors ``x`` by day and fit the models from those sums."""
    sums = ", ".join(f"sum(approved * x[{i}])" for i in _FEATURE_INDICES)
    pairs = combinations_with_replacement(_FEATURE_INDICES, 2)
    products = ", ".join(f"sum(approved * x[{i}] * x[{j}])" for i, j in pairs)
    daily = applicants.groupBy("product_type", "day").agg(
        *exprs(
            "sum(approved) AS approvals",
            f"array({sums}) AS sums",
            f"array({products}) AS products",
        )
    )
    return daily.groupBy("product_type").applyInPandas(
        _fit_expanding_models, _MODEL_COLUMNS
    )


def decision_outlier_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each applicant's distance from earlier days' approvals of the same product type.

    Returns one row per decision, including the feature that contributes most to the distance.
    """
    lake = Lake(spark, input_dir, output_dir)
    signals = signals_at_approval(all_snapshots(lake), *SIGNALS)
    applicants = materialize(
        lake.table("decisions")
        .join(signals, "decision_id", "left")
        .selectExpr(
            "decision_id",
            "product_type",
            f"{day_of('requested_at')} AS day",
            "int(decision_status = 'approved') AS approved",
            f"array({', '.join(f'double({expr})' for expr in FEATURES.values())}) AS x",
        )
    )

    def precision_dot(i: int) -> str:
        return " + ".join(
            f"precision[{i * len(_FEATURE_INDICES) + j}] * d[{j}]"
            for j in _FEATURE_INDICES
        )

    centered = with_computed(
        lookup_join(applicants, _daily_models(applicants), ["product_type", "day"]),
        d=f"array({', '.join(f'x[{i}] - mean[{i}]' for i in _FEATURE_INDICES)})",
    )
    contributions = with_computed(
        centered,
        parts=f"array({', '.join(f'd[{i}] * ({precision_dot(i)})' for i in _FEATURE_INDICES)})",
    )
    distance = (
        f"sqrt(greatest({' + '.join(f'parts[{i}]' for i in _FEATURE_INDICES)}, 0))"
    )
    return contributions.selectExpr(
        "decision_id",
        "product_type",
        "day",
        "earlier_approvals",
        f"round({distance}, 6) AS outlier_score",
        f"elt(int(array_position(parts, array_max(parts))), {literals(FEATURES)}) AS top_feature",
        f"{distance} > {OUTLIER_DISTANCE} AS is_outlier",
    )
