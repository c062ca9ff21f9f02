"""A seasonal baseline for decision volume: a linear trend with multiplicative weekday factors."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs
from lendlake.functions.times import day_of, in_date_range
from lendlake.operators.baselines import MAD_TO_SIGMA
from lendlake.sources.lake import Lake

FORECAST_COLUMNS = """
    product_type string, day date, actual bigint, forecast double, lower_bound double,
    upper_bound double"""

FIT_ITERATIONS = 12
FITTED_TERMS = 8
RECENT_DAYS = 14
DRIFT_DEVIATIONS = 2.5
Z_SCORE_95 = 1.96

# Days beyond this many standard deviations, such as sales and outages, are excluded from the fit.
OUTLIER_DEVIATIONS = 3.5

# Pseudo-count that shrinks the weekday factors toward 1, which stabilizes low-volume series.
WEEKDAY_PRIOR = 5.0


def _fit(counts: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected counts for ``days`` days and an inlier mask for the training days."""
    n_train = len(counts)
    weekday = np.arange(days) % 7
    design = np.column_stack([np.ones(days), np.arange(days) - (n_train - 1) / 2])
    factors, inliers = np.ones(7), np.ones(n_train, bool)
    for _ in range(FIT_ITERATIONS):
        seasonal = factors[weekday[:n_train]]
        weights = np.sqrt(inliers * seasonal)
        coef, *_ = np.linalg.lstsq(
            design[:n_train] * weights[:, None], counts / seasonal * weights
        )
        trend = np.maximum(design @ coef, 0)
        actual, fitted = (
            np.bincount(weekday[:n_train], inliers * x, 7)
            for x in (counts, trend[:n_train])
        )
        factors = (actual + WEEKDAY_PRIOR) / (fitted + WEEKDAY_PRIOR)
        expected = trend * factors[weekday]
        residuals = np.abs(counts - expected[:n_train]) / np.sqrt(
            np.maximum(expected[:n_train], 1)
        )
        inliers = residuals <= OUTLIER_DEVIATIONS * max(
            1.0, MAD_TO_SIGMA * np.median(residuals)
        )
    return expected, inliers


def forecast_counts(counts: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecast the next ``horizon`` daily counts and their standard deviations."""
    expected, inliers = _fit(counts, len(counts) + horizon)
    fitted = np.maximum(expected[: len(counts)], 1)
    forecast = expected[len(counts) :]
    errors = counts - expected[: len(counts)]

    # Growth is rarely linear. If recent days deviate from the trend by more than noise explains,
    # adjust the forecast by the excess and widen the interval in case the drift continues.
    recent = inliers & (np.arange(len(counts)) >= len(counts) - RECENT_DAYS)
    bias = np.median((errors / fitted)[-RECENT_DAYS:])
    if recent.sum() > RECENT_DAYS / 2:
        bias = errors[recent].sum() / fitted[recent].sum()
    noise_threshold = DRIFT_DEVIATIONS / np.sqrt(fitted[-RECENT_DAYS:].sum())
    drift = bias - noise_threshold**2 / bias if abs(bias) > noise_threshold else 0.0
    drift_uncertainty = drift * (1 + 2 * np.arange(1, horizon + 1) / RECENT_DAYS)

    # Assume at least Poisson variance, and add the estimation error of the fitted terms.
    dispersion = max(
        1.0, (errors**2 / fitted)[inliers].sum() / max(inliers.sum() - FITTED_TERMS, 1)
    )
    variance = (
        dispersion * np.maximum(forecast, 0.5) * (1 + FITTED_TERMS / inliers.sum())
    )
    return forecast * (1 + drift), np.sqrt(
        variance + (drift_uncertainty * forecast) ** 2
    )


def decision_volume_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    train_from: date = date(2025, 3, 1),
    train_to: date = date(2025, 6, 15),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily decisions per product type with a 95% interval, and flag the days outside it.

    Spark aggregates decisions to daily counts, then fits each type's short series in a single task.
    """
    n_train = (train_to - train_from).days + 1
    calendar = [train_from + timedelta(days=n) for n in range(n_train + horizon_days)]

    def forecast_group(daily: pd.DataFrame) -> pd.DataFrame:
        counts = (
            daily.set_index("day")["count"].reindex(calendar, fill_value=0).to_numpy()
        )
        expected, stddev = forecast_counts(counts[:n_train], horizon_days)
        result = pd.DataFrame(
            {
                "product_type": daily["product_type"].iloc[0],
                "day": calendar[n_train:],
                "actual": counts[n_train:],
                "forecast": expected,
                "lower_bound": np.maximum(expected - Z_SCORE_95 * stddev, 0),
                "upper_bound": expected + Z_SCORE_95 * stddev,
            }
        )
        return result if counts[:n_train].any() else result[:0]

    decisions = Lake(spark, input_dir).table("decisions")
    return (
        decisions.where(in_date_range("requested_at", calendar[0], calendar[-1]))
        .groupBy(*exprs("product_type", f"{day_of('requested_at')} AS day"))
        .count()
        .groupBy("product_type")
        .applyInPandas(forecast_group, FORECAST_COLUMNS)
        .selectExpr("*", "actual NOT BETWEEN lower_bound AND upper_bound AS unusual")
    )
