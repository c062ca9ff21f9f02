"""Anomaly scoring of daily time series against a trailing baseline.

The inputs are already aggregated to one row per series and day, so each window partition is bounded
by the number of days, regardless of the size of the underlying table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.functions.sql import exprs, literal, struct_of, with_computed

METHODS = ("z_score", "mad")
BASELINE_SAMPLES = 28
WARN_SCORE = 3.0

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def trailing_samples(
    partition_by: Sequence[str], order_by: str, num_samples: int
) -> str:
    """Build SQL that collects up to ``num_samples`` preceding ``observed`` values, oldest first."""
    window_spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}"
    frame = f"ROWS BETWEEN {num_samples} PRECEDING AND 1 PRECEDING"
    return f"collect_list(double(observed)) OVER ({window_spec} {frame})"


def array_mean(values: str) -> str:
    """Build SQL for the mean of an array of doubles; null if the array is empty."""
    return f"try_divide(aggregate({values}, 0D, (total, x) -> total + x), array_size({values}))"


def array_median(values: str) -> str:
    """Build SQL for the median of a numeric array, averaging the middle two; null if empty."""
    lower = f"get(sort_array({values}), int((array_size({values}) - 1) div 2))"
    upper = f"get(sort_array({values}), int(array_size({values}) div 2))"
    return f"(({lower} + {upper}) / 2)"


def with_anomaly_scores(samples: DataFrame) -> DataFrame:
    """Score ``observed`` against the ``baseline`` array by each row's ``method`` and ``threshold``.

    Adds ``center`` (mean or median), ``spread`` (population standard deviation or median absolute
    deviation), ``score`` and ``severity``. A constant baseline scores 0; a null one scores null.
    """
    with_center = with_computed(
        samples,
        center=f"IF(method = 'mad', {array_median('baseline')}, {array_mean('baseline')})",
    )
    spread_expr = f"""CASE
        WHEN method = 'mad' THEN {array_median("transform(baseline, b -> abs(b - center))")}
        WHEN array_min(baseline) = array_max(baseline) THEN 0D
        ELSE sqrt({array_mean("transform(baseline, b -> (b - center) * (b - center))")}) END"""
    sigma_expr = f"IF(method = 'mad', {MAD_TO_SIGMA}D * spread, spread)"
    scored = with_computed(with_center, spread=spread_expr).selectExpr(
        "*",
        f"IF(spread = 0, 0D, round((observed - center) / {sigma_expr}, 6)) AS score",
    )
    return scored.selectExpr(
        "*",
        """CASE WHEN abs(score) >= 2 * threshold THEN 'page'
                WHEN abs(score) >= threshold THEN 'warn' ELSE 'info' END AS severity""",
    )


def score_history(
    series: DataFrame,
    partition_by: Sequence[str],
    method: str,
    num_samples: int = BASELINE_SAMPLES,
) -> DataFrame:
    """Score each ``(day, observed)`` row that has ``num_samples`` preceding rows in its series."""
    with_history = series.selectExpr(
        "*", f"{trailing_samples(partition_by, 'day', num_samples)} AS earlier"
    )
    return with_anomaly_scores(
        with_history.selectExpr(
            "*",
            f"IF(size(earlier) = {num_samples}, earlier, NULL) AS baseline",
            f"{literal(method)} AS method",
            f"{literal(WARN_SCORE)} AS threshold",
        )
    )


def with_preceding_days(
    df: DataFrame, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add ``preceding``, a sorted array of the values from the previous ``days`` calendar days."""
    exploded = df.selectExpr(
        f"{struct_of(df.columns)} AS _row", f"explode(sequence(0, {days})) AS _ahead"
    )
    aggregated = exploded.groupBy(expr(f"date_add(_row.{date_col}, _ahead)")).agg(
        *exprs(
            "any_value(_row) FILTER (WHERE _ahead = 0) AS _own",
            f"sort_array(collect_list(_row.{value_col}) FILTER (WHERE _ahead > 0)) AS preceding",
        )
    )
    return aggregated.filter("_own IS NOT NULL").selectExpr("_own.*", "preceding")
