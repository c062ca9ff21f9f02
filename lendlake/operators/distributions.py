"""Exact percentiles and metrics for distribution drift between periods."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendlake.functions.sql import exprs, literal
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import with_totals_before
from lendlake.sources.folders import materialize

# Keeps the population stability index finite when a bin is empty on one side.
MIN_BIN_SHARE = 0.0001


def exact_percentile(
    values: DataFrame, group_by: Sequence[str], percent: int
) -> DataFrame:
    """Return ``(*group_by, n, percentile)``, the nearest-rank percentile of ``value`` per group.

    Spark's built-in exact percentile holds a whole group in one task; this distributes the ranking.
    """
    counts = materialize(
        values.filter("value IS NOT NULL").groupBy(*group_by, "value").count()
    )
    ranked = with_totals_before(counts, group_by, ["value"], below=("sum", "count"))
    group_sizes = counts.groupBy(*group_by).agg(expr("sum(count) AS n"))
    candidates = lookup_join(ranked, group_sizes, group_by).filter(
        f"100 * (below + count) >= {percent} * n"
    )
    return candidates.groupBy(*group_by, "n").agg(expr("min(value) AS percentile"))


def drift_from_baseline(
    values: DataFrame, baseline: str, bin_edges: Iterable[float]
) -> DataFrame:
    """Measure each other period's drift from the baseline, given ``(feature, period, value)`` rows.

    Returns the period's row count ``n``, the exact Kolmogorov-Smirnov distance ``ks`` and the
    population stability index ``psi``. Both metrics are computed from counts per distinct value.
    """
    counts = materialize(values.groupBy("feature", "period", "value").count())
    is_baseline = f"period = {literal(baseline)}"
    period_sizes = counts.groupBy("feature", "period").agg(expr("sum(count) AS n"))
    comparisons = period_sizes.selectExpr(
        "*", f"max(IF({is_baseline}, n, NULL)) OVER (PARTITION BY feature) AS base_n"
    ).filter(f"NOT {is_baseline} AND base_n IS NOT NULL")

    comparison_cols = ("feature", "period", "n", "base_n")
    period_counts = lookup_join(counts, comparisons, ["feature", "period"], "inner")
    baseline_counts = lookup_join(
        counts.filter(is_baseline).drop("period"), comparisons, ["feature"], "inner"
    )
    aligned_counts = materialize(
        period_counts.selectExpr(
            *comparison_cols, "value", "count AS own", "0L AS base"
        )
        .union(baseline_counts.selectExpr(*comparison_cols, "value", "0L", "count"))
        .groupBy(*comparison_cols, "value")
        .agg(*exprs("sum(own) AS own", "sum(base) AS base"))
    )
    cumulative_counts = with_totals_before(
        aligned_counts,
        ["feature", "period"],
        ["value"],
        own_below=("sum", "own"),
        base_below=("sum", "base"),
    )

    bin_expr = " + ".join(f"int(value >= {literal(edge)})" for edge in bin_edges)
    bins = cumulative_counts.groupBy(*comparison_cols, expr(bin_expr)).agg(
        *exprs(
            "max(abs((own_below + own) / n - (base_below + base) / base_n)) AS gap",
            f"greatest(sum(own) / n, {literal(MIN_BIN_SHARE)}) AS own_share",
            f"greatest(sum(base) / base_n, {literal(MIN_BIN_SHARE)}) AS base_share",
        )
    )
    return bins.groupBy("feature", "period", "n").agg(
        *exprs(
            "max(gap) AS ks",
            "sum((own_share - base_share) * ln(own_share / base_share)) AS psi",
        )
    )


def rolling_drift(
    df: DataFrame,
    period_col: str,
    bin_expr: str,
    num_bins: int,
    baseline_periods: int,
    **values: str,
) -> DataFrame:
    """Measure each period's drift from a pooled baseline of the preceding periods.

    ``bin_expr`` maps each row's feature combination to an index in ``[0, num_bins)``. Returns
    ``n``, the population stability index ``psi`` over the bins, and for each of ``values`` its mean
    and its baseline mean ``base_<name>``. Empty periods are skipped, and an incomplete baseline
    yields nulls. The input is first aggregated to one row per period, so the unpartitioned window
    is bounded by the number of periods.
    """
    sum_exprs = {
        "n": "1",
        **values,
        **{f"_cell{i}": f"int({bin_expr} = {i})" for i in range(num_bins)},
    }
    totals = df.groupBy(period_col).agg(
        *exprs(*(f"sum({sql}) {name}" for name, sql in sum_exprs.items()))
    )
    baseline_window = f"OVER (ORDER BY {period_col} ROWS BETWEEN {baseline_periods} PRECEDING AND 1 PRECEDING)"
    baseline_count = f"IF(count(*) {baseline_window} = {baseline_periods}, sum(n) {baseline_window}, NULL)"
    means = totals.selectExpr(
        period_col,
        "n",
        *(f"{name} / n AS {name}" for name in sum_exprs if name != "n"),
        *(
            f"sum({name}) {baseline_window} / {baseline_count} AS base_{name}"
            for name in sum_exprs
        ),
    )

    def clamp_share(column: str) -> str:
        return f"greatest({column}, {literal(MIN_BIN_SHARE)})"

    share_pairs = (
        (clamp_share(f"_cell{i}"), clamp_share(f"base__cell{i}"))
        for i in range(num_bins)
    )
    psi_expr = " + ".join(
        f"({actual} - {expected}) * ln({actual} / {expected})"
        for actual, expected in share_pairs
    )
    baseline_cols = (f"base_{name}" for name in values)
    return means.selectExpr(
        period_col,
        "n",
        *values,
        *baseline_cols,
        f"IF(base_n > 0, {psi_expr}, NULL) AS psi",
    )
