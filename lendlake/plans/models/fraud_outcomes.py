"""Derive fraud investigation outcomes and evaluate fraud signals against them."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs
from lendlake.operators.ordered import with_totals_before
from lendlake.plans.decisions.evidence import (
    VALID_FRAUD_SCORE,
    all_snapshots,
    signals_at_approval,
)
from lendlake.plans.models.outliers import decision_outlier_scores
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

_FINDING_ORDER = "struct(recorded_at, finding_id)"
_IS_VERDICT = "outcome IN ('confirmed', 'cleared')"


def case_outcomes(findings: DataFrame) -> DataFrame:
    """Return one row per investigated decision with its latest verdict, or ``open`` if none."""
    return findings.groupBy("decision_id").agg(
        *exprs(
            f"min_by(channel, {_FINDING_ORDER}) AS channel",
            "min(recorded_at) AS opened_at",
            f"max(recorded_at) FILTER (WHERE {_IS_VERDICT}) AS decided_at",
            f"coalesce(max_by(outcome, {_FINDING_ORDER}) FILTER (WHERE {_IS_VERDICT}), 'open') outcome",
            "any(outcome = 'confirmed') AND any(outcome = 'cleared') AS overturned",
        )
    )


def fraud_case_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the fraud findings log into an outcome and fraud amount per case.

    ``fraud_amount`` is the requested amount of an approved decision confirmed as fraud. Cases with
    no matching decision are kept with a null product type.
    """
    lake = Lake(spark, input_dir)
    cases = case_outcomes(lake.table("fraud_findings"))
    is_approved_fraud = "outcome = 'confirmed' AND decision_status = 'approved'"
    return cases.join(lake.table("decisions"), "decision_id", "left").selectExpr(
        *cases.columns,
        "product_type",
        f"IF({is_approved_fraud}, requested_amount, NULL) AS fraud_amount",
    )


def signal_performance(scored_df: DataFrame) -> DataFrame:
    """Compute AUC, precision and recall per signal from ``(signal, score, alarm, fraud)`` rows.

    ``auc`` is the exact probability that a fraud case scores above a non-fraud case, with ties
    counted as half. It uses cumulative counts over distinct scores to avoid pairwise comparisons.
    Null scores are excluded.
    """
    counts_by_score = (
        scored_df.filter("score IS NOT NULL")
        .groupBy("signal", "score")
        .agg(
            *exprs(
                "count_if(fraud) AS confirmed",
                "count_if(NOT fraud) AS cleared",
                "count_if(alarm) AS alarms",
                "count_if(alarm AND fraud) AS caught",
            )
        )
    )
    cumulative_counts = with_totals_before(
        materialize(counts_by_score),
        ["signal"],
        ["score"],
        cleared_below=("sum", "cleared"),
    )
    u_statistic_expr = "sum(confirmed * (cleared_below + cleared / 2))"
    return cumulative_counts.groupBy("signal").agg(
        *exprs(
            *(
                f"sum({column}) AS {column}"
                for column in ("confirmed", "cleared", "alarms")
            ),
            f"try_divide({u_statistic_expr}, double(sum(confirmed)) * sum(cleared)) AS auc",
            "try_divide(sum(caught), sum(alarms)) AS precision",
            "try_divide(sum(caught), sum(confirmed)) AS recall",
        )
    )


def fraud_signal_performance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the provider's fraud score and the outlier score against closed investigations.

    Both scores are as of decision time. The provider's ``high`` risk band counts as an alarm.
    Only investigated decisions are included, so the metrics are not representative of all traffic.
    """
    lake = Lake(spark, input_dir, output_dir)
    provider_scores = signals_at_approval(
        all_snapshots(lake), "fraud_score", "risk_band"
    ).selectExpr(
        "decision_id",
        "'provider_score' AS signal",
        f"double({VALID_FRAUD_SCORE}) AS score",
        "risk_band = 'high' AS alarm",
    )
    outlier_scores = decision_outlier_scores(
        spark, input_dir, lake.output_dir
    ).selectExpr(
        "decision_id",
        "'outlier_score' AS signal",
        "outlier_score AS score",
        "is_outlier AS alarm",
    )
    closed_cases = case_outcomes(lake.table("fraud_findings")).filter(_IS_VERDICT)
    labels = closed_cases.selectExpr("decision_id", "outcome = 'confirmed' AS fraud")
    return signal_performance(
        provider_scores.unionByName(outlier_scores).join(labels, "decision_id")
    )
