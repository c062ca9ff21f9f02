"""Historical daily anomaly scores against a trailing baseline, for detector tuning and review."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs
from lendlake.functions.times import day_of
from lendlake.operators.baselines import score_history
from lendlake.operators.distributions import exact_percentile
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.sources.findings import ANOMALY_LOG, log_findings
from lendlake.sources.lake import Lake

OPTIONAL_DECISION_COLUMNS = (
    "product_id",
    "requested_amount",
    "currency",
    "decisioned_at",
    "decision_policy",
    "policy_code",
    "customer_key",
    "sharia_contract",
    "profit_rate_bps",
    "disclosures_version",
    "dq_run_id",
)


def _daily_counts(df: DataFrame, key: str, ts_column: str) -> DataFrame:
    return df.groupBy(*exprs(key, f"{day_of(ts_column)} AS day")).agg(
        *exprs("count(*) AS observed")
    )


def _daily_rates(
    df: DataFrame, ts_column: str, conditions: dict[str, str]
) -> DataFrame:
    """Return the daily fraction of rows matching each condition as ``(day, metric, observed)``."""
    rates = df.groupBy(*exprs(f"{day_of(ts_column)} AS day")).agg(
        *exprs(
            *(
                f"count_if({expr}) / count(*) AS {name}"
                for name, expr in conditions.items()
            )
        )
    )
    return rates.unpivot("day", None, "metric", "observed")


def volume_zscore_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score daily decision volume per product type against the previous 28 samples."""
    volume = _daily_counts(
        Lake(spark, input_dir).table("decisions"), "product_type", "requested_at"
    )
    return score_history(volume, ["product_type"], "z_score").selectExpr(
        *volume.columns,
        "center AS baseline_mean",
        "spread AS baseline_sd",
        "score",
        "severity",
    )


def rate_mad_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score approval and screening rates against a trailing median, which is robust to spikes."""
    lake = Lake(spark, input_dir, output_dir)
    approvals = _daily_rates(
        lake.table("decisions"),
        "requested_at",
        {"approval_rate": "decision_status = 'approved'"},
    )
    screenings = _daily_rates(
        SCREENINGS.conformed(lake, "screening_ts", "status", "detail_keys"),
        "screening_ts",
        {
            "aml_potential_match_rate": "status = 'potential_match'",
            "aml_no_details_rate": "size(detail_keys) = 0",
        },
    )
    return score_history(approvals.union(screenings), ["metric"], "mad").selectExpr(
        "metric",
        "day",
        "observed",
        "center AS baseline_median",
        "spread AS baseline_mad",
        "score",
        "severity",
    )


def weekday_volume_baseline(
    spark: SparkSession, input_dir: str, *, weeks: int = 4
) -> DataFrame:
    """Score daily volume per feed against the same weekday, to allow for weekly seasonality."""
    volume = _daily_counts(
        Lake(spark, input_dir).table("bronze_objects"), "source", "received_at"
    )
    series = volume.selectExpr(
        "source", "day", "weekday(day) + 1 AS weekday", "observed"
    )
    return score_history(series, ["source", "weekday"], "z_score", weeks).selectExpr(
        *series.columns, "center AS baseline_mean", "score", "severity"
    )


def null_rate_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the daily null rate of each optional decision column against its trailing baseline."""
    rates = _daily_rates(
        Lake(spark, input_dir).table("decisions"),
        "requested_at",
        {column: f"{column} IS NULL" for column in OPTIONAL_DECISION_COLUMNS},
    )
    return score_history(rates, ["metric"], "z_score").selectExpr(
        "metric AS column_name",
        "day",
        "observed AS null_rate",
        "center AS baseline_rate",
        "score",
        "severity",
    )


def fraud_p99_anomalies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Score each day's exact p99 fraud score against the previous 28 samples.

    This detects shifts among the riskiest applicants that leave the mean unchanged. Every
    day is written to the anomaly log; publication is not affected.
    """
    lake = Lake(spark, input_dir, output_dir)
    scores = FRAUD.conformed(lake, "provider_request_ts", "score").selectExpr(
        "'fraud_score_p99' AS metric",
        f"{day_of('provider_request_ts')} AS day",
        "score AS value",
    )
    daily = exact_percentile(scores, ["metric", "day"], 99)
    history = score_history(
        daily.withColumnRenamed("percentile", "observed"), ["metric"], "mad"
    )
    findings = history.selectExpr(
        "day",
        "n AS scores",
        "observed AS score_p99",
        "center AS baseline_median",
        "spread AS baseline_mad",
        "score AS anomaly_score",
        "severity",
    )
    return log_findings(
        lake.stored(ANOMALY_LOG),
        findings,
        run_id,
        detector_id="'fraud_score_p99'",
        method="'mad'",
        severity="severity",
        observed_value="score_p99",
        baseline_value="baseline_median",
        score="anomaly_score",
    )
