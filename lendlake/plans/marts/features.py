"""Feature mart with the latest risk signals for each customer."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.identifiers import normalize_email, normalize_phone
from lendlake.functions.sql import exprs, literal
from lendlake.operators.joins import lookup_join
from lendlake.plans.decisions.inputs import with_latest_report, with_latest_screening
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.quality.markers import current_marker_run_id
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

FEATURE_MART = TableSpec("mart/customer_risk_features", key=("customer_key",))


def customer_risk_features_latest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    dq_run_id: str | None = None,
) -> DataFrame:
    """Build the mart of each customer's latest bureau score, fraud score and screening status.

    The latest row is used even if its value is null, so stale scores are not reported as current.
    """
    lake = Lake(spark, input_dir, output_dir)
    contact_keys = exprs(
        f"{normalize_phone('phone_e164')} AS phone_e164",
        f"nullif({normalize_email('email_norm')}, '') AS email_norm",
    )
    latest_score_agg = exprs(
        "max(struct(provider_response_ts, decision_id, score)) AS fraud"
    )
    fraud_columns = (
        "decision_id",
        "phone_e164",
        "email_norm",
        "provider_response_ts",
        "score",
    )
    scores = (
        FRAUD.conformed(lake, *fraud_columns)
        .groupBy(*contact_keys)
        .agg(*latest_score_agg)
    )
    customers = with_latest_screening(
        with_latest_report(lake.table("known_customers"), lake), lake
    )
    features = lookup_join(customers, scores, ["phone_e164", "email_norm"]).selectExpr(
        "customer_key",
        "report.bureau_score",
        "fraud.score AS fraud_score",
        "screening.status AS aml_status",
        """greatest(report.report_ts, fraud.provider_response_ts, screening.screening_ts)
           AS latest_input_ts""",
        f"{literal(dq_run_id or current_marker_run_id(lake, 'mart'))} AS dq_run_id",
    )
    return lake.stored(FEATURE_MART).upsert(features).drop("dq_run_id")
