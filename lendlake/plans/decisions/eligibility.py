"""Eligibility for credit without a bureau report: clear AML status and acceptable fraud score."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.identifiers import with_normalized_name
from lendlake.functions.sql import literal
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import asof_join
from lendlake.plans.decisions.caps import admit
from lendlake.plans.decisions.inputs import (
    PERSON_KEY,
    REQUEST_COLUMNS,
    with_availability,
)
from lendlake.plans.decisions.policy import reason_from_inputs
from lendlake.plans.ingest.fraud import FRAUD
from lendlake.plans.ingest.loading import conform_once
from lendlake.plans.ingest.screenings import SCREENINGS
from lendlake.session import run_concurrently
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake

MAX_FRAUD_SCORE = 600.0


def with_eligibility_checks(
    requests: DataFrame, lake: Lake, max_fraud_score: float
) -> DataFrame:
    """Add the AML status as of request time, the fraud score, and ``objection`` if ineligible."""
    customers = lake.table("known_customers").select("customer_key", *PERSON_KEY)
    fields = ("screening_ts", "aml_event_id", "status")
    screenings = with_normalized_name(
        SCREENINGS.conformed(lake, "full_name", "dob", *fields)
    )
    screened = asof_join(
        *run_concurrently(
            lake.spark,
            partial(materialize, lookup_join(requests, customers, ["customer_key"])),
            partial(materialize, screenings.select(*PERSON_KEY, *fields)),
        ),
        on=PERSON_KEY,
        row_id="decision_id",
        row_time="requested_at",
        mark_time="screening_ts",
    )
    scores = FRAUD.conformed(lake, "decision_id", "score")
    return screened.join(scores, "decision_id", "left").selectExpr(
        *requests.columns,
        "status AS aml_status",
        "score AS fraud_score",
        f"""CASE WHEN NOT status <=> 'clear' THEN 'aml_not_clear'
                 WHEN score IS NULL THEN 'fraud_missing'
                 WHEN score NOT BETWEEN 0 AND {literal(max_fraud_score)}
                     THEN 'fraud_outside_threshold' END AS objection""",
    )


def degraded_eligibility_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_fraud_score: float = MAX_FRAUD_SCORE,
) -> DataFrame:
    """Apply the caps to eligible no-bureau requests only, and compare with the default policy.

    The default policy only requires that a screening exists. ``wrongly_admitted`` flags requests
    it allows even though the screening is not clear or the fraud score is missing or out of range.
    """
    lake = Lake(spark, input_dir, output_dir)
    conform_once(lake, FRAUD, SCREENINGS)
    requests = with_availability(lake.table("decisions"), lake)
    candidates = requests.filter(f"{reason_from_inputs(require_fraud=False)} IS NULL")
    checked = materialize(
        with_eligibility_checks(
            candidates.select(*REQUEST_COLUMNS), lake, max_fraud_score
        )
    )
    default_results, strict_results = run_concurrently(
        spark,
        partial(admit, checked, lake.catalogue),
        partial(admit, checked.filter("objection IS NULL"), lake.catalogue),
    )
    return (
        checked.join(
            default_results.selectExpr("decision_id", "allowed AS usually_allowed"),
            "decision_id",
        )
        .join(
            strict_results.select("decision_id", "reason", "allowed"),
            "decision_id",
            "left",
        )
        .selectExpr(
            "decision_id",
            "aml_status",
            "fraud_score",
            "objection IS NULL AS eligible",
            "coalesce(objection, reason) AS reason",
            "allowed IS TRUE AS allowed",
            "usually_allowed AND objection IS NOT NULL AS wrongly_admitted",
        )
    )
