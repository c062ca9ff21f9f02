"""Derive each credit request's policy and validate its terms against the product catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs, labels_where, literal, literals, map_of
from lendlake.functions.times import DateRange, day_of, month_of
from lendlake.plans.decisions.caps import (
    CHARGED_AMOUNT,
    LIMIT_COLUMNS,
    NO_BUREAU_POLICY,
    POOL_KEY,
    admit,
)
from lendlake.plans.decisions.inputs import with_availability, with_product
from lendlake.sources.catalogue import Catalogue
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import StoredTable, TableSpec

POLICIES = TableSpec("gold/decision_policies", key=("decision_id",))
CAP_USAGE = TableSpec("gold/policy_cap_usage", key=(*POOL_KEY, "policy_code"))

# Product types that require a fresh bureau report, and those for which it is optional.
BUREAU_REQUIRED_TYPES = ("personal_finance", "card_alt")
BUREAU_OPTIONAL_TYPES = ("bnpl",)

# Maps reason codes to policy codes. Any other reason comes from the cap check.
POLICY_BY_REASON = {
    "aml_missing": "blocked",
    "all_inputs_present": "full_inputs",
    "bureau_required_for_product": "required_bureau",
    "no_degraded_cap_configured": "blocked",
    "fraud_missing_requires_review": "manual_review",
    "fallback_block": "blocked",
}


def reason_from_inputs(require_fraud: bool) -> str:
    """Build the SQL for a request's reason code, which is null if a cap check is needed."""
    cap_eligible = f"product_type IN ({literals(BUREAU_OPTIONAL_TYPES)})"
    if require_fraud:
        cap_eligible += " AND fraud_present"
    return f"""CASE
        WHEN NOT aml_present THEN 'aml_missing'
        WHEN bureau_fresh AND fraud_present THEN 'all_inputs_present'
        WHEN NOT bureau_fresh AND product_type IN ({literals(BUREAU_REQUIRED_TYPES)})
            THEN 'bureau_required_for_product'
        WHEN NOT bureau_fresh AND {cap_eligible} THEN NULL
        WHEN NOT fraud_present THEN 'fraud_missing_requires_review'
        ELSE 'fallback_block' END"""


def derive_policies(
    requests: DataFrame, catalogue: Catalogue, require_fraud: bool = False
) -> DataFrame:
    """Derive each request's policy, outcome and reason from its input availability flags."""
    classified = materialize(
        requests.selectExpr(
            "decision_id",
            "product_id",
            "requested_at",
            "requested_amount",
            f"{reason_from_inputs(require_fraud)} AS settled_by",
        )
    )
    cap_results = admit(classified.filter("settled_by IS NULL"), catalogue).selectExpr(
        "decision_id", "reason", *POOL_KEY, "granted_aed", *LIMIT_COLUMNS
    )
    decided_by_inputs = classified.filter("settled_by IS NOT NULL").selectExpr(
        "decision_id", "settled_by AS reason"
    )
    policy_expr = (
        f"coalesce({map_of(POLICY_BY_REASON)}[reason], {literal(NO_BUREAU_POLICY)})"
    )
    return cap_results.unionByName(
        decided_by_inputs, allowMissingColumns=True
    ).selectExpr(
        "*",
        f"{policy_expr} AS policy_code",
        "reason IN ('all_inputs_present', 'within_degraded_caps') AS allowed",
        f"{policy_expr} IN ({literal(NO_BUREAU_POLICY)}, 'manual_review') AS requires_reassessment",
    )


def _upsert_cap_usage(
    usage_table: StoredTable, policies: DataFrame, days: DateRange
) -> None:
    """Upsert usage totals per cap pool, resetting pools that no longer have requests to zero."""
    usage = policies.filter(f"policy_code = {literal(NO_BUREAU_POLICY)}").select(
        *CAP_USAGE.key, "allowed", "granted_aed"
    )
    if usage_table.exists():
        existing = usage_table.read().filter(days.include("as_of_date"))
        usage = usage.union(existing.selectExpr(*CAP_USAGE.key, "false", "0"))
    totals = exprs(
        "count_if(allowed) AS count_used", "sum(granted_aed) AS exposure_used_aed"
    )
    usage_table.upsert(usage.groupBy(*CAP_USAGE.key).agg(*totals))


def decision_policy_derive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    require_fraud: bool = False,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Derive each request's policy from its available inputs, ignoring the recorded labels.

    Unscreened requests are blocked. Only BNPL requests may proceed without a fresh bureau report,
    within daily caps; with ``require_fraud`` they go to review if the fraud score is also missing.
    Usage is stored as totals, so reruns are idempotent. Caps are daily, so a run from ``since``
    to ``until`` produces the same results for those days as a full run.
    """
    lake = Lake(spark, input_dir, output_dir)
    days = DateRange(since, until)
    requests = with_availability(
        lake.table("decisions").filter(days.hold("requested_at")), lake
    )
    policies = lake.stored(POLICIES).upsert(
        derive_policies(requests, lake.catalogue, require_fraud)
    )
    _upsert_cap_usage(lake.stored(CAP_USAGE), policies, days)
    return policies.selectExpr(
        "decision_id", "policy_code", "allowed", "reason", "requires_reassessment"
    )


def product_adherence(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each decision's breaches of the Sharia product terms effective on the request date."""
    lake = Lake(spark, input_dir)
    known_products = (
        lake.catalogue.entries("product")
        .selectExpr("product_id", "true AS listed")
        .distinct()
    )
    decisions = lake.catalogue.join(
        lake.table("decisions"), known_products, ["product_id"]
    )
    term_breaches = labels_where(
        {
            "type_differs": "NOT product_type <=> product.product_type",
            "contract_differs": "NOT sharia_contract <=> product.sharia_contract",
            "rate_differs": "NOT profit_rate_bps <=> product.profit_rate_bps",
            "no_charity_account": (
                "product.late_fee_treatment = 'charity' AND product.charity_account_ref IS NULL"
            ),
            "no_board_approval": "product.board_approval_ref IS NULL",
        }
    )
    return with_product(decisions, lake.catalogue).selectExpr(
        "decision_id",
        f"""explode(CASE WHEN listed IS NULL THEN array('unknown_product')
                         WHEN product IS NULL THEN array('not_in_force')
                         ELSE {term_breaches} END) AS breach""",
        "product_id",
    )


def decision_policy_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the policy recorded by the live service with the policy derived from its inputs.

    Returns one row per month, recorded policy and derived reason, with the count and exposure
    of approvals that the derived policy would not have allowed.
    """
    lake = Lake(spark, input_dir, output_dir)
    decisions = lake.table("decisions")
    derived = derive_policies(
        with_availability(decisions, lake), lake.catalogue
    ).selectExpr("decision_id", "policy_code AS derived_policy", "reason", "allowed")
    is_unsupported = "decision_status = 'approved' AND NOT allowed"
    month = f"{month_of(day_of('requested_at'))} AS month"
    return (
        decisions.join(derived, "decision_id")
        .groupBy(
            *exprs(month, "policy_code AS recorded_policy", "derived_policy", "reason")
        )
        .agg(
            *exprs(
                "count(*) AS decisions",
                f"count_if({is_unsupported}) AS unsupported_approvals",
                f"sum(IF({is_unsupported}, {CHARGED_AMOUNT}, 0)) AS unsupported_exposure_aed",
            )
        )
    )
