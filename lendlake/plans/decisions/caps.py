"""Enforcement and auditing of the daily lending caps that apply when a decision input is missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.sql import exprs, literal
from lendlake.functions.times import day_of
from lendlake.operators.admission import admitted_requests
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import with_totals_before
from lendlake.sources.catalogue import Catalogue
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake
from lendlake.sources.store import TableSpec

NO_BUREAU_POLICY = "degraded_no_bureau"
POOL_KEY = ("as_of_date", "product_id")
QUEUE_ORDER = ("requested_at", "decision_id")
LIMIT_COLUMNS = ("daily_count_cap", "daily_exposure_cap_aed", "per_decision_max_aed")
# A pool's usage before the current batch of requests.
OPENING_USAGE_COLUMNS = ("opening_count", "opening_exposure")

# A null or negative amount counts toward the count cap but adds no exposure.
CHARGED_AMOUNT = "greatest(requested_amount, 0)"

GRANTED_USAGE = TableSpec("gold/granted_cap_usage", key=(*POOL_KEY, "policy_code"))


def admit(
    requests: DataFrame, catalogue: Catalogue, usage: DataFrame | None = None
) -> DataFrame:
    """Check requests without bureau data against their product's daily caps, in arrival order.

    Returns each request's verdict, the limits applied and the cumulative usage after it. ``usage``
    holds each pool's ``count_used`` and ``exposure_used_aed`` from earlier requests.
    """
    capped_df = with_caps(requests, catalogue, usage)
    admitted_df = admitted_requests(eligible_requests(capped_df), POOL_KEY, QUEUE_ORDER)
    return explain_verdicts(capped_df, materialize(admitted_df.select("decision_id")))


def with_caps(
    requests: DataFrame,
    catalogue: Catalogue,
    usage: DataFrame | None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each request's pool key, queue order and charged amount.

    Also adds the pool's ``LIMIT_COLUMNS`` and ``OPENING_USAGE_COLUMNS``.
    """
    queue_df = requests.selectExpr(
        *passthrough_cols,
        *QUEUE_ORDER,
        f"{day_of('requested_at')} AS as_of_date",
        "product_id",
        f"{CHARGED_AMOUNT} AS charged",
    )
    if usage is None:
        zero_amount = "CAST(0 AS decimal(18,2))"
        queue_df = queue_df.selectExpr(
            "*", "0L AS opening_count", f"{zero_amount} AS opening_exposure"
        )
    else:
        queue_df = lookup_join(queue_df, usage, POOL_KEY).selectExpr(
            *queue_df.columns,
            "coalesce(count_used, 0) AS opening_count",
            "coalesce(exposure_used_aed, 0) AS opening_exposure",
        )
    caps_df = catalogue.entries("cap").filter(
        f"policy_code = {literal(NO_BUREAU_POLICY)}"
    )
    return catalogue.with_entry(
        queue_df, "cap", caps_df, ["product_id"], "as_of_date"
    ).selectExpr(*queue_df.columns, *(f"cap.{column}" for column in LIMIT_COLUMNS))


def eligible_requests(capped_df: DataFrame) -> DataFrame:
    """Return the requests within the per-decision maximum, with their pool's remaining capacity."""
    return capped_df.filter("charged <= per_decision_max_aed").selectExpr(
        *POOL_KEY,
        *QUEUE_ORDER,
        "bigint(charged * 100) AS amount",
        "daily_count_cap - opening_count AS places",
        "bigint((daily_exposure_cap_aed - opening_exposure) * 100) AS budget",
    )


def explain_verdicts(
    capped_df: DataFrame, admitted_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive each request's verdict, reason and cumulative usage after it from the admitted IDs."""
    allowed_flags_df = admitted_df.selectExpr("decision_id", "true AS allowed")
    verdicts_df = capped_df.join(allowed_flags_df, "decision_id", "left").selectExpr(
        *capped_df.columns,
        "allowed IS TRUE AS allowed",
        "IF(allowed, charged, 0) AS granted",
    )
    aggregates = {
        "admitted_before": ("sum", "int(allowed)"),
        "granted_before": ("sum", "granted"),
    }
    return with_totals_before(
        verdicts_df, POOL_KEY, QUEUE_ORDER, **aggregates
    ).selectExpr(
        "decision_id",
        *POOL_KEY,
        "allowed",
        """CASE WHEN allowed THEN 'within_degraded_caps'
                WHEN daily_count_cap IS NULL THEN 'no_degraded_cap_configured'
                WHEN charged > per_decision_max_aed THEN 'exceeds_per_decision_max'
                WHEN opening_count + admitted_before >= daily_count_cap
                    THEN 'daily_count_cap_exhausted'
                ELSE 'daily_exposure_cap_exhausted' END AS reason""",
        "opening_count + admitted_before + int(allowed) AS count_used",
        "CAST(opening_exposure + granted_before + granted AS decimal(18,2)) AS exposure_used_aed",
        "granted AS granted_aed",
        *LIMIT_COLUMNS,
        *passthrough_cols,
    )


def degraded_cap_admission(spark: SparkSession, input_dir: str) -> DataFrame:
    """Admit requests without bureau data in order, up to a product's daily count and exposure caps.

    Rejected requests consume no capacity, so a later, smaller request can still be admitted.
    """
    lake = Lake(spark, input_dir)
    requests_df = lake.table("decisions").filter(
        f"policy_code = {literal(NO_BUREAU_POLICY)}"
    )
    return admit(requests_df, lake.catalogue).drop("granted_aed", *LIMIT_COLUMNS)


def degraded_cap_usage_daily(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily approvals under degraded policies, flag cap breaches and upsert the result."""
    lake = Lake(spark, input_dir, output_dir)
    approved_df = (
        lake.table("decisions")
        .filter("decision_status = 'approved' AND product_id IS NOT NULL")
        .filter("policy_code LIKE 'degraded%'")
        .selectExpr(
            "*",
            f"{day_of('requested_at')} AS as_of_date",
            f"{CHARGED_AMOUNT} AS charged",
        )
    )
    capped_df = lake.catalogue.with_entry(
        approved_df,
        "cap",
        lake.catalogue.entries("cap"),
        ["product_id", "policy_code"],
        "as_of_date",
    )
    usage_df = capped_df.groupBy(*GRANTED_USAGE.key).agg(
        *exprs(
            "count(*) AS count_used",
            "sum(charged) AS exposure_used_aed",
            "max(cap.daily_count_cap) AS daily_count_cap",
            "max(cap.daily_exposure_cap_aed) AS daily_exposure_cap_aed",
            "count_if(charged > cap.per_decision_max_aed) AS oversized",
        )
    )
    status_expr = """CASE
        WHEN daily_count_cap IS NULL THEN 'no_cap'
        WHEN count_used > daily_count_cap OR exposure_used_aed > daily_exposure_cap_aed
             OR oversized > 0 THEN 'breached'
        ELSE 'within' END AS standing"""
    return lake.stored(GRANTED_USAGE).upsert(usage_df.selectExpr("*", status_expr))
